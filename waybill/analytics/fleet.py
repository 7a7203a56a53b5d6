"""Driver and vehicle analytics: punctuality, shifts and scheduling conflicts.

The functions expect deliveries with their derived columns. Duplicate deliveries are counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.measures import band, is_valid_position, percentage, straight_km
from waybill.functions.times import (
    truncate_to_day,
    from_whole_seconds,
    truncate_to_month,
    to_whole_seconds,
)
from waybill.operators.dedup import all_not_null, deduplicate_by_key
from waybill.operators.intervals import find_overlapping_claims
from waybill.operators.joins import skew_join
from waybill.operators.ordered import OrderedGroups
from waybill.plans.marts import outcome_counts
from waybill.plans.star_schema import with_location
from waybill.sources.folders import materialize, scratch_folder

# Tenure bands in days since hire, and the exclusive upper bound of every band except the last.
TENURE_BANDS = ("before_hire", "0-29", "30-179", "180-364", "365+")
TENURE_BOUNDS_DAYS = (0, 30, 180, 365)

MAX_SHIFT_GAP = dt.timedelta(hours=4)

# 2^14 registers per HLL sketch give distinct counts with a standard error below 1 percent.
_SKETCH_LG_K = 14


def compute_weekly_summary(
    deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate weekly outcomes by driver region and vehicle type, with subtotals and a total."""
    deduplicated = deduplicate_by_key(
        deliveries.filter(all_not_null(["scheduled_pickup_time"])),
        "delivery_id",
        "driver_id",
        "vehicle_id",
        "delivery_status",
        "is_late",
        F.trunc("delivery_day", "week").alias("week_start"),
    )
    enriched = skew_join(
        deduplicated, drivers.select("driver_id", "region"), ["driver_id"]
    )
    enriched = skew_join(
        enriched, vehicles.select("vehicle_id", "vehicle_type"), ["vehicle_id"]
    )
    week = "week_start"
    region = "region"
    vehicle_type = "vehicle_type"
    detail = enriched.groupBy(week, region, vehicle_type).agg(*outcome_counts())

    grouping_sets = {
        "DETAIL": [week, region, vehicle_type],
        "REGION": [week, region],
        "VEHICLE": [week, vehicle_type],
        "TOTAL": [week],
    }
    grain = F.get(
        F.lit(list(grouping_sets)), F.grouping(region) * 2 + F.grouping(vehicle_type)
    )
    count_cols = ["total_deliveries", "failed_deliveries", "late_deliveries"]
    return (
        detail.groupingSets(list(grouping_sets.values()), week, region, vehicle_type)
        .agg(grain.alias("grain"), *(F.sum(c).alias(c) for c in count_cols))
        .select(week, "grain", region, vehicle_type, *count_cols, _late_rate())
    )


def rank_least_punctual_drivers(
    deliveries: DataFrame, drivers: DataFrame, top_n: int = 5, min_deliveries: int = 10
) -> DataFrame:
    """Return the `top_n` drivers by late rate per month and region that meet `min_deliveries`."""
    monthly_counts = (
        deduplicate_by_key(
            deliveries.filter(all_not_null(["scheduled_pickup_time", "driver_id"])),
            "delivery_id",
            "driver_id",
            "is_late",
            truncate_to_month("delivery_day").alias("month_start"),
        )
        .groupBy("month_start", "driver_id")
        .agg(
            F.count("*").alias("total_deliveries"),
            F.count_if("is_late").alias("late_deliveries"),
        )
        .filter(F.col("total_deliveries") >= min_deliveries)
    )
    # Spark pushes the row_number limit into every task before the shuffle, so no single
    # partition has to hold all of a region's drivers.
    rank_window = Window.partitionBy("month_start", "region").orderBy(
        F.desc("late_rate_pct"), F.desc("total_deliveries"), "driver_id"
    )
    return (
        monthly_counts.select("*", _late_rate())
        .join(drivers.select("driver_id", "region"), "driver_id")
        .select(
            "month_start",
            "region",
            F.row_number().over(rank_window).alias("rank_no"),
            "driver_id",
            "total_deliveries",
            "late_deliveries",
            "late_rate_pct",
        )
        .filter(F.col("rank_no") <= top_n)
    )


def compute_tenure_performance(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate delivery outcomes by the driver's tenure band on the delivery day."""
    is_first_attempt = (F.col("delivery_status") == "DELIVERED") & (
        F.col("delivery_attempts") == 1
    )
    outcomes = deduplicate_by_key(
        deliveries,
        "delivery_id",
        "driver_id",
        "delivery_day",
        (F.col("delivery_status") == "FAILED").alias("failed"),
        is_first_attempt.alias("first_attempt"),
        F.col("is_late").alias("late"),
    )
    tenure_days = F.datediff("delivery_day", "hire_date")
    tenure_band = F.when(tenure_days.isNull(), "unknown").otherwise(
        band(tenure_days, TENURE_BOUNDS_DAYS, TENURE_BANDS)
    )
    return (
        skew_join(outcomes, drivers.select("driver_id", "hire_date"), ["driver_id"])
        .groupBy(tenure_band.alias("tenure_band"))
        .agg(
            F.count_distinct("driver_id").alias("driver_count"),
            F.count("*").alias("total_deliveries"),
            *(
                F.count_if(c).alias(f"{c}_deliveries")
                for c in ("failed", "first_attempt", "late")
            ),
        )
    )


def find_double_bookings(deliveries: DataFrame) -> DataFrame:
    """Find pairs of deliveries that book one vehicle for different drivers at overlapping times."""
    assigned = deliveries.filter(
        all_not_null(["vehicle_id", "driver_id"])
        & ~F.col("delivery_status").eqNullSafe("CANCELLED")
    )
    bookings = assigned.select(
        F.col("delivery_id").alias("id"),
        F.col("vehicle_id").alias("resource"),
        F.col("driver_id").alias("holder"),
        to_whole_seconds("scheduled_pickup_time").alias("start"),
        to_whole_seconds("scheduled_delivery_time").alias("end"),
    )
    with scratch_folder(deliveries.sparkSession) as scratch:
        bookings = materialize(
            bookings.filter(F.col("end") > F.col("start")).distinct(), scratch
        )
        overlaps = materialize(find_overlapping_claims(bookings))
    return overlaps.toDF(
        "vehicle_id", "delivery_id_a", "delivery_id_b", "overlap_seconds"
    )


def sessionize_shifts(
    deliveries: DataFrame, max_gap: dt.timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Sessionize each driver's trips into shifts, splitting on gaps longer than `max_gap`."""
    start = F.col("start")
    end = F.col("end")
    busy_until = F.col("busy_until")
    trips = deliveries.filter(all_not_null(["driver_id"])).select(
        "driver_id",
        "delivery_id",
        to_whole_seconds("actual_pickup_time").alias("start"),
        to_whole_seconds("actual_delivery_time").alias("end"),
    )
    is_new_shift = busy_until.isNull() | (start - busy_until > max_gap.total_seconds())
    shift_start = F.when(is_new_shift, start)
    sessionized = (
        OrderedGroups.of(
            trips.filter(end > start), ["driver_id"], ["start", "delivery_id"]
        )
        .with_earlier_max("busy_until", end)
        .with_earlier_max("last_opening", shift_start)
        .rows
    )
    added_busy_seconds = F.greatest(end - F.greatest(start, busy_until), F.lit(0))
    return (
        sessionized.groupBy(
            "driver_id", F.coalesce(shift_start, "last_opening").alias("opened")
        )
        .agg(
            F.max(end).alias("closed"),
            F.count("*").alias("trip_count"),
            F.sum(added_busy_seconds).alias("busy_seconds"),
        )
        .select(
            "driver_id",
            from_whole_seconds("opened").alias("shift_start"),
            from_whole_seconds("closed").alias("shift_end"),
            "trip_count",
            "busy_seconds",
            (F.col("closed") - F.col("opened") - F.col("busy_seconds")).alias(
                "idle_seconds"
            ),
        )
    )


def find_delay_chains(deliveries: DataFrame) -> DataFrame:
    """Summarize each chain of a driver's consecutive deliveries delayed by an earlier overrun."""
    order_by = ["scheduled_pickup_time", "delivery_id"]
    required_cols = ["driver_id", *order_by, "actual_delivery_time"]
    trips = deliveries.filter(all_not_null(required_cols)).select(
        *required_cols, "is_late"
    )
    is_delayed = F.coalesce(
        F.col("free_at") > F.col("scheduled_pickup_time"), F.lit(False)
    )
    delayed = (
        OrderedGroups.of(trips, ["driver_id"], order_by)
        .with_previous("free_at", F.col("actual_delivery_time"))
        .with_earlier_max("root", F.when(~is_delayed, F.struct(*order_by)))
        .rows.filter(is_delayed)
    )
    return delayed.groupBy(
        F.col("root.delivery_id").alias("root_delivery_id"), "driver_id"
    ).agg(
        F.max_by("delivery_id", F.struct(*order_by)).alias("last_delivery_id"),
        F.count("*").alias("held_up_deliveries"),
        F.count_if("is_late").alias("late_held_up"),
    )


def compute_empty_distance(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each vehicle's loaded and empty (drop-off to next pickup) distance in kilometres.

    Both are straight-line distances between known positions, so they are comparable. The first
    pickup of a day has no empty leg, because the vehicle's overnight location is not recorded.
    """
    trips = deliveries.filter(
        all_not_null(["vehicle_id", "actual_pickup_time"])
    ).select(
        "vehicle_id",
        truncate_to_day("actual_pickup_time").alias("day"),
        "actual_pickup_time",
        "delivery_id",
        "pickup_location_id",
        "delivery_location_id",
    )
    legs = (
        OrderedGroups.of(
            trips, ["vehicle_id", "day"], ["actual_pickup_time", "delivery_id"]
        )
        .with_previous("previous_location_id", F.col("delivery_location_id"))
        .rows
    )
    valid_locations = locations.filter(is_valid_position())
    for role in ("previous", "pickup", "delivery"):
        legs = with_location(legs, valid_locations, role, "latitude", "longitude")
    totals = legs.groupBy("vehicle_id").agg(
        F.count("*").alias("trip_count"),
        F.zeroifnull(F.sum(straight_km("pickup", "delivery"))).alias("loaded_km"),
        F.zeroifnull(F.sum(straight_km("previous", "pickup"))).alias("empty_km"),
    )
    empty_pct = F.try_divide(
        100 * F.col("empty_km"), F.col("empty_km") + F.col("loaded_km")
    )
    return totals.withColumn("empty_share_pct", empty_pct)


def estimate_active_fleet(deliveries: DataFrame, days: int = 28) -> DataFrame:
    """Count deliveries and estimate distinct drivers and vehicles over a rolling `days`-day window.

    Returns one row per delivery day. Each day is aggregated into one fixed-size HLL sketch per ID
    column, and each window unions its daily sketches, so a delivery is read once rather than once
    for every window that contains it.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the ID first, because the sketch would skip the empty string, which is a valid ID.
        hashed_id = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed_id, _SKETCH_LG_K)

    scheduled = deliveries.filter(all_not_null(["scheduled_pickup_time"]))
    daily = (
        deduplicate_by_key(
            scheduled, "delivery_id", "delivery_day", "driver_id", "vehicle_id"
        )
        .groupBy(F.col("delivery_day").alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            build_hll_sketch("driver_id").alias("drivers"),
            build_hll_sketch("vehicle_id").alias("vehicles"),
        )
    )
    return (
        daily.withColumn(
            "delivery_day", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("delivery_day")
        .agg(
            F.max("day").alias("last_active_day"),
            F.sum("deliveries").alias(f"deliveries_{days}d"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(entity)).alias(
                    f"active_{entity}_{days}d"
                )
                for entity in ("drivers", "vehicles")
            ),
        )
        .filter(F.col("last_active_day") == F.col("delivery_day"))
        .drop("last_active_day")
    )


def _late_rate() -> Column:
    return percentage("late_deliveries", "total_deliveries").alias("late_rate_pct")
