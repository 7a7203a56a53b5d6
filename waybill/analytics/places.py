"""Zone and location analytics: lateness, load and distance plausibility.

The functions expect deliveries with their derived columns. Duplicate deliveries are counted once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.measures import is_valid_position, percentage, straight_km
from waybill.functions.times import truncate_to_day, truncate_to_month, seconds_between
from waybill.operators.dedup import all_not_null, deduplicate_by_key
from waybill.operators.joins import as_of_join
from waybill.operators.ordered import OrderedGroups
from waybill.plans.star_schema import with_location
from waybill.schemas import FINAL_STATUSES

# A reported distance is plausible between the straight-line distance minus SHORT_TOLERANCE_KM
# and MAX_DETOUR_FACTOR times the straight-line distance plus LONG_TOLERANCE_KM.
SHORT_TOLERANCE_KM = 0.5
LONG_TOLERANCE_KM = 2.0
MAX_DETOUR_FACTOR = 3

# Accuracy for percentile_approx; the maximum relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _late_counts() -> list[Column]:
    return [
        F.count("*").alias("total_deliveries"),
        F.count_if("is_late").alias("late_deliveries"),
    ]


def get_dated_deliveries_with_zone(
    deliveries: DataFrame, locations: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate scheduled deliveries, returning `delivery_day`, drop-off `zone` and `columns`."""
    scheduled = deliveries.filter(all_not_null(["scheduled_pickup_time"]))
    deduplicated = deduplicate_by_key(
        scheduled, "delivery_id", "delivery_location_id", "delivery_day", *columns
    )
    enriched = with_location(deduplicated, locations, "delivery", "zone")
    return enriched.withColumnRenamed("delivery_zone", "zone")


def compute_lane_delays(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Attribute the delay for each pair of zones to late pickup and slow transit."""
    pickup_cols = ("scheduled_pickup_time", "actual_pickup_time")
    arrival_cols = ("scheduled_delivery_time", "actual_delivery_time")
    trips = deduplicate_by_key(
        deliveries.filter(all_not_null(pickup_cols + arrival_cols)),
        "delivery_id",
        "pickup_location_id",
        "delivery_location_id",
        "is_late",
        seconds_between(*pickup_cols).alias("pickup_delay"),
        (seconds_between(*arrival_cols) - seconds_between(*pickup_cols)).alias(
            "overrun"
        ),
    )
    for role in ("pickup", "delivery"):
        trips = with_location(trips, locations, role, "zone")
    caused_by_pickup = F.col("pickup_delay") >= F.col("overrun")
    return trips.groupBy("pickup_zone", "delivery_zone").agg(
        *_late_counts(),
        F.count_if(F.col("is_late") & caused_by_pickup).alias("late_by_pickup"),
        F.count_if(F.col("is_late") & ~caused_by_pickup).alias("late_by_transit"),
        (F.avg("pickup_delay") / 60).alias("avg_pickup_delay_minutes"),
        (F.avg("overrun") / 60).alias("avg_overrun_minutes"),
    )


def compute_rolling_late_rate(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each zone's rolling seven-day late rate and prior-week rate, filling date gaps."""
    daily_counts = (
        get_dated_deliveries_with_zone(deliveries, locations, "is_late")
        .groupBy("zone", F.col("delivery_day").alias("busy_day"))
        .agg(*_late_counts())
    )
    date_bounds = deliveries.agg(
        F.array(F.min("delivery_day"), F.max("delivery_day"))
    ).scalar()

    # Fill date gaps by expanding each day with deliveries into a range up to the zone's next such
    # day. The zone's first and last ranges extend to the overall minimum and maximum dates.
    zone_window = Window.partitionBy("zone").orderBy("busy_day")
    date_ranges = daily_counts.withColumn("span", date_bounds).withColumns(
        {
            "since": F.when(F.row_number().over(zone_window) > 1, F.col("busy_day")),
            "until": F.date_sub(F.lead("busy_day").over(zone_window), 1),
        }
    )
    days = F.sequence(
        F.coalesce("since", F.col("span")[0]), F.coalesce("until", F.col("span")[1])
    )
    has_deliveries = F.col("delivery_day") == F.col("busy_day")
    gap_filled = date_ranges.withColumn("delivery_day", F.explode(days)).select(
        "zone",
        "delivery_day",
        *(
            F.when(has_deliveries, F.col(c)).otherwise(0).alias(c)
            for c in ("total_deliveries", "late_deliveries")
        ),
    )

    calendar_window = Window.partitionBy("zone").orderBy("delivery_day")
    rolling_window = calendar_window.rowsBetween(-6, Window.currentRow)
    return (
        gap_filled.withColumn(
            "total_7d", F.sum("total_deliveries").over(rolling_window)
        )
        .withColumn("late_7d", F.sum("late_deliveries").over(rolling_window))
        .withColumn("late_rate_7d_pct", percentage("late_7d", "total_7d"))
        .withColumn(
            "prior_rate_7d_pct", F.lag("late_rate_7d_pct", 7).over(calendar_window)
        )
    )


def compute_rezoning_impact(
    deliveries: DataFrame, snapshots: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count deliveries by their drop-off zone as of the delivery day and their current zone.

    Args:
        deliveries: one row per delivery.
        snapshots: `location_id`, `listed_on` and `zone`, one row per location and day.
    """
    daily_counts = (
        deliveries.filter(all_not_null(["delivery_day"]))
        .groupBy("delivery_location_id", "delivery_day")
        .agg(*_late_counts())
    )
    zone_history = snapshots.select(
        F.col("location_id").alias("delivery_location_id"),
        F.col("listed_on").alias("delivery_day"),
        F.col("zone").alias("zone_then"),
    )
    with_zone_as_of = as_of_join(
        daily_counts, zone_history, "delivery_location_id", "delivery_day"
    )
    return (
        with_location(with_zone_as_of, locations, "delivery", "zone")
        .groupBy("zone_then", F.col("delivery_zone").alias("zone_now"))
        .agg(*(F.sum(c).alias(c) for c in ("total_deliveries", "late_deliveries")))
    )


def find_implausible_distances(
    deliveries: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find deliveries whose reported distance is too short or too long for their coordinates."""
    valid_locations = locations.filter(is_valid_position())
    trips = deliveries.filter(all_not_null(["distance_km"]))
    for role in ("pickup", "delivery"):
        trips = with_location(trips, valid_locations, role, "latitude", "longitude")
    trips = trips.withColumn("straight_km", straight_km("pickup", "delivery"))
    reported_km = F.col("distance_km")
    direct_km = F.col("straight_km")
    finding = F.when(reported_km < direct_km - SHORT_TOLERANCE_KM, "TOO_SHORT").when(
        reported_km > MAX_DETOUR_FACTOR * direct_km + LONG_TOLERANCE_KM, "TOO_LONG"
    )
    flagged = trips.filter(finding.isNotNull())
    return deduplicate_by_key(
        flagged, "delivery_id", reported_km, direct_km, finding.alias("finding")
    )


def compute_peak_load(deliveries: DataFrame) -> DataFrame:
    """Compute each pickup location's peak concurrent deliveries and when it was first reached."""
    trips = deliveries.filter(
        all_not_null(["pickup_location_id"])
        & (F.col("actual_delivery_time") > F.col("actual_pickup_time"))
    )
    endpoints = F.create_map(
        F.lit(1), "actual_pickup_time", F.lit(-1), "actual_delivery_time"
    )
    deltas = trips.select(
        "pickup_location_id", "delivery_id", F.explode(endpoints).alias("step", "time")
    )
    # On timestamp ties, arrivals (-1) sort before departures, so back-to-back trips do not overlap.
    departures = (
        OrderedGroups.of(
            deltas, ["pickup_location_id"], ["time", "step", "delivery_id"]
        )
        .with_earlier_sum("before", F.col("step"))
        .rows.filter(F.col("step") == 1)
    )
    in_transit_count = F.zeroifnull("before") + 1
    return departures.groupBy("pickup_location_id").agg(
        F.count("*").alias("total_deliveries"),
        F.max(in_transit_count).alias("peak_open"),
        F.min_by("time", F.struct(-in_transit_count, "time")).alias("peak_time"),
    )


def compute_overdue_backlog(
    deliveries: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the end-of-day backlog of overdue deliveries per drop-off zone.

    A delivery is overdue from its due date until its actual delivery date or, if that is missing,
    its first final-status scan. A delivery with a final status but neither timestamp is treated as
    closed on its due date. Each zone has one row per day, from its first overdue delivery to the
    last backlog change in any zone.
    """
    final_scans = (
        events.filter(F.col("status").isin(*FINAL_STATUSES))
        .groupBy("delivery_id")
        .agg(F.min("event_timestamp").alias("final_scan"))
    )
    due_date = F.col("due")
    closed_date = F.col("closed")
    candidates = deduplicate_by_key(
        deliveries.filter(all_not_null(["scheduled_delivery_time"])),
        "delivery_id",
        "delivery_location_id",
        F.col("delivery_status").isin(*FINAL_STATUSES).alias("ended"),
        truncate_to_day("scheduled_delivery_time").alias("due"),
        truncate_to_day("actual_delivery_time").alias("closed"),
    ).filter(closed_date.isNull() | (closed_date > due_date))
    overdue = (
        candidates.join(final_scans, "delivery_id", "left")
        .withColumn(
            "closed",
            F.coalesce(
                closed_date,
                truncate_to_day("final_scan"),
                F.when(F.col("ended"), due_date),
            ),
        )
        .filter(closed_date.isNull() | (closed_date > due_date))
    )
    daily_changes = (
        with_location(overdue, locations, "delivery", "zone")
        .select(
            "delivery_zone",
            F.posexplode(F.array(due_date, closed_date)).alias("clears", "day"),
        )
        .filter(F.col("day").isNotNull())
        .groupBy(F.col("delivery_zone").alias("zone"), "day")
        .agg(
            F.sum(1 - F.col("clears")).alias("newly_overdue"),
            F.sum("clears").alias("cleared"),
        )
    )
    zone_window = Window.partitionBy("zone").orderBy("day")
    net_change = F.col("newly_overdue") - F.col("cleared")
    last_day = daily_changes.agg(F.max("day")).scalar()
    date_ranges = daily_changes.withColumn("last_day", last_day).withColumns(
        {
            "backlog": F.sum(net_change).over(zone_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(zone_window), 1), "last_day"
            ),
        }
    )
    days = F.posexplode(F.sequence("day", "until")).alias("days_since", "each_day")
    has_changes = F.col("days_since") == 0
    return date_ranges.select("*", days).select(
        "zone",
        F.col("each_day").alias("day"),
        *(
            F.when(has_changes, F.col(c)).otherwise(0).alias(c)
            for c in ("newly_overdue", "cleared")
        ),
        "backlog",
    )


def estimate_delay_percentiles(
    deliveries: DataFrame, locations: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per month and drop-off zone."""
    percentiles = (50, 90, 99)
    completed = deliveries.filter(
        all_not_null(["scheduled_delivery_time", "actual_delivery_time"])
    )
    estimates = F.percentile_approx(
        "delay_minutes", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        get_dated_deliveries_with_zone(completed, locations, "delay_minutes")
        .groupBy(truncate_to_month("delivery_day").alias("month_start"), "zone")
        .agg(
            F.count("*").alias("delivery_count"),
            *(
                estimates[i].alias(f"p{p}_delay_minutes")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def estimate_busiest_locations(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every location with more than `min_share` of a month's scans and none below half that.

    Each task keeps one frequent-items sketch per month, so shuffle size does not grow with the
    number of locations. A sketch with k counters has a count error below 3.5/k of the month's
    scans; it is sized to keep that error below `min_share` / 4 on either side of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    monthly_top_k = (
        events.filter(all_not_null(["location_id", "event_timestamp"]))
        .groupBy(truncate_to_month("event_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("month_events"),
            F.expr(f"approx_top_k(location_id, {top_k}, {num_counters})").alias(
                "busiest"
            ),
        )
    )
    return monthly_top_k.select(
        "month_start",
        F.inline("busiest").alias("location_id", "estimated_events"),
        "month_events",
    ).filter(F.col("estimated_events") > 0.75 * min_share * F.col("month_events"))
