"""The standard reports. Each takes star schema models and returns a sorted DataFrame.

Nulls sort as the greatest value, as they do in most warehouses: last ascending, first descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import DISTANCE_BUCKETS, two_decimals
from waybill.plans.marts import aggregate_delivery_stats, with_rate_and_means
from waybill.plans.star_schema import with_location

_REPORT_COLUMN_RENAMES = {
    "late_delivery_rate_pct": "late_rate_pct",
    "avg_delivery_attempts": "avg_attempts",
    "avg_delivery_duration_minutes": "avg_duration_minutes",
}
_TIMING_COLUMNS = (
    "total_deliveries",
    "avg_duration_minutes",
    "avg_delay_minutes",
    "late_rate_pct",
)


def _compute_delivery_stats(facts: DataFrame, key: str) -> DataFrame:
    return with_rate_and_means(aggregate_delivery_stats(facts, key)).withColumnsRenamed(
        _REPORT_COLUMN_RENAMES
    )


def driver_performance(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return volume, outcomes and lateness per known driver, highest volume first."""
    return (
        _compute_delivery_stats(facts, "driver_id")
        .join(drivers, "driver_id")
        .select(
            "driver_id",
            "name",
            "region",
            "total_deliveries",
            "delivered_deliveries",
            "failed_deliveries",
            "late_deliveries",
            "late_rate_pct",
            "avg_attempts",
            "avg_distance_km",
        )
        .orderBy(F.desc("total_deliveries"), F.desc("late_rate_pct"), "driver_id")
    )


def vehicle_workload(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return distance driven, attempts and lateness per known vehicle, highest volume first."""
    return (
        _compute_delivery_stats(facts, "vehicle_id")
        .join(vehicles, "vehicle_id")
        .select(
            "vehicle_id",
            "vehicle_type",
            "capacity_kg",
            "total_deliveries",
            two_decimals(F.col("sum_distance_km")).alias("total_distance_km"),
            "avg_distance_km",
            "avg_attempts",
            "late_deliveries",
            "late_rate_pct",
        )
        .orderBy(F.desc("total_deliveries"), "vehicle_id")
    )


def failed_deliveries(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return failed deliveries with pickup and delivery city and zone, most attempts first."""
    failed_df = facts.filter(F.col("delivery_status") == "FAILED")
    for role in ("pickup", "delivery"):
        failed_df = with_location(failed_df, locations, role, "city", "zone")
    sort_cols = ["delivery_attempts", "delay_minutes", "distance_km"]
    return failed_df.select(
        "delivery_id",
        "driver_id",
        "vehicle_id",
        "pickup_city",
        "pickup_zone",
        "delivery_city",
        "delivery_zone",
        "delivery_attempts",
        "distance_km",
        "delay_minutes",
        "delivery_status",
    ).orderBy(*map(F.desc_nulls_first, sort_cols), "delivery_id")


def late_trend(daily_metrics: DataFrame) -> DataFrame:
    """Return the daily late rate and average delay."""
    return daily_metrics.select(
        "delivery_day",
        "total_deliveries",
        "late_deliveries",
        "late_delivery_rate_pct",
        "avg_delay_minutes",
    ).orderBy(F.asc_nulls_last("delivery_day"))


def distance_bucket_performance(facts: DataFrame) -> DataFrame:
    """Return duration, delay and lateness per distance bucket, shortest distance first."""
    bucket_order = F.array_position(
        F.lit(list(DISTANCE_BUCKETS)), F.col("distance_bucket")
    )
    stats_df = _compute_delivery_stats(facts, "distance_bucket")
    return stats_df.select("distance_bucket", *_TIMING_COLUMNS).orderBy(bucket_order)


def peak_hours(facts: DataFrame) -> DataFrame:
    """Return volume, duration, delay and lateness per hour of scheduled pickup."""
    stats_df = _compute_delivery_stats(facts, "delivery_hour").select(
        "delivery_hour", *_TIMING_COLUMNS
    )
    return stats_df.orderBy(F.asc_nulls_last("delivery_hour"))


def event_counts(events: DataFrame) -> DataFrame:
    """Count events by type and status, most frequent first."""
    counts_df = events.groupBy("event_type", "status").agg(
        F.count("*").alias("event_count")
    )
    return counts_df.orderBy(
        F.desc("event_count"), *map(F.asc_nulls_last, ["event_type", "status"])
    )


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row counts. Idempotent loads never produce any."""
    counts_df = rows.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts_df.filter(F.col("row_count") > 1).orderBy(F.desc("row_count"), key)
