"""Delivery statistics by any grouping key, and the two marts built from them.

Statistics are kept as sums and counts until the last step. These are additive, so facts are
pre-aggregated to one row per driver, vehicle or location before a dimension is joined, which
avoids join skew from the hub's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import percentage, two_decimals, with_measures
from waybill.operators.frames import literal_rows
from waybill.sources.table import NO_DAY, Table

_AVERAGED_COLUMNS = (
    "delivery_duration_minutes",
    "delay_minutes",
    "delivery_attempts",
    "distance_km",
)

# Table metadata key that tracks the delivery partition folders aggregated into the daily mart.
_COUNTED_FOLDERS_KEY = "counted_folders"


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count total, delivered, failed and late deliveries."""
    return [
        F.count("*").alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias(
            "delivered_deliveries"
        ),
        F.count_if(F.col("delivery_status") == "FAILED").alias("failed_deliveries"),
        F.count_if("is_late").alias("late_deliveries"),
    ]


def aggregate_delivery_stats(facts: DataFrame, key: str) -> DataFrame:
    """Aggregate deliveries by `key` into additive sums and counts."""
    sums = [F.sum(column).alias(f"sum_{column}") for column in _AVERAGED_COLUMNS]
    counts = [F.count(column).alias(f"count_{column}") for column in _AVERAGED_COLUMNS]
    return facts.groupBy(key).agg(*outcome_counts(), *sums, *counts)


def with_rate_and_means(stats: DataFrame) -> DataFrame:
    """Add `late_delivery_rate_pct` and an `avg_` column per measure, rounded to two decimals."""
    means = {
        f"avg_{column}": two_decimals(F.try_divide(f"sum_{column}", f"count_{column}"))
        for column in _AVERAGED_COLUMNS
    }
    late_rate = two_decimals(percentage("late_deliveries", "total_deliveries"))
    return stats.withColumns({"late_delivery_rate_pct": late_rate, **means})


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Compute volume, outcome counts, late rate and averages per delivery day."""
    return with_rate_and_means(aggregate_delivery_stats(facts, "delivery_day")).select(
        "delivery_day",
        "total_deliveries",
        "delivered_deliveries",
        "failed_deliveries",
        "late_deliveries",
        "late_delivery_rate_pct",
        *(f"avg_{column}" for column in _AVERAGED_COLUMNS),
    )


def zone_delay_summary(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute volume, late rate and averages per drop-off zone (null for unknown locations)."""
    location_stats = aggregate_delivery_stats(facts, "delivery_location_id")
    zones = locations.select(F.col("location_id").alias("delivery_location_id"), "zone")
    zone_stats = (
        location_stats.join(zones, "delivery_location_id", "left")
        .groupBy("zone")
        .agg(*(F.sum(column).alias(column) for column in location_stats.columns[1:]))
    )
    return with_rate_and_means(zone_stats).select(
        "zone",
        "total_deliveries",
        "late_deliveries",
        "late_delivery_rate_pct",
        "avg_delay_minutes",
        "avg_delivery_duration_minutes",
        "avg_distance_km",
    )


def by_day(daily: DataFrame) -> DataFrame:
    """Sort the daily mart by ascending delivery day, nulls last."""
    return daily.orderBy(F.asc_nulls_last("delivery_day"))


def by_late_rate(zones: DataFrame) -> DataFrame:
    """Sort the zone mart by descending late rate, nulls first."""
    return zones.orderBy(F.desc_nulls_first("late_delivery_rate_pct"))


def refresh_daily_metrics(mart: Table, deliveries: Table) -> DataFrame:
    """Recompute the metrics for the delivery partitions that changed since the last refresh.

    No other partitions are read. A failed or missed refresh is caught up by the next one, and days
    with no remaining deliveries are removed. Returns the mart with a `refreshed` flag.
    """
    previous = mart.version().marks.get(_COUNTED_FOLDERS_KEY, {})
    current = deliveries.version().folders
    changed_days = {
        day for day in {*previous, *current} if previous.get(day) != current.get(day)
    }
    partitions = literal_rows(mart.spark, zip(changed_days), "name string")
    keys = partitions.select(F.col("name").try_cast("date").alias("delivery_day"))
    mart.replace(
        keys,
        daily_metrics(with_measures(deliveries.read(changed_days))),
        {_COUNTED_FOLDERS_KEY: current},
    )
    partition_name = F.coalesce(F.col("delivery_day").cast("string"), F.lit(NO_DAY))
    return mart.read().withColumn("refreshed", partition_name.isin(changed_days))
