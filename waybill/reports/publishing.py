"""Publish the ten standard reports from the materialized star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import union_all
from waybill.plans import marts
from waybill.plans.concurrency import run_concurrently
from waybill.reports import operations
from waybill.sources.warehouse import Warehouse

# Report name -> (report function, *input model names).
REPORTS = {
    "daily_metrics": (marts.by_day, "daily_metrics"),
    "late_trend_by_day": (operations.late_trend, "daily_metrics"),
    "zone_delay_summary": (marts.by_late_rate, "zone_delay_summary"),
    "driver_performance": (
        operations.driver_performance,
        "fact_delivery",
        "dim_driver",
    ),
    "vehicle_workload": (operations.vehicle_workload, "fact_delivery", "dim_vehicle"),
    "failed_delivery_investigation": (
        operations.failed_deliveries,
        "fact_delivery",
        "dim_location",
    ),
    "distance_bucket_performance": (
        operations.distance_bucket_performance,
        "fact_delivery",
    ),
    "event_counts_by_type": (operations.event_counts, "fact_delivery_event"),
    "peak_delivery_hours": (operations.peak_hours, "fact_delivery"),
    "duplicate_delivery_keys": (
        partial(operations.duplicate_keys, key="delivery_id"),
        "fact_delivery",
    ),
}

# Columns that hold the number of source records aggregated into a report row.
_RECORD_COUNT_COLUMNS = ("total_deliveries", "event_count", "row_count")


def publish(
    get_model: Callable[[str], DataFrame],
    target: Warehouse,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the named reports (default: all) and return summary counts for each.

    Nothing is written if a report name is unknown or a required model is missing.
    """
    if unknown := set(names or ()) - REPORTS.keys():
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    reports = {
        name: build_report(*map(get_model, model_names))
        for name, (build_report, *model_names) in REPORTS.items()
        if not names or name in names
    }

    def write_report(name: str) -> DataFrame:
        report_df = target.report(name).store(reports[name])
        count_col = next(
            (column for column in _RECORD_COUNT_COLUMNS if column in report_df.columns),
            F.lit(1),
        )
        has_late_count = "late_deliveries" in report_df.columns
        late_count = (
            F.zeroifnull(F.sum("late_deliveries"))
            if has_late_count
            else F.lit(None).cast("bigint")
        )
        return report_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("report_rows"),
            F.zeroifnull(F.sum(count_col)).alias("records_covered"),
            late_count.alias("late_covered"),
        )

    return union_all(
        future.result()
        for future in run_concurrently(target.spark, reports, write_report).values()
    )
