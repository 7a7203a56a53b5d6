"""Job entry points that run the standard reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill import upkeep
from waybill.plans.star_schema import folder_source, input_models, rebuild_models
from waybill.reports import operations
from waybill.sources.warehouse import Warehouse


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, outcomes and lateness per driver."""
    get_model = input_models(spark, data_dir)
    return operations.driver_performance(
        get_model("stg_deliveries"), get_model("dim_driver")
    )


def vehicle_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance driven, attempts and lateness per vehicle."""
    get_model = input_models(spark, data_dir)
    return operations.vehicle_workload(
        get_model("stg_deliveries"), get_model("dim_vehicle")
    )


def failed_delivery_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed deliveries with their pickup and delivery cities and zones."""
    get_model = input_models(spark, data_dir)
    return operations.failed_deliveries(
        get_model("fact_delivery"), get_model("dim_location")
    )


def late_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily late rate and average delay."""
    return operations.late_trend(input_models(spark, data_dir)("daily_metrics"))


def distance_bucket_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duration, delay and lateness across distance buckets."""
    return operations.distance_bucket_performance(
        input_models(spark, data_dir)("stg_deliveries")
    )


def event_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery events by type and status."""
    return operations.event_counts(input_models(spark, data_dir)("fact_delivery_event"))


def peak_delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duration, delay and lateness by hour of scheduled pickup."""
    return operations.peak_hours(input_models(spark, data_dir)("stg_deliveries"))


def duplicate_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate delivery ids with their row counts."""
    return operations.duplicate_keys(
        input_models(spark, data_dir)("stg_deliveries"), "delivery_id"
    )


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the models, publish all ten reports, and return summary counts for each report."""
    warehouse = Warehouse.at(spark, output_dir)
    rebuild_models(warehouse, folder_source(spark, data_dir)).raise_on_failure()
    return upkeep.publish_stored_reports(spark, warehouse.root)
