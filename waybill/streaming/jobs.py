"""Streaming job entry points. Each processes the new input in a data directory and then stops.

Tables and checkpoints are written under `output_dir`. Rerunning with the same directory resumes
from the checkpoint; by default, a job starts from scratch in the session's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.star_schema import input_models
from waybill.plans.transform import Batch
from waybill.schemas import DELIVERIES, DIMENSIONS
from waybill.sources.inputs import Inputs
from waybill.sources.warehouse import Warehouse
from waybill.streaming import ingest, tracking


def stream_raw_zone_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw files on arrival, accepting valid files and quarantining invalid ones."""
    files = Inputs(spark, data_dir).stream("raw_files")
    validation_results = ingest.gate_files(
        files, Warehouse.at(spark, output_dir)
    ).when_done()
    return validation_results.select("file_id", "path", "code", "actual_count")


def stream_transform_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform each run as soon as its five raw files have landed and are valid."""
    files = Inputs(spark, data_dir).stream("raw_files")
    return ingest.transform_runs(files, Warehouse.at(spark, output_dir)).when_done()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the event stream, preserving corrections."""
    records = Inputs(spark, data_dir).stream("delivery_events")
    return ingest.deduplicate_events(
        records, Warehouse.at(spark, output_dir)
    ).when_done()


def stream_merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivery records into the delivery table as they arrive."""
    inputs = Inputs(spark, data_dir)
    return ingest.merge_deliveries(
        inputs.stream("deliveries"),
        Batch.of_tables(inputs, DIMENSIONS),
        inputs.history(DELIVERIES),
        Warehouse.at(spark, output_dir),
    ).when_done()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts as new record versions correct deliveries or change their dates."""
    records = Inputs(spark, data_dir).stream("deliveries")
    return tracking.daily_counts(records, Warehouse.at(spark, output_dir)).when_done()


def stream_delivery_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a tracking table with each delivery's latest status and location."""
    records = Inputs(spark, data_dir).stream("delivery_events")
    return tracking.delivery_status(
        records, Warehouse.at(spark, output_dir)
    ).when_done()


def stream_hourly_zone_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count scans, completions and failures per zone and hour as events arrive."""
    return tracking.hourly_zone_events(
        Inputs(spark, data_dir).stream("staged_events"),
        input_models(spark, data_dir)("dim_location"),
        Warehouse.at(spark, output_dir),
    ).when_done()


def stream_late_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the delivery and event streams, and alert on late delivery scans."""
    inputs = Inputs(spark, data_dir)
    return tracking.late_alerts(
        inputs.stream("staged_deliveries"),
        inputs.stream("staged_events"),
        Warehouse.at(spark, output_dir),
    ).when_done()


def stream_stalled_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect in-progress deliveries with no scans for more than three hours."""
    events = Inputs(spark, data_dir).stream("staged_events")
    return tracking.detect_stalled_deliveries(
        events, Warehouse.at(spark, output_dir)
    ).when_done()
