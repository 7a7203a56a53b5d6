"""Job entry points that run the audits on a directory of input tables.

Jobs that persist a table write it under `output_dir`, which defaults to a new directory in the
session's shared storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.audits import history, landing, loads, records
from waybill.operators.compare import difference_summary
from waybill.operators.frames import (
    Dates,
    create_dates_df,
    on_dates,
    collect_run_dates,
    union_all,
)
from waybill.plans.extract import check_completeness
from waybill.plans.load import load
from waybill.plans.transform import Batch, transform_tables
from waybill.schemas import (
    DELIVERIES,
    DIMENSIONS,
    DRIVERS,
    ENTITIES,
    EVENTS,
    FACTS,
    RUN_DATE,
)
from waybill.sources.inputs import Inputs
from waybill.sources.raw_zone import (
    current_files,
    filter_by_files,
    read_landings,
    parse_records,
)
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source reliability: failed requests, retried pages and lost pages."""
    return landing.compute_fetch_reliability(
        Inputs(spark, data_dir).table("source_pages")
    )


def extraction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful extraction's record count with the total the source declared."""
    return check_completeness(Inputs(spark, data_dir).table("source_pages"))


def read_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current event envelopes into records with their source file and position."""
    files = Inputs(spark, data_dir).table("raw_files")
    landings = read_landings(spark, files, entities=[EVENTS.name])
    return filter_by_files(parse_records(landings, EVENTS), current_files(landings))


def rerun_landing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether re-extracting a date produced the same records."""
    return landing.diff_relanded_files(Inputs(spark, data_dir).table("raw_files"))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the raw files, and whether the schema declares each field."""
    landings = read_landings(spark, Inputs(spark, data_dir).table("raw_files"))
    return landing.profile_raw_fields(landings)


def quarantine_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Quarantine the full delivery records the transform rejects and return the reasons."""
    batch = Batch.of_tables(Inputs(spark, data_dir))
    table = Warehouse.at(spark, output_dir).audit("quarantine", RUN_DATE)
    rejected_df = records.get_rejected_records(batch.on_dates(dates), DELIVERIES)
    quarantined_df = _overwrite_date_partitions(
        table, rejected_df, _resolve_run_dates(batch, dates)
    )
    return quarantined_df.select(
        "record_seq", RUN_DATE, "delivery_id", "first_reason", "reasons"
    )


def run_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts against null-key, duplicate, orphan and retained rows."""
    return records.reconcile_row_counts(Batch.of_tables(Inputs(spark, data_dir)))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that would break an upsert of the raw records."""
    return records.find_key_conflicts(Batch.of_tables(Inputs(spark, data_dir)).records)


def parse_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw timestamps and numbers that the transform silently parses to null."""
    return records.profile_parse_failures(
        Batch.of_tables(Inputs(spark, data_dir), FACTS).records
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days from event time to first arrival for deliveries and events."""
    return records.compute_arrival_lags(
        Batch.of_tables(Inputs(spark, data_dir), FACTS).records
    )


def feed_volume_monitor(
    spark: SparkSession, data_dir: str, last: dt.date | None = None
) -> DataFrame:
    """Flag run dates where a feed's row count is zero or far outside the previous week's range."""
    return records.check_feed_volumes(
        Batch.of_tables(Inputs(spark, data_dir)).records, last
    )


def batch_acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Write each date's processed deliveries and validate the output before it is loaded."""
    batch = Batch.of_tables(Inputs(spark, data_dir))
    warehouse = Warehouse.at(spark, output_dir)
    dates = _resolve_run_dates(batch, dates)
    transform_tables(batch, warehouse, [DELIVERIES], dates)
    return records.check_batch_acceptance(
        on_dates(warehouse.processed(DELIVERIES).read(), dates), dates
    )


def check_failing_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the warehouse records that fail data quality checks so they can be corrected."""
    inputs = Inputs(spark, data_dir)
    tables = {e: inputs.records(e) for e in DIMENSIONS} | {
        e: inputs.history(e) for e in FACTS
    }
    table = Warehouse.at(spark, output_dir).audit("failing_records")
    return table.store(loads.failing_records(tables))


def merge_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Record, by run date, whether each loaded delivery was inserted, updated or unchanged."""
    inputs = Inputs(spark, data_dir)
    batch = Batch.of_tables(inputs)
    changes = loads.build_change_feed(
        inputs.history(DELIVERIES), batch.processed(DELIVERIES)
    )
    table = Warehouse.at(spark, output_dir).audit("delivery_changes", RUN_DATE)
    return _overwrite_date_partitions(
        table, on_dates(changes, dates), _resolve_run_dates(batch, dates)
    )


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the load is idempotent by loading all records twice and comparing each table.

    Runs in a new, isolated warehouse. `only_before` and `only_after` must be 0.
    """
    warehouse = Warehouse.at(spark, None)
    transform_tables(Batch.of_tables(Inputs(spark, data_dir)), warehouse)

    def load_staging_tables() -> list[DataFrame]:
        load(warehouse).raise_on_failure()
        return [warehouse.staging(entity).read() for entity in ENTITIES]

    return union_all(
        difference_summary(before_df, after_df).select(
            F.lit(entity.dataset).alias("dataset"), "*"
        )
        for entity, before_df, after_df in zip(
            ENTITIES, load_staging_tables(), load_staging_tables()
        )
    )


def rerun_rollback_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the newer rows that reloading an earlier run date would overwrite."""
    return loads.compute_rollback_risk(Batch.of_tables(Inputs(spark, data_dir)))


def recover_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store for upsert the events dropped only because their delivery arrived in another run."""
    inputs = Inputs(spark, data_dir)
    events = loads.find_recoverable_events(
        Batch.of_tables(inputs), *map(inputs.history, FACTS)
    )
    table = Warehouse.at(spark, output_dir).audit("recovered_events")
    return table.store(events.select(*EVENTS.staging_schema.fieldNames()))


def recover_rejected_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store for upsert the deliveries dropped only because a dimension snapshot lacked a key."""
    deliveries = loads.find_recoverable_deliveries(
        Batch.of_tables(Inputs(spark, data_dir))
    )
    table = Warehouse.at(spark, output_dir).audit("recovered_deliveries")
    return table.store(deliveries.select(*DELIVERIES.staging_schema.fieldNames()))


def driver_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each driver's attributes."""
    versions = history.build_scd2_history(
        Inputs(spark, data_dir).records(DRIVERS), DRIVERS
    )
    return Warehouse.at(spark, output_dir).model("dim_driver_history").store(versions)


def dimension_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drivers, vehicles and locations added, removed or changed between snapshots."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        history.diff_snapshots(inputs.records(entity), entity) for entity in DIMENSIONS
    )


def _resolve_run_dates(batch: Batch, dates: Dates) -> Collection[dt.date]:
    return collect_run_dates(batch.records[DELIVERIES]) if dates is None else dates


def _overwrite_date_partitions(
    table: Table, rows: DataFrame, dates: Collection[dt.date]
) -> DataFrame:
    """Overwrite the given date partitions and read them back."""
    table.replace(create_dates_df(table.spark, dates), rows)
    return on_dates(table.read(), dates)
