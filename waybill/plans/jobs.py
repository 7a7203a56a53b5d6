"""Job entry points that run the daily pipeline steps on a directory of input tables.

Each job writes under `output_dir`, by default a new directory in the session's shared storage, and
returns what it wrote. A step that continues past a failed file, dataset or check logs an error on
completion; with `strict`, its job raises `StepFailedError` after all other output is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import upkeep
from waybill.functions.times import truncate_to_day
from waybill.operators.frames import (
    Dates,
    conform_to_schema,
    on_dates,
    collect_run_dates,
)
from waybill.operators.joins import skew_join
from waybill.operators.upsert import upsert
from waybill.plans import gate, marts, star_schema
from waybill.plans.backfill import backfill
from waybill.plans.checks import run_checks
from waybill.plans.concurrency import together
from waybill.plans.daily_run import RunOutcome, run_daily
from waybill.plans.extract import extract
from waybill.plans.journal import DEFAULT_LEASE
from waybill.plans.load import import_tables, load
from waybill.plans.outcome import Outcome
from waybill.plans.star_schema import (
    folder_source,
    input_models,
    input_source,
    model_views,
)
from waybill.plans.transform import (
    Batch,
    transform_files,
    transform_tables,
    with_stored_counts,
)
from waybill.schemas import (
    DELIVERIES,
    DELIVERIES_AND_DIMENSIONS,
    DEPOT_RUN,
    DRIVERS,
    ENTITIES,
    EVENTS,
    FACTS,
    RUN_DATE,
    Entity,
    select_entities,
)
from waybill.session import tasks_sized_for
from waybill.sources import raw_zone
from waybill.sources.folders import materialize, scratch_folder
from waybill.sources.inputs import Inputs
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse

# Default run date to revert in the rollback drill.
DRILL_DATE = dt.date(2026, 2, 18)


def extract_to_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    entities: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the fetched pages to the raw zone as JSON envelopes and report extraction statuses."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = Inputs(spark, data_dir).table("source_pages")
    report_table = warehouse.audit("extractions")
    outcome = extract(responses, warehouse.raw_zone, report_table, dates, entities)
    return outcome.checked_report(strict).drop("last_page", "checksum")


def validate_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    raw_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each run's five envelopes, read from the `raw_files` table or from `raw_folder`."""
    report_table = Warehouse.at(spark, output_dir).audit("raw_gate")
    validated = gate.validate_files(_landings(spark, data_dir, dates, raw_folder))
    return (
        gate.validate(validated, report_table, dates)
        .checked_report(strict)
        .drop("path", "file_id")
    )


def transform_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Transform runs that pass validation into five processed datasets; return their deliveries."""
    warehouse = Warehouse.at(spark, output_dir)
    landings = _landings(spark, data_dir, dates, raw_folder)
    report = gate.validate(
        gate.validate_files(landings), warehouse.audit("raw_gate"), dates
    ).report
    transform_files(landings, report, warehouse)
    deliveries, events = (
        on_dates(warehouse.processed(fact).read(), dates) for fact in FACTS
    )
    valid_deliveries = skew_join(
        deliveries, report.filter("run_passed"), DEPOT_RUN, "left_semi"
    )
    return _with_event_count(valid_deliveries, events, [*DEPOT_RUN, "delivery_id"])


def transform_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Transform parsed delivery records into processed facts, partitioned by run date."""
    warehouse = Warehouse.at(spark, output_dir)
    _transform_fact(Inputs(spark, data_dir), warehouse, DELIVERIES, dates)
    return on_dates(warehouse.processed(DELIVERIES).read(), dates).drop("depot_id")


def transform_delivery_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Transform the parsed events of each run's accepted deliveries into processed facts."""
    warehouse = Warehouse.at(spark, output_dir)
    _transform_fact(Inputs(spark, data_dir), warehouse, EVENTS, dates)
    return on_dates(warehouse.processed(EVENTS).read(), dates).drop("depot_id")


def rerun_replaces_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each run's original files, then reprocess the runs that were re-ingested.

    Returns each run's rerun outcome and its stored row counts after each pass.
    """
    warehouse = Warehouse.at(spark, output_dir)
    landings = _landings(spark, data_dir)

    def validate_and_transform(files: DataFrame) -> DataFrame:
        report = gate.validate(files, warehouse.audit("raw_gate")).report
        transform_files(landings, report, warehouse, FACTS)
        return report.select(*DEPOT_RUN, "run_passed").distinct()

    with scratch_folder(spark) as scratch:
        validated = materialize(gate.validate_files(landings).drop("body"), scratch)
        runs = validate_and_transform(
            raw_zone.filter_by_files(validated, raw_zone.first_files(validated))
        ).drop("run_passed")
        runs = with_stored_counts(runs, warehouse, "first_deliveries", "first_events")
        runs = warehouse.audit("first_pass").store(runs)
        reruns = validate_and_transform(raw_zone.filter_relanded_runs(validated))
    runs = with_stored_counts(runs, warehouse, "final_deliveries", "final_events")
    outcome = (
        F.when(F.col("run_passed").isNull(), "NOT_RERUN")
        .when(F.col("run_passed"), "REPLACED")
        .otherwise("RERUN_REJECTED")
    )
    count_columns = [column for column in runs.columns if column not in DEPOT_RUN]
    return runs.join(reruns, DEPOT_RUN, "left").select(
        *DEPOT_RUN, outcome.alias("outcome"), *count_columns
    )


def load_staging_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    datasets: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Process the record tables, merge them into the warehouse tables and summarize each load."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    outcome = _load_records(inputs, warehouse, dates, datasets)
    return outcome.checked_report(strict).drop("null_values", "error")


def revert_run_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DRILL_DATE,
) -> DataFrame:
    """Run a rollback drill: load all run dates, roll one back, and report the action per key."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    with tasks_sized_for(*map(inputs.records, ENTITIES), *map(inputs.history, FACTS)):
        _load_records(inputs, warehouse).raise_on_failure()
        return upkeep.roll_back_run_date(spark, warehouse.root, run_date, data_dir)


def audit_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the models, load the record tables, and report how stale each model is afterwards."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    with tasks_sized_for(*map(inputs.records, ENTITIES), *map(inputs.history, FACTS)):
        together(
            spark,
            lambda: star_schema.rebuild_models(
                warehouse, input_source(inputs)
            ).raise_on_failure(),
            lambda: _load_records(inputs, warehouse).raise_on_failure(),
        )
        return upkeep.audit_warehouse(spark, warehouse.root, strict=strict)


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Upsert each run date's processed deliveries into the stored delivery table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    merged = _merge_fact(inputs, warehouse, DELIVERIES, dates)
    delivery_day = truncate_to_day("scheduled_pickup_time").alias("delivery_day")
    return merged.select(*DELIVERIES.columns, delivery_day, RUN_DATE)


def merge_delivery_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Upsert each run date's processed events into the stored event table."""
    return _merge_fact(
        Inputs(spark, data_dir), Warehouse.at(spark, output_dir), EVENTS, dates
    )


def merge_assignment_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Upsert each run date's driver and vehicle pairs into the assignments table."""
    inputs = Inputs(spark, data_dir)
    key_columns = ["driver_id", "vehicle_id"]
    assignments = Warehouse.at(spark, output_dir).model("driver_vehicle_assignments")
    if not assignments.exists():
        assignments.overwrite(
            inputs.history(DELIVERIES).select(*key_columns).distinct()
        )
    batches = (
        on_dates(inputs.records(DELIVERIES), dates)
        .select(RUN_DATE, *key_columns)
        .distinct()
    )
    upsert(assignments, batches, key_columns, precedence=[RUN_DATE])
    return assignments.read()


def typed_load_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load driver files into the driver schema, matching fields by case-insensitive name."""
    files = Inputs(spark, data_dir).table("raw_files")
    landings = raw_zone.read_landings(spark, files, entities=[DRIVERS.name])
    records = raw_zone.parse_records_ignore_case(landings, DRIVERS)
    records = raw_zone.filter_by_files(records, raw_zone.current_files(landings))
    typed_records = conform_to_schema(
        records, DRIVERS.schema, keep=[*DEPOT_RUN, "record_no"]
    )
    return Warehouse.at(spark, output_dir).model("landed_drivers").store(typed_records)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_days: int | None = star_schema.CALENDAR_DAYS,
) -> DataFrame:
    """Rebuild the 13 models, and count the rows and keys of each written table."""
    warehouse = Warehouse.at(spark, output_dir)
    models = star_schema.with_calendar(max_days)
    star_schema.rebuild_models(
        warehouse, folder_source(spark, data_dir), models
    ).raise_on_failure()
    return star_schema.measure_models(warehouse)


def run_data_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the 34 data quality checks on stored models, or on models built from the input tables."""
    report_table = Warehouse.at(spark, output_dir).audit("data_checks")
    return run_checks(input_models(spark, data_dir), report_table).checked_report(
        strict
    )


def dim_driver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the driver dimension from the daily driver snapshots."""
    return _build_model(spark, data_dir, output_dir, "dim_driver")


def dim_vehicle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vehicle dimension from the daily vehicle snapshots."""
    return _build_model(spark, data_dir, output_dir, "dim_vehicle")


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location dimension from the daily location snapshots."""
    return _build_model(spark, data_dir, output_dir, "dim_location")


def dim_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_days: int | None = star_schema.CALENDAR_DAYS,
) -> DataFrame:
    """Build the date dimension over the range of delivery days, capped at `max_days`."""
    get_view = model_views(
        folder_source(spark, data_dir), star_schema.with_calendar(max_days)
    )
    return _get_model_table(spark, output_dir, "dim_date").store(get_view("dim_date"))


def fact_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the delivery fact table, with its measures and resolved driver and vehicle ids."""
    return _build_model(spark, data_dir, output_dir, "fact_delivery")


def fact_delivery_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the event fact table from all stored events, even those with no matching delivery."""
    return _build_model(spark, data_dir, output_dir, "fact_delivery_event")


def daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily mart and return it sorted by delivery day."""
    return marts.by_day(_build_model(spark, data_dir, output_dir, "daily_metrics"))


def zone_delay_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the zone mart and return it sorted by descending late rate."""
    return marts.by_late_rate(
        _build_model(spark, data_dir, output_dir, "zone_delay_summary")
    )


def incremental_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Load the delivery records and refresh only the affected days of the daily mart.

    If the mart does not exist or has missed an earlier load, it is brought up to date first.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    deliveries = warehouse.staging(DELIVERIES)
    mart = warehouse.model("daily_metrics_incremental")

    def initialize_mart() -> None:
        _import_history(inputs, warehouse, [DELIVERIES])
        marts.refresh_daily_metrics(mart, deliveries)

    together(
        spark,
        initialize_mart,
        lambda: _transform_fact(inputs, warehouse, DELIVERIES, dates),
    )
    load(warehouse, dates, [DELIVERIES.dataset]).raise_on_failure()
    return marts.refresh_daily_metrics(mart, deliveries)


def backfill_run_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: dt.date = dt.date.min,
    last: dt.date = dt.date.max,
) -> DataFrame:
    """Backfill a range of run dates, from parsed records through to the zone mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    _import_history(inputs, warehouse, FACTS)
    backfill(inputs, warehouse, first, last)
    return warehouse.model("zone_delay_summary").read()


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    strict: bool = False,
    take_over: bool = False,
    max_days: int | None = star_schema.CALENDAR_DAYS,
) -> DataFrame:
    """Run every step from extraction to data quality checks, and return the rebuilt daily mart.

    An unfinished run of the same dates is resumed; `take_over` does so even if it was killed while
    holding the warehouse lock.
    """
    warehouse = Warehouse.at(spark, output_dir)
    lease = dt.timedelta(0) if take_over else DEFAULT_LEASE
    outcome = _run_daily_from_pages(
        data_dir, warehouse, dates=dates, lease=lease, max_days=max_days
    )
    if strict:
        outcome.raise_on_failure()
    return warehouse.model("daily_metrics").read()


def daily_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    strict: bool = False,
    max_days: int | None = star_schema.CALENDAR_DAYS,
) -> DataFrame:
    """Run the daily pipeline and return the status, row count and error per step and item."""
    outcome = _run_daily_from_pages(
        data_dir, Warehouse.at(spark, output_dir), dates=dates, max_days=max_days
    )
    items = outcome.items()
    if strict:
        outcome.raise_on_failure()
    return items


def daily_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a restart drill: stop between the two fact merges, then resume from the checkpoint.

    Returns each delivery in the final table with its event count.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    _import_history(inputs, warehouse, FACTS)
    files = inputs.table("raw_files")
    run_daily(
        warehouse, raw_zone=files, with_models=False, stop_after="load_deliveries"
    )
    run_daily(warehouse, raw_zone=files, with_models=False)
    deliveries, events = (warehouse.staging(fact).read() for fact in FACTS)
    report = deliveries.select(
        "delivery_id", RUN_DATE, "delivery_status", "actual_delivery_time"
    )
    return _with_event_count(report, events, ["delivery_id"])


def _run_daily_from_pages(
    data_dir: str, warehouse: Warehouse, **options: object
) -> RunOutcome:
    """Run the daily pipeline on the fetched pages.

    The steps before the load need no staging tables, so a first run imports history concurrently.
    """
    inputs = Inputs(warehouse.spark, data_dir)
    run = partial(
        run_daily, warehouse, responses=inputs.table("source_pages"), **options
    )
    missing_facts = [fact for fact in FACTS if not warehouse.staging(fact).exists()]
    with tasks_sized_for(
        inputs.table("source_pages"), *map(inputs.history, missing_facts)
    ):
        if not all(warehouse.staging(entity).exists() for entity in ENTITIES):
            initialize_tables = partial(_import_history, inputs, warehouse, ENTITIES)
            together(
                warehouse.spark, initialize_tables, partial(run, stop_after="transform")
            )
        return run()


def _load_records(
    inputs: Inputs,
    warehouse: Warehouse,
    dates: Dates = None,
    datasets: Collection[str] | None = None,
) -> Outcome:
    batch = Batch.of_tables(inputs)
    dates = collect_run_dates(*batch.records.values()) if dates is None else dates
    together(
        inputs.spark,
        lambda: _import_history(inputs, warehouse, FACTS),
        lambda: transform_tables(batch, warehouse, select_entities(datasets), dates),
    )
    return load(warehouse, dates, datasets)


def _landings(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    raw_folder: str | None = None,
) -> DataFrame:
    source = raw_folder or Inputs(spark, data_dir).table("raw_files")
    return raw_zone.read_landings(spark, source, dates)


def _import_history(
    inputs: Inputs, warehouse: Warehouse, entities: Collection[Entity]
) -> None:
    import_tables(warehouse, input_source(inputs), entities)


def _transform_fact(
    inputs: Inputs, warehouse: Warehouse, fact: Entity, dates: Dates
) -> None:
    required_entities = ENTITIES if fact is EVENTS else DELIVERIES_AND_DIMENSIONS
    transform_tables(
        Batch.of_tables(inputs, required_entities), warehouse, [fact], dates
    )


def _merge_fact(
    inputs: Inputs, warehouse: Warehouse, fact: Entity, dates: Dates
) -> DataFrame:
    together(
        inputs.spark,
        lambda: _import_history(inputs, warehouse, [fact]),
        lambda: _transform_fact(inputs, warehouse, fact, dates),
    )
    load(warehouse, dates, [fact.dataset]).raise_on_failure()
    return warehouse.staging(fact).read()


def _get_model_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    return Warehouse.at(spark, output_dir).model(name)


def _build_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    return _get_model_table(spark, output_dir, name).store(
        model_views(folder_source(spark, data_dir))(name)
    )


def _with_event_count(
    deliveries: DataFrame, events: DataFrame, join_keys: list[str]
) -> DataFrame:
    event_counts = events.groupBy(*join_keys).agg(F.count("*").alias("event_count"))
    return deliveries.join(event_counts, join_keys, "left").fillna(0, "event_count")
