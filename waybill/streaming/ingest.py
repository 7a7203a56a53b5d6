"""Streaming ingestion: the daily batch steps applied to data as it arrives.

Each function starts a query whose final result is independent of arrival order and micro-batch
boundaries. Calling it again with the same warehouse resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedup import all_not_null, deduplicate_stream
from waybill.operators.frames import collect_run_dates
from waybill.operators.joins import semi_join
from waybill.operators.upsert import upsert
from waybill.plans.gate import MISSING, PASS, validate_files, validate_runs
from waybill.plans.transform import (
    Batch,
    clean_records,
    is_valid_record,
    transform_files,
    with_stored_counts,
)
from waybill.schemas import DELIVERIES, DEPOT_RUN, ENTITIES, EVENTS, FACTS, RUN_DATE
from waybill.sources.raw_zone import read_landings, with_envelope_key
from waybill.sources.table import get_distinct_dates
from waybill.sources.warehouse import Warehouse
from waybill.streaming.micro_batches import (
    StreamingResult,
    MicroBatch,
    for_each_batch,
    start,
)


def gate_files(
    files_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Validate each landed file individually and append it to the accepted or quarantine table."""
    validated_df = validate_files(with_envelope_key(files_df))
    accepted_table = warehouse.live("accepted_files", "landed_at").create_if_absent(
        validated_df.schema
    )
    quarantine_table = warehouse.live(
        "quarantined_files", "landed_at"
    ).create_if_absent(validated_df.schema)

    def route_batch(batch: MicroBatch) -> None:
        cached_df = batch.rows.persist()
        try:
            batch.append(accepted_table, cached_df.filter(F.col("code") == PASS))
            batch.append(quarantine_table, cached_df.filter(F.col("code") != PASS))
        finally:
            cached_df.unpersist()

    checkpoint_path = warehouse.stream_checkpoint("gate_files")
    query = for_each_batch(validated_df, route_batch, checkpoint_path, trigger_interval)
    return StreamingResult(
        query, lambda: accepted_table.read().unionByName(quarantine_table.read())
    )


def transform_runs(
    files_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Process a run's deliveries and events whenever its five current files pass validation.

    A newer landing replaces the run's output, or deletes it if the run no longer passes. The
    result has one row per run, in state WAITING, PROCESSED or REJECTED.
    """
    validated_df = validate_files(read_landings(warehouse.spark, files_df))
    landed_table = warehouse.live("landed_files", RUN_DATE).create_if_absent(
        validated_df.schema
    )

    def process_batch(batch: MicroBatch) -> None:
        new_files_df = batch.append(landed_table, batch.rows)
        landings_df = landed_table.read(get_distinct_dates(new_files_df, RUN_DATE))
        affected_df = semi_join(
            landings_df.drop("body"), new_files_df.select(*DEPOT_RUN).distinct()
        )
        report_df = batch.keep(validate_runs(affected_df))
        transform_files(landings_df, report_df, warehouse, FACTS, withdraw_failed=True)

    def get_run_states() -> DataFrame:
        file_count = F.count_if(F.col("code") != MISSING).cast("int")
        state = (
            F.when(file_count < len(ENTITIES), "WAITING")
            .when(F.every("run_passed"), "PROCESSED")
            .otherwise("REJECTED")
        )
        grouped_runs = validate_runs(landed_table.read()).groupBy(*DEPOT_RUN)
        states_df = grouped_runs.agg(
            file_count.alias("files_present"), state.alias("state")
        )
        return with_stored_counts(states_df, warehouse, "delivery_count", "event_count")

    checkpoint_path = warehouse.stream_checkpoint("transform_runs")
    query = for_each_batch(
        validated_df, process_batch, checkpoint_path, trigger_interval
    )
    return StreamingResult(query, get_run_states)


def deduplicate_events(
    records_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Append cleaned events, dropping exact duplicates but keeping corrections."""
    events_df = clean_records(records_df, EVENTS, keep=[])
    valid_df = events_df.filter(all_not_null([*EVENTS.required, "event_timestamp"]))
    output_path = warehouse.live("clean_events").path
    writer = (
        deduplicate_stream(valid_df)
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    query = start(
        warehouse.spark,
        writer,
        warehouse.stream_checkpoint("clean_events"),
        trigger_interval,
    )
    return StreamingResult(
        query, lambda: warehouse.spark.read.schema(EVENTS.schema).parquet(output_path)
    )


def merge_deliveries(
    records_df: DataFrame,
    dimensions: Batch,
    history_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Upsert each delivery record with valid foreign keys, unless a newer version is stored.

    Args:
        dimensions: the driver, vehicle and location dimensions for the records' run dates.
        history_df: the rows used to initialize the table.
    """
    table = warehouse.live("deliveries", DELIVERIES.time)
    if not table.exists():
        initial_df = history_df.select(*DELIVERIES.columns).distinct()
        table.overwrite(initial_df.withColumn("record_seq", F.lit(None).cast("bigint")))

    def upsert_batch(batch: MicroBatch) -> None:
        cleaned_df = batch.keep(
            clean_records(batch.rows, DELIVERIES, keep=["record_seq", RUN_DATE])
        )
        validated_df = dimensions.on_dates(collect_run_dates(cleaned_df)).with_reasons(
            cleaned_df, DELIVERIES
        )
        accepted_df = batch.keep(validated_df.filter(is_valid_record()).drop("reasons"))
        upsert(
            table,
            accepted_df,
            [DELIVERIES.key],
            precedence=["record_seq"],
            recency="record_seq",
        )

    checkpoint_path = warehouse.stream_checkpoint("deliveries")
    query = for_each_batch(records_df, upsert_batch, checkpoint_path, trigger_interval)
    return StreamingResult(query, table.read)
