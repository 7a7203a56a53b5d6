import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    row_multiset,
    write_input_tables,
    delivery,
    received,
    collect_row_counts,
    make_run_records,
)
from waybill.audits.jobs import quarantine_deliveries
from waybill.plans import jobs
from waybill.plans.load import load
from waybill.plans.transform import Batch, transform_tables
from waybill.schemas import DELIVERIES, DRIVERS, ENTITIES, RUN_DATE, VEHICLES
from waybill.sources.inputs import Inputs

DRIVER_REGIONS_SCHEMA = "extraction_date date, driver_id string, region string"


def write_batches(warehouse, entity, df):
    df.write.parquet(warehouse.processed(entity).path, partitionBy=RUN_DATE)


def test_transform_accounts_for_every_input_row(spark, warehouse, tmp_path):
    records = [
        delivery("a"),
        delivery("a"),
        delivery(None),
        delivery("b", driver_id="ANN"),
    ]
    inputs = Inputs(
        spark,
        write_input_tables(tmp_path, **received({DAY_1: make_run_records(*records)})),
    )
    report_df = transform_tables(Batch.of_tables(inputs), warehouse).report
    assert collect_row_counts(report_df.filter("dataset like 'fact%'")) == row_multiset(
        ("fact_delivery", 4, 1, 1, 1, 1), ("fact_delivery_event", 4, 1, 1, 1, 1)
    )
    for entity in ENTITIES:
        (file,) = warehouse.processed(entity).read().inputFiles()
        assert f"/extraction_date={DAY_1}/" in file


@pytest.mark.parametrize("quarantined", [False, True], ids=["processed", "quarantined"])
def test_rerun_overwrites_only_requested_date_partitions(
    spark, warehouse, tmp_path, quarantined
):
    def write_inputs(name, *days):
        run = make_run_records(
            delivery(name, vehicle_id="unknown" if quarantined else "van")
        )
        return write_input_tables(tmp_path / name, **received(dict.fromkeys(days, run)))

    job = jobs.transform_deliveries
    table = warehouse.processed(DELIVERIES)
    if quarantined:
        job = quarantine_deliveries
        table = warehouse.audit("quarantine")
    job(spark, write_inputs("old", DAY_1, DAY_2, DAY_3), warehouse.root)
    job(spark, write_inputs("new", DAY_1, DAY_2), warehouse.root, dates=[DAY_2, DAY_3])
    assert collect_row_counts(table.read(), RUN_DATE, "delivery_id") == row_multiset(
        (DAY_1, "old"), (DAY_2, "new")
    )


def test_rerun_preserves_rows_and_file_count_for_parquet_readers(
    spark, warehouse, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        **received(dict.fromkeys([DAY_1, DAY_2], make_run_records(delivery("a")))),
    )

    def transform_and_snapshot():
        jobs.transform_deliveries(spark, input_dir, warehouse.root)
        processed_df = spark.read.parquet(warehouse.processed(DELIVERIES).path)
        return collect_row_counts(processed_df), len(processed_df.inputFiles())

    assert transform_and_snapshot() == transform_and_snapshot()


def test_load_matches_column_names_case_insensitively(warehouse, frame):
    schema = "extraction_date date, HIRE_DATE string, Note string, Driver_ID string"
    write_batches(
        warehouse, DRIVERS, frame(schema, [DAY_2, "2026-02-01", "new", "ann"])
    )
    load(warehouse).raise_on_failure()
    assert collect_row_counts(warehouse.staging(DRIVERS).read()) == row_multiset(
        ("ann", None, DAY_1, None, DAY_2)
    )


def test_missing_batch_is_skipped_with_warning(warehouse, caplog):
    outcome = load(warehouse, dates=[DAY_1])
    assert outcome.passed and "dim_driver: nothing to load" in caplog.text
    assert collect_row_counts(outcome.report, "status", "table_rows") == {
        ("SKIPPED", 0): 5
    }
    for entity in ENTITIES:
        assert warehouse.staging(entity).read().schema == entity.staging_schema


def test_duplicate_key_fails_only_affected_batch(warehouse, frame):
    write_batches(
        warehouse,
        DRIVERS,
        frame(DRIVER_REGIONS_SCHEMA, [DAY_1, "ann", "N"], [DAY_1, "ann", "S"]),
    )
    vehicles_df = frame("extraction_date date, vehicle_id string", [DAY_1, "van"])
    write_batches(warehouse, VEHICLES, vehicles_df)
    outcome = load(warehouse, datasets=["dim_driver", "dim_vehicle"])
    assert outcome.failures == 1 and warehouse.staging(DRIVERS).read().isEmpty()
    assert collect_row_counts(
        outcome.report, "dataset", "status", "table_rows"
    ) == row_multiset(("dim_driver", "FAILED", 0), ("dim_vehicle", "MERGED", 1))


@pytest.mark.parametrize(("keep_newer", "region"), [(False, "old"), (True, "new")])
def test_reloading_older_date_respects_keep_newer(warehouse, frame, keep_newer, region):
    batches_df = frame(
        DRIVER_REGIONS_SCHEMA, [DAY_1, "ann", "old"], [DAY_2, "ann", "new"]
    )
    write_batches(warehouse, DRIVERS, batches_df)
    load(warehouse, datasets=["dim_driver"])
    load(warehouse, [DAY_1], ["dim_driver"], keep_newer)
    assert collect_row_counts(
        warehouse.staging(DRIVERS).read(), "region"
    ) == row_multiset((region,))


def test_load_rejects_unknown_dataset(warehouse):
    with pytest.raises(ValueError, match="dim_parcel"):
        load(warehouse, datasets=["dim_parcel"])


def test_backfill_respects_date_range_and_is_idempotent(spark, warehouse, tmp_path):
    runs = {
        day: make_run_records(delivery("a", delivery_attempts=day.day))
        for day in (DAY_1, DAY_2, DAY_3)
    }
    input_dir = write_input_tables(
        tmp_path, **received(runs), staged_deliveries=[delivery("b")] * 2
    )

    def backfill_and_snapshot():
        mart_df = jobs.backfill_run_dates(spark, input_dir, warehouse.root, last=DAY_2)
        return [
            collect_row_counts(mart_df),
            *(
                collect_row_counts(warehouse.staging(entity).read())
                for entity in ENTITIES
            ),
        ]

    assert backfill_and_snapshot() == backfill_and_snapshot()
    staged_df = warehouse.staging(DELIVERIES).read()
    assert collect_row_counts(
        staged_df, "delivery_id", "delivery_attempts"
    ) == row_multiset(("a", 2), ("b", 1))


def test_incremental_refresh_removes_empty_day_and_is_idempotent(
    spark, warehouse, tmp_path
):
    history = [
        delivery("moved", scheduled_pickup_time=dt.datetime.min),
        delivery("untouched", scheduled_pickup_time=at(0, DAY_3)),
    ]
    run = make_run_records(delivery("moved", scheduled_pickup_time=at(0, DAY_2)))
    input_dir = write_input_tables(
        tmp_path, **received({DAY_3: run}), staged_deliveries=history
    )
    first_df = jobs.incremental_daily_metrics(spark, input_dir, warehouse.root)
    assert collect_row_counts(first_df, "delivery_day", "refreshed") == row_multiset(
        (DAY_2, True), (DAY_3, False)
    )
    second_df = jobs.incremental_daily_metrics(spark, input_dir, warehouse.root)
    assert collect_row_counts(second_df) == collect_row_counts(first_df)
    assert second_df.agg(F.sum("total_deliveries")).first()[0] == 2


def test_incremental_refresh_catches_up_on_missed_load(spark, warehouse, tmp_path):
    later_delivery = delivery("b", scheduled_pickup_time=at(0, DAY_2))
    runs = {
        DAY_1: make_run_records(delivery("a")),
        DAY_2: make_run_records(later_delivery),
    }
    input_dir = write_input_tables(tmp_path, **received(runs))
    jobs.incremental_daily_metrics(spark, input_dir, warehouse.root, dates=[DAY_1])
    jobs.merge_deliveries(spark, input_dir, warehouse.root, dates=[DAY_2])
    mart_df = jobs.incremental_daily_metrics(
        spark, input_dir, warehouse.root, dates=[DAY_3]
    )
    assert collect_row_counts(mart_df, "delivery_day") == row_multiset(
        (DAY_1,), (DAY_2,)
    )
