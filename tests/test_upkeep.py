"""Tests for warehouse loads, audits, publishing and rollbacks, and for the daily run report."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    row_multiset,
    write_input_tables,
    delivery,
    make_source_pages,
    pages,
    received,
    collect_row_counts,
    make_run_records,
)
from waybill import upkeep
from waybill.cli import main
from waybill.plans import jobs
from waybill.plans.outcome import StepFailedError
from waybill.reports.jobs import late_trend_by_day
from waybill.schemas import DELIVERIES, DRIVERS


def test_loads_external_batches_and_isolates_failures(spark, warehouse, tmp_path):
    def write_batch(day, **columns):
        file = Path(
            tmp_path, "zone", "dim_driver", f"delivery_date={day}", "data.parquet"
        )
        file.parent.mkdir(parents=True)
        pq.write_table(pa.table(columns), file)
        return file

    write_batch(
        DAY_1,
        HIRE_DATE=["2026-02-03", "n/a", None],
        DRIVER_ID=["a", None, None],
        X=[1, 2, 3],
    )
    write_batch(DAY_2, driver_id=["b", "b"])
    # Deliberately corrupt this file.
    write_batch(DAY_3, driver_id=["c"]).write_bytes(b"no Parquet")
    write_batch("2026-02-04", driver_id=["a"], hire_date=[DAY_1])

    report_df = upkeep.load_batches(spark, warehouse.root, str(tmp_path / "zone"))
    rows = (
        report_df.filter("dataset = 'dim_driver'").orderBy("extraction_date").collect()
    )
    assert [(*row[2:6], bool(row.error)) for row in rows] == [
        ("MERGED", 3, 10, 3, False),
        ("FAILED", 0, 0, 3, True),
        ("FAILED", 0, 0, 3, True),
        ("MERGED", 1, 2, 3, False),
    ]
    assert report_df.filter("status = 'SKIPPED'").count() == 16
    staged_rows = collect_row_counts(
        warehouse.staging(DRIVERS).read(), "driver_id", "hire_date"
    )
    assert staged_rows == row_multiset(("a", DAY_1), (None, None), (None, None))
    options = [
        "--processed-dir",
        str(tmp_path / "zone"),
        "--dates",
        str(DAY_2),
        "--strict",
    ]
    assert main(["load_batches", warehouse.root, *options]) == 1


def test_rollback_preserves_data_from_other_run_dates(spark, warehouse, tmp_path):
    def make_deliveries(status, *ids):
        return [delivery(delivery_id, delivery_status=status) for delivery_id in ids]

    runs = {
        DAY_1: make_run_records(*make_deliveries("FIRST", "earlier")),
        DAY_2: make_run_records(
            *make_deliveries("BAD", "earlier", "later", "staged", "new")
        ),
        DAY_3: make_run_records(*make_deliveries("THIRD", "later")),
    }
    input_dir = write_input_tables(
        tmp_path,
        **received(runs),
        staged_deliveries=make_deliveries("OLD", "staged") * 2,
    )
    reverted_df = jobs.revert_run_date(spark, input_dir, warehouse.root, DAY_2)
    assert collect_row_counts(
        reverted_df.filter("dataset = 'fact_delivery'").drop("dataset")
    ) == row_multiset(
        ("earlier", "RESTORED", DAY_1, "FIRST"),
        ("later", "KEPT", DAY_3, "THIRD"),
        ("staged", "RESTORED", None, "OLD"),
        ("new", "DELETED", None, None),
    )
    rerun_df = upkeep.roll_back_run_date(spark, warehouse.root, DAY_2, input_dir)
    assert collect_row_counts(rerun_df) == collect_row_counts(reverted_df)
    upkeep.roll_back_run_date(spark, warehouse.root, DAY_3, input_dir)
    staged_rows = collect_row_counts(
        warehouse.staging(DELIVERIES).read(), "delivery_id", "delivery_status"
    )
    assert staged_rows == row_multiset(("earlier", "FIRST"), ("staged", "OLD"))


def test_stored_model_corruption_appears_in_checks_audit_and_reports(
    spark, warehouse, tmp_path
):
    tables = received({DAY_1: make_run_records(delivery("a"))})
    input_dir = write_input_tables(
        tmp_path, **tables, staged_deliveries=[delivery("a")] * 2
    )
    audit_df = jobs.audit_stored_models(spark, input_dir, warehouse.root)
    assert collect_row_counts(
        audit_df.filter("model like 'fact%' or model = 'dim_date'")
    ) == row_multiset(
        ("fact_delivery", 2, 9, 1, 1, 1, 0, False),
        ("fact_delivery_event", 0, 4, 0, 0, 0, 1, False),
        ("dim_date", 1, 0, 0, 0, 0, 0, True),
    )
    jobs.build_star_schema(spark, warehouse.root, warehouse.root)
    upkeep.audit_warehouse(spark, warehouse.root, strict=True)

    for name, column in (
        ("fact_delivery", "is_late"),
        ("daily_metrics", "late_deliveries"),
    ):
        model_df = warehouse.model(name).read()
        corrupt_value = F.lit(7).cast(model_df.schema[column].dataType)
        warehouse.model(name).overwrite(model_df.withColumn(column, corrupt_value))
    failed_df = jobs.run_data_checks(spark, warehouse.root).filter("status = 'FAIL'")
    assert collect_row_counts(failed_df, "check_name") == row_multiset(("late_flag",))
    with pytest.raises(StepFailedError):
        upkeep.audit_warehouse(spark, warehouse.root, strict=True)
    assert late_trend_by_day(spark, warehouse.root).first().late_deliveries == 7
    report_names = ["late_trend_by_day", "duplicate_delivery_keys"]
    assert collect_row_counts(
        upkeep.publish_stored_reports(spark, warehouse.root, report_names)
    ) == row_multiset(
        ("late_trend_by_day", 1, 1, 7), ("duplicate_delivery_keys", 0, 0, None)
    )


def test_publishing_reports_does_not_rebuild_missing_model(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        upkeep.publish_stored_reports(spark, warehouse.root)


def test_truncated_date_dimension_warns_unless_limit_is_disabled(
    spark, tmp_path, caplog
):
    deliveries = [delivery("a"), delivery("b")]
    deliveries[1]["scheduled_pickup_time"] = deliveries[0][
        "scheduled_pickup_time"
    ].replace(year=2027)
    input_dir = write_input_tables(tmp_path, staged_deliveries=deliveries)
    counts_df = jobs.build_star_schema(spark, input_dir, max_days=None).filter(
        "model = 'dim_date'"
    )
    assert counts_df.first().row_count == 366 and "after its end" not in caplog.text
    jobs.build_star_schema(spark, input_dir)
    assert "1 deliveries on 1 days lie after its end" in caplog.text


def test_daily_run_report_identifies_failed_step_for_each_run(spark, tmp_path):
    responses = pages(
        "north", DAY_1, make_run_records(delivery("a"), delivery("a", distance_km=-1))
    )
    responses += pages("south", DAY_1, make_run_records(delivery("b")))
    responses += (
        pages("idle", DAY_2, make_run_records())
        + pages("cut", DAY_2, make_run_records(delivery("c")))[1:]
    )
    report_df = jobs.daily_run_report(
        spark, write_input_tables(tmp_path, source_pages=make_source_pages(responses))
    )
    check_name = "fact_delivery.non_negative.distance_km"
    filtered_df = report_df.filter(
        "item in ('deliveries', 'fact_delivery') or status = 'FAILED'"
    )
    assert collect_row_counts(filtered_df.drop("error")) == row_multiset(
        ("extract", "north", DAY_1, "deliveries", "SUCCESS", 2, None),
        ("extract", "south", DAY_1, "deliveries", "SUCCESS", 1, None),
        ("extract", "idle", DAY_2, "deliveries", "SUCCESS", 0, None),
        ("extract", "cut", DAY_2, "deliveries", "SUCCESS", 1, None),
        ("extract", "cut", DAY_2, "drivers", "FAILED", None, "MISSING_PAGE"),
        ("validate", "north", DAY_1, "deliveries", "SUCCESS", 2, None),
        ("validate", "south", DAY_1, "deliveries", "SUCCESS", 1, None),
        ("validate", "idle", DAY_2, "deliveries", "FAILED", 0, "EMPTY"),
        ("validate", "idle", DAY_2, "delivery_events", "FAILED", 0, "EMPTY"),
        ("validate", "cut", DAY_2, "deliveries", "SKIPPED", 0, None),
        ("transform", "north", DAY_1, "fact_delivery", "SUCCESS", 1, None),
        ("transform", "south", DAY_1, "fact_delivery", "SUCCESS", 1, None),
        ("transform", "idle", DAY_2, "fact_delivery", "SKIPPED", 0, None),
        ("transform", "cut", DAY_2, "fact_delivery", "SKIPPED", 0, None),
        ("load", None, DAY_1, "fact_delivery", "SUCCESS", 2, None),
        ("load", None, DAY_2, "fact_delivery", "SKIPPED", 0, None),
        ("build", None, None, "fact_delivery", "SUCCESS", 2, None),
        ("check", None, None, check_name, "FAILED", 1, "CHECK_FAILED"),
    )
    assert report_df.count() == 3 * 20 + 10 + 13 + 34
    assert (
        report_df.filter(
            "step = 'load' and item = 'dim_driver' and row_count = 1"
        ).count()
        == 1
    )
    assert report_df.filter("(error is not null) != (status = 'FAILED')").isEmpty()
