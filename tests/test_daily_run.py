import datetime as dt
from pathlib import Path

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    row_multiset,
    delivery,
    envelopes,
    make_source_pages,
    landed,
    pages,
    collect_row_counts,
    make_run_records,
)
from waybill.plans import daily_run, load
from waybill.plans.daily_run import STEPS, RetryPolicy, run_daily
from waybill.plans.extract import extract
from waybill.plans.journal import Journal, RunActiveError, RunLock
from waybill.plans.outcome import StepFailedError
from waybill.reports.jobs import driver_performance
from waybill.schemas import DELIVERIES, EVENTS
from waybill.sources.inputs import INPUT_SCHEMAS

NO_DELAY_RETRY_POLICY = RetryPolicy(pause=dt.timedelta(0))


def test_run_loads_valid_depots_and_reports_every_step(spark, warehouse):
    def make_responses_df(responses):
        return spark.createDataFrame(
            make_source_pages(responses), INPUT_SCHEMAS["source_pages"]
        )

    # The south depot is missing a page in this run, but an earlier version of that file still exists.
    south = pages("south", DAY_1, make_run_records(delivery("incomplete")))
    extract(make_responses_df(south), warehouse.raw_zone, warehouse.audit("earlier"))
    north = pages(
        "north", DAY_1, make_run_records(delivery("a"), delivery("b", distance_km=-1.0))
    )
    next_day = pages("north", DAY_2, make_run_records(delivery("not asked for")))

    outcome = run_daily(
        warehouse,
        responses=make_responses_df(north + south[1:] + next_day),
        dates=[DAY_1],
    )

    assert collect_row_counts(
        warehouse.model("fact_delivery").read(), "delivery_id"
    ) == row_multiset(("a",), ("b",))
    report = outcome.report.collect()
    assert {row.step: row.failures for row in report} == dict.fromkeys(STEPS, 0) | {
        "extract": 1,
        "validate": 1,
        "check_models": 1,
    }
    counts = {(row.step, row.measure): row.row_count for row in report}
    assert counts["load_events", "fact_delivery_event"] == 2
    assert counts["check_models", "checks"] == 34
    assert sum(step == "build_models" for step, _ in counts) == 13
    drivers_df = driver_performance(spark, warehouse.root)
    assert collect_row_counts(drivers_df, "name", "total_deliveries") == row_multiset(
        ("Ann", 2)
    )


def test_run_interrupted_between_fact_merges_resumes_at_failed_step(
    spark, warehouse, monkeypatch
):
    files = landed(envelopes("north", DAY_1, make_run_records(delivery("a"))))
    raw_files_df = spark.createDataFrame(files, INPUT_SCHEMAS["raw_files"])
    merged_keys, original_upsert = [], load.upsert

    def flaky_upsert(table, batch, keys, **options):
        merged_keys.extend(keys)
        if keys == ["event_id"] and merged_keys.count("event_id") <= 4:
            raise OSError("storage is unavailable")
        original_upsert(table, batch, keys, **options)

    def run():
        return run_daily(
            warehouse,
            raw_zone=raw_files_df,
            stop_after="load_events",
            retry=NO_DELAY_RETRY_POLICY,
        )

    monkeypatch.setattr(load, "upsert", flaky_upsert)
    with pytest.raises(StepFailedError):
        run()
    assert merged_keys[3:] == ["delivery_id", *["event_id"] * 3]
    assert [
        warehouse.staging(fact).read().count() for fact in (DELIVERIES, EVENTS)
    ] == [1, 0]

    monkeypatch.delattr(daily_run.transform, "transform_files")
    steps = {row.step: (row.status, row.attempts) for row in run().report.collect()}
    assert merged_keys[3:] == ["delivery_id", *["event_id"] * 5]
    assert (steps["load_events"], steps["build_models"]) == (
        ("SUCCESS", 2),
        ("PENDING", 0),
    )
    assert [
        warehouse.staging(fact).read().count() for fact in (DELIVERIES, EVENTS)
    ] == [1, 1]


def run_daily_from_files(warehouse, *file_batches, **options):
    raw_files_df = warehouse.spark.createDataFrame(
        landed(*file_batches), INPUT_SCHEMAS["raw_files"]
    )
    run_daily(warehouse, raw_zone=raw_files_df, with_models=False, **options)


def test_stale_batch_is_not_reloaded_when_its_rerun_fails(warehouse):
    files = envelopes("north", DAY_1, make_run_records(delivery("a")))
    files |= envelopes(
        "south", DAY_1, make_run_records(delivery("b", delivery_attempts=1))
    )
    files |= envelopes(
        "south", DAY_2, make_run_records(delivery("b", delivery_attempts=2))
    )
    run_daily_from_files(warehouse, files)
    run_daily_from_files(
        warehouse, files, envelopes("south", DAY_1, {"drivers": []}), dates=[DAY_1]
    )
    stored_df = warehouse.staging(DELIVERIES).read()
    assert collect_row_counts(
        stored_df, "delivery_id", "delivery_attempts"
    ) == row_multiset(("a", 1), ("b", 2))


def test_resumed_run_ingests_newly_arrived_files(warehouse):
    first, second = (
        envelopes("north", day, make_run_records(delivery(f"{day}")))
        for day in (DAY_1, DAY_2)
    )
    run_daily_from_files(warehouse, first, stop_after="validate")
    run_daily_from_files(warehouse, first, second)
    stored_df = warehouse.staging(DELIVERIES).read()
    assert collect_row_counts(stored_df, "extraction_date") == row_multiset(
        (DAY_1,), (DAY_2,)
    )


def test_journal_resumes_only_unfinished_run_with_same_parameters(spark, warehouse):
    def open_journal(dates):
        return Journal(spark, warehouse.runs, {"dates": dates}, ["first", "last"])

    open_journal("monday").finish("first", {"rows": 1})
    assert open_journal("monday").result("first") == {"rows": 1}
    open_journal("monday").finish("last", {})
    assert open_journal("monday").result("first") is None
    open_journal("monday").finish("first", {"rows": 2})
    assert open_journal("tuesday").result("first") is None


def test_lock_prevents_concurrent_runs(spark, warehouse):
    Path(warehouse.raw_zone).mkdir(parents=True)
    with RunLock(spark, f"{warehouse.runs}/lock"), pytest.raises(RunActiveError):
        run_daily(warehouse)
    assert run_daily(warehouse, stop_after="validate").passed


def test_expired_lease_is_taken_over_and_old_holder_cannot_renew(spark, tmp_path):
    with pytest.raises(RunActiveError), RunLock(spark, str(tmp_path)) as stale_lock:
        with RunLock(spark, str(tmp_path), lease=dt.timedelta(0)) as new_lock:
            new_lock.renew()
        stale_lock.renew()
