"""Tests that each streaming job matches its batch query despite late data, crashes and replays."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY_1,
    append_parquet_file,
    at,
    row_multiset,
    write_input_tables,
    delivery,
    make_event,
    received,
    collect_row_counts,
)
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import EdgeCaseTables
from waybill.catalog import JOBS
from waybill.sources import table as stored_tables
from waybill.sources.inputs import Inputs
from waybill.sources.table import Table
from waybill.streaming import duckdb_sql, jobs, micro_batches, tracking

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ["raw_files", "deliveries", "delivery_events", "staged_events"]
EXTRA_STREAMED_TABLES = {"stream_late_alerts": ["staged_deliveries"]}
NUM_INPUT_CHUNKS = 3
MAX_CRASHES = 10


class CrashInjector:
    """Crashes a stream right after its first commit to each table of a warehouse in `armed`."""

    def __init__(self, patch: pytest.MonkeyPatch):
        self.armed = set()
        self.hit = set()
        original_commit = Table._commit

        def commit_and_crash(table, *args):
            original_commit(table, *args)
            if Path(table.path).parents[1] in self.armed and table.path not in self.hit:
                self.hit.add(table.path)
                raise OSError("crash made up for the test")

        patch.setattr(Table, "_commit", commit_and_crash)


@pytest.fixture(scope="module")
def final_results(request, spark, tmp_path_factory):
    """Stream edge-case tables in out-of-order chunks; the second triggers crashes and compaction."""
    tables = EdgeCaseTables(seed=3).all()

    def run_with_retries(job, session, folder):
        for _ in range(MAX_CRASHES):
            with suppress(StreamingQueryException):
                return job(session, str(folder), str(folder / "warehouse"))
        return job(session, str(folder), str(folder / "warehouse"))

    def run_in_chunks(name, folder):
        session = spark.newSession()
        streamed_tables = STREAMED_TABLES + EXTRA_STREAMED_TABLES.get(name, [])
        write_input_tables(
            folder,
            **{table: tables[table] for table in tables.keys() - streamed_tables},
        )
        for chunk_index in reversed(range(NUM_INPUT_CHUNKS)):
            for table in streamed_tables:
                append_parquet_file(
                    folder, table, tables[table][chunk_index::NUM_INPUT_CHUNKS]
                )
            result_df = run_with_retries(JOBS[name], session, folder)
            injector.armed.add(folder / "warehouse")
        crashed = any(path.startswith(str(folder)) for path in injector.hit)
        assert (
            crashed or name == "stream_dedup_events"
        ), "only Spark's own file sink is spared"
        return result_df.toArrow(), str(folder)

    dependent_tests = [
        item for item in request.session.items if "final_results" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in dependent_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        injector = CrashInjector(patch)
        patch.setattr(stored_tables, "FOLDERS_PER_DAY", 2)
        return {
            name: pool.submit(run_in_chunks, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_despite_reordering_restarts_and_replays(
    final_results, name
):
    result, folder = final_results[name].result()
    assert_same_table(result, run_sql(getattr(duckdb_sql, name.upper()), folder))


def test_stall_uses_event_time_and_is_retracted_by_late_scan(
    spark, warehouse, tmp_path
):
    def ingest_and_get_stalls(*events):
        append_parquet_file(tmp_path, "staged_events", list(events))
        stalls_df = jobs.stream_stalled_deliveries(spark, str(tmp_path), warehouse.root)
        return collect_row_counts(stalls_df, "event_id", "resumed_at")

    def make_delivered_event(event_id, delivery_id, minutes):
        return make_event(
            event_id, delivery_id, event_timestamp=at(minutes), status="DELIVERED"
        )

    assert (
        ingest_and_get_stalls(
            make_event("open", "a"), make_delivered_event("on the limit", "b", 180)
        )
        == row_multiset()
    )
    assert ingest_and_get_stalls(
        make_delivered_event("past the limit", "c", 180.001)
    ) == row_multiset(("open", None))
    assert (
        ingest_and_get_stalls(make_delivered_event("late scan", "a", 90))
        == row_multiset()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_daily_metrics,
        jobs.stream_delivery_status,
        jobs.stream_late_alerts,
        jobs.stream_stalled_deliveries,
    ],
)
def test_batch_with_existing_id_accesses_only_affected_partitions(
    spark, warehouse, tmp_path, monkeypatch, job
):
    def run_batch(days, event_suffix):
        timestamps = {f"id {day:02}": at(day * 24 * 60) for day in days}
        deliveries = [
            delivery(delivery_id, scheduled_pickup_time=time)
            for delivery_id, time in timestamps.items()
        ]
        events = [
            make_event(
                f"{delivery_id} {status} {event_suffix}",
                delivery_id,
                event_timestamp=time,
                status=status,
            )
            for delivery_id, time in timestamps.items()
            for status in ("DELIVERED", "IN_TRANSIT")
        ]
        tables = received(
            {DAY_1: {"deliveries": deliveries, "delivery_events": events}}
        )
        folder = write_input_tables(
            tmp_path, **tables, staged_deliveries=deliveries, staged_events=events
        )
        job(spark, folder, warehouse.root)
        return set(Path(warehouse.root).glob("live/*/*/stored_day=*"))

    def track_read(table, days=None):
        reads.extend([days] if table.partition_by else [])
        return original_read(table, days)

    existing_partitions = run_batch(range(20), "first")
    reads = []
    original_read = Table.read
    monkeypatch.setattr(Table, "read", track_read)
    written_partitions = run_batch([0, 20], "second") - existing_partitions
    *batch_reads, _result_read = reads
    assert set().union(*batch_reads) - {stored_tables.NO_DAY, "2026-02-21"} == {
        "2026-02-01"
    }
    # The new day advances event time, so the previous day's inactive delivery becomes stalled.
    stalled_days = {"20"} if job is jobs.stream_stalled_deliveries else set()
    assert {folder.name[-2:] for folder in written_partitions} == {
        "01",
        "21",
    } | stalled_days


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, warehouse, tmp_path
):
    records = EdgeCaseTables(seed=4).all()["deliveries"]
    folder = write_input_tables(tmp_path, deliveries=records[::2])
    append_parquet_file(tmp_path, "deliveries", records[1::2])
    stream_df = Inputs(spark, folder).stream("deliveries", files_per_batch=1)
    live_counts = tracking.daily_counts(stream_df, warehouse)
    assert_same_table(
        live_counts.when_done().toArrow(),
        run_sql(duckdb_sql.STREAM_DAILY_METRICS, folder),
    )
    assert live_counts.query.lastProgress["batchId"] == 1


def test_stream_fails_when_table_is_ahead_of_checkpoint(
    spark, warehouse, frame, tmp_path
):
    table = warehouse.live("scans")
    df = frame("id string", ["a"])
    table.append(df, {"batch_id": 7})
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        micro_batches.MicroBatch(0, df, spark, str(tmp_path)).append(table, df)
