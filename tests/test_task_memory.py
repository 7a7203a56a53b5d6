"""Tests for per-task memory use in sorts and hash tables, which determines when a job spills."""

import re

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import row_multiset, collect_row_counts
from waybill import session
from waybill.operators.dedup import distinct_rows
from waybill.operators.frames import literal_rows
from waybill.plans import checks, jobs
from waybill.plans.transform import Batch, transform_pages
from waybill.schemas import DELIVERIES
from waybill.sources.folders import materialize
from waybill.sources.inputs import Inputs
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def static(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    static_session = spark.newSession()
    static_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    static_session.conf.set("spark.sql.adaptive.enabled", False)
    return static_session


def operators(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from operators(plan.children().apply(index))


def get_operator_row_counts(df, pattern):
    """Return the output row count of each matching operator, top down. Call after `collect`."""

    def get_output_row_count(plan):
        metric_ops = (
            op for op in operators(plan) if op.metrics().contains("numOutputRows")
        )
        return next(metric_ops).metrics().apply("numOutputRows").value()

    plan = df._jdf.queryExecution().executedPlan()
    return [
        get_output_row_count(op)
        for op in operators(plan)
        if re.match(pattern, op.simpleString(99))
    ]


def test_checks_aggregate_keys_shared_by_two_models_once(static):
    models = {name: static.range(100) for name in ("staged", "fact")}
    models |= {name: static.range(30).toDF("ref") for name in ("child", "parent")}
    suite = [
        checks.unique("staged", "id"),
        checks.unique("fact", "id"),
        checks.unique("parent", "ref"),
        checks.relationship("child", "ref", "parent", "ref"),
    ]
    violations_df = checks.find_failing_values(models.get, suite)
    assert violations_df.collect() == []
    assert get_operator_row_counts(violations_df, "HashAggregate")[0] == 100 + 30


def test_checks_sharing_an_aggregation_report_separate_results(frame):
    ids = {
        "a": ["x", "x", "y", "", "", None, None],
        "b": ["x", "y", "y", "y"],
        "c": ["y"],
        "d": [],
    }
    models = {name: frame("id string", *zip(values)) for name, values in ids.items()}
    suite = [
        *(checks.unique(name, "id") for name in ids),
        *(checks.not_null(name, "id") for name in ids),
        checks.relationship("a", "id", "b", "id"),
        checks.relationship("b", "id", "b", "id"),
        checks.relationship("c", "id", "d", "id"),
        checks.relationship("d", "id", "a", "id"),
        checks.Check("b", "share", "id", "id", failures="3 div row_count"),
    ]
    assert collect_row_counts(
        checks.find_failing_values(models.get, suite).drop("column_name")
    ) == row_multiset(
        ("a", "unique", "x", 2, 1),
        ("a", "unique", "", 2, 1),
        ("b", "unique", "y", 3, 1),
        ("a", "not_null", "id is null", 2, 2),
        ("a", "relationships", "", 2, 2),
        ("c", "relationships", "y", 1, 1),
        ("b", "share", "x", 1, 3),
        ("b", "share", "y", 3, 1),
    )


def test_shuffle_partitions_scale_with_input_size(spark, monkeypatch, capsys):
    def get_shuffle_partitions(df):
        df.distinct().explain()
        return int(
            re.search(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)[1]
        )

    df = materialize(spark.range(10, numPartitions=1))
    (file_size,) = df.select("_metadata.file_size").first()
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", file_size)
    with session.tasks_sized_for(df, spark.range(10**12)):
        assert get_shuffle_partitions(df) == 8
    with session.tasks_sized_for(*[df] * 20):
        with session.tasks_sized_for(*[df.crossJoin(df)] * 20):
            assert get_shuffle_partitions(df) == 40
        with session.tasks_sized_for(*[df] * 10):
            assert get_shuffle_partitions(df) == 20
    assert get_shuffle_partitions(df) == 8


def test_task_sizing_preserves_existing_session_config(static):
    static.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    df = static.range(1)
    original_conf = static.conf.getAll
    with pytest.raises(InterruptedError), session.tasks_sized_for(df):
        assert static.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
        assert (
            static.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
        )
        raise InterruptedError
    assert static.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job", [jobs.audit_stored_models, jobs.daily_run_report, jobs.revert_run_date]
)
def test_jobs_size_tasks_before_loading(spark, tmp_path, monkeypatch, job):
    def raise_with_partition_count(*_):
        raise InterruptedError(
            spark._jsparkSession.sessionState().conf().numShufflePartitions()
        )

    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 100)
    monkeypatch.setattr(jobs, "together", raise_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, builders.write_input_tables(tmp_path))
    assert exc_info.value.args[0] > 8


def test_page_records_are_sorted_once(static, tmp_path, monkeypatch):
    def raise_with_records(records, folder):
        raise InterruptedError(records)

    day = builders.DAY_1
    run = {DELIVERIES.name: [builders.delivery("a"), builders.delivery(None)]}
    # Responses 0 and 1 answer the same request, and response 1 is duplicated in the log.
    north, south = (builders.pages(depot, day, run) for depot in ("north", "south"))
    page_log = builders.make_source_pages(north + north + south)
    input_dir = builders.write_input_tables(
        tmp_path, source_pages=[*page_log, page_log[1]]
    )
    pages_df = Inputs(static, input_dir).table("source_pages")
    run_status_df = pages_df.selectExpr(
        "depot_id", "extraction_date", "depot_id = 'north' as run_passed"
    )
    monkeypatch.setattr(Batch, "of_unpacked", raise_with_records)
    with pytest.raises(InterruptedError) as exc_info:
        transform_pages(
            pages_df,
            pages_df.filter("response_id > 0"),
            run_status_df,
            Warehouse.at(static, None),
        )

    sorted_df = exc_info.value.args[0].sortWithinPartitions("entity")
    actual_ids = [(row.response_id, row.delivery_id) for row in sorted_df.collect()]
    assert row_multiset(*actual_ids) == row_multiset(
        (1, "a"), (1, "a"), (1, None), (1, None)
    )
    assert not get_operator_row_counts(sorted_df, r"Sort \[entity[^,]*\]")


def test_key_lookup_sorts_only_candidate_rows(static, tmp_path):
    table = Table(static, str(tmp_path / "table"))
    table.overwrite(
        static.range(5000).selectExpr("string(nullif(id div 2, 0)) as key", "id")
    )
    keys_df = literal_rows(static, zip(["7", "7", "absent", None]), "key string")
    matched_df = table.find(keys_df)
    assert collect_row_counts(matched_df) == row_multiset(
        (None, 0), (None, 1), ("7", 14), ("7", 15)
    )
    assert max(get_operator_row_counts(matched_df, "Sort ")) < 50
    assert table.find(keys_df.limit(0)).isEmpty()


def test_distinct_rows_deduplicates_by_hash_and_handles_collisions(static, monkeypatch):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("", 1),
        (None, 1),
        (None, 1),
        (None, None),
    ]
    df = materialize(literal_rows(static, rows, "key string, value int"))
    distinct_df = distinct_rows(df, "key")
    assert collect_row_counts(distinct_df) == row_multiset(*set(rows))
    assert not get_operator_row_counts(distinct_df, r"HashAggregate\(keys=\[key#\d+\]")

    real_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: real_hash(*columns) % 2)
    assert collect_row_counts(distinct_rows(df, "key")) == row_multiset(*set(rows))
