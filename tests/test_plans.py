"""Tests for the physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_1, DAY_2, row_multiset, collect_row_counts
from waybill.analytics.lifecycle import build_scan_sequences
from waybill.catalog import JOBS
from waybill.operators import compare, joins
from waybill.operators.frames import on_dates
from waybill.operators.joins import skew_join
from waybill.plans import checks
from waybill.plans.load import import_tables, load
from waybill.plans.star_schema import MODELS, input_models
from waybill.plans.transform import Batch, transform_tables
from waybill.schemas import DELIVERIES
from waybill.sources.inputs import Inputs
from waybill.sources.processed_zone import Dataset
from waybill.sources.raw_zone import (
    current_files,
    filter_by_files,
    read_landings,
    parse_all_records,
)
from waybill.sources.table import Table


@pytest.fixture
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast disabled and low partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def test_report_prunes_unused_columns(spark, folder, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(JOBS["late_trend_by_day"](spark, folder))
    )
    expected_columns = [
        "scheduled_pickup_time",
        "scheduled_delivery_time",
        "actual_delivery_time",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_status_filter_is_pushed_down_through_joins(spark, folder, plan_of):
    plan = plan_of(JOBS["failed_delivery_investigation"](spark, folder))
    assert "EqualTo(delivery_status,FAILED)" in plan


def test_transform_pushes_down_date_and_deduplicates_before_shuffle(
    cluster, folder, plan_of
):
    plan = plan_of(
        Batch.of_tables(Inputs(cluster, folder)).on_dates([DAY_1]).processed(DELIVERIES)
    )
    filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(filters) == 6 and all(
        f"EqualTo(extraction_date,{DAY_1})" in f for f in filters
    )
    assert "row_number(), 1, Partial" in plan
    assert not re.search("Broadcast|Python|SinglePartition", plan)
    assert len(re.findall(r"Exchange\nInput .*distance_km", plan)) == 2


def test_date_filter_prunes_processed_partitions(warehouse, frame, plan_of):
    table = warehouse.processed(DELIVERIES)
    df = frame("delivery_id string, extraction_date date", ["a", DAY_1], ["b", DAY_2])
    df.write.parquet(table.path, partitionBy="extraction_date")
    assert re.search(
        rf"PartitionFilters: .*{DAY_2}", plan_of(on_dates(table.read(), [DAY_2]))
    )


def test_raw_bodies_are_filtered_in_one_scan_and_never_shuffled(
    cluster, folder, plan_of
):
    files_df = Inputs(cluster, folder).table("raw_files")
    landings_df = read_landings(cluster, files_df, [DAY_1], ["drivers"])
    plan = plan_of(
        filter_by_files(parse_all_records(landings_df), current_files(landings_df))
    )
    assert "StringEndsWith(path,/drivers.json)" in plan
    assert f"StringContains(path,/{DAY_1}/)" in plan
    assert len(re.findall("ReadSchema: .*body", plan)) == 1
    assert not re.search(r"Exchange\nInput .*body", plan)


def test_checks_use_one_scan_per_model_and_two_shuffles(
    spark, folder, plan_of, tmp_path
):
    view = input_models(spark, folder)
    models = {
        m.name: spark.read.schema(view(m.name).schema).parquet(str(tmp_path))
        for m in MODELS
    }
    plan = plan_of(checks.evaluate(models.get), "simple")
    assert plan.count("FileScan") == len(
        {check.model for check in checks.STAR_SCHEMA_CHECKS}
    )
    assert plan.count("Exchange") == 2


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cluster, plan_of):
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 1000).alias("key")
    fact_df = cluster.range(0, 40_000, numPartitions=8).select("id", key)
    dim_df = fact_df.groupBy("key").agg(F.min("id").alias("first"))
    totals_df = (
        skew_join(fact_df, dim_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") - F.col("first")))
    )
    assert len(totals_df.collect()) == 250
    assert "skew=true" in plan_of(totals_df, "simple")


def test_skewed_delivery_scans_are_sliced_evenly(cluster, plan_of):
    events_df = cluster.range(90_000).selectExpr(
        "string(id) as event_id",
        "string(if(id % 3 = 0, -1, id div 5)) as delivery_id",
        "timestamp_ntz'2026-02-01 08:00:00' as event_timestamp",
        "'ASSIGNED' as status",
    )
    sequences = build_scan_sequences(events_df)
    slice_sizes = [
        row["count"] for row in sequences.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 30_000 and max(slice_sizes) < 30_000 / 8
    assert "SortMergeJoin" not in plan_of(sequences.whole)


def test_tables_with_same_columns_are_compared_in_one_shuffle(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(compare, "ROWS_PER_TASK", 2)
    first_df, second_df, expected_df = (
        spark.range(*bounds).selectExpr(
            "nullif(id div 2, 3) as key", "double(id div 2) as km"
        )
        for bounds in ((0, 40), (5, 30), (1, 50))
    )
    summaries_df = compare.difference_summaries(
        {"a": (first_df, expected_df), "b": (second_df, expected_df)}
    )
    plan = plan_of(summaries_df, "simple")
    assert plan.count("Range (") == 3
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["20"]
    assert collect_row_counts(summaries_df) == row_multiset(
        ("a", 40, 49, 1, 10), ("b", 25, 49, 0, 24)
    )


@pytest.mark.parametrize(
    "words, most_candidates", [(joins.FILTER_WORDS, 110), (1, 5000)]
)
def test_bloom_filter_split_has_no_false_negatives_or_payload_shuffle(
    cluster, plan_of, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = cluster.range(5000).selectExpr("string(nullif(id, 0)) as key", "id as payload")
    keys_df = cluster.range(0, 5000, 50).selectExpr("string(nullif(id, 0)) as key")
    splits = joins.split_by_bloom_filter(df, keys_df)
    assert not any(
        re.search(r"Exchange\nInput .*payload", plan_of(split_df))
        for split_df in splits
    )
    candidates, unmatched = (
        [row.payload for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidates + unmatched) == list(range(5000))
    assert (
        set(range(0, 5000, 50)) <= set(candidates)
        and len(candidates) <= most_candidates
    )


def test_join_keys_are_sorted_by_hash_unless_types_differ(cluster, plan_of):
    df = cluster.range(10).selectExpr("nullif(id, 0) as key")
    keys_df = cluster.range(3).selectExpr("nullif(id, 0) as key")
    assert plan_of(joins.semi_join(df, keys_df), "simple").count("Sort [xxhash64(") == 2
    for lookup_df in (keys_df, keys_df.selectExpr("int(key) as key")):
        candidates_df, _ = joins.split_by_bloom_filter(df, lookup_df)
        assert collect_row_counts(
            joins.semi_join(candidates_df, lookup_df)
        ) == row_multiset((None,), (1,), (2,))
        assert joins.anti_join(df, lookup_df).count() == 7


def test_import_compares_full_rows_only_for_duplicate_keys(
    warehouse, frame, plan_of, monkeypatch
):
    records = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        (None, 1.0),
        (None, 1.0),
        (None, None),
    ]
    history_df = frame("delivery_id string, distance_km double", *records)
    written_dfs = []
    monkeypatch.setattr(Table, "overwrite", lambda table, df: written_dfs.append(df))
    import_tables(warehouse, lambda entity: history_df, [DELIVERIES])
    (imported_df,) = written_dfs
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan_of(imported_df, "simple"))
    assert collect_row_counts(
        imported_df, "delivery_id", "distance_km"
    ) == row_multiset(*set(records))


def test_records_are_cast_before_rebalancing_by_date(
    spark, warehouse, folder, plan_of, monkeypatch
):
    plans, original_replace = [], Dataset.replace

    def capture_plan_and_replace(dataset, runs, dates, df):
        plans.append(plan_of(df))
        original_replace(dataset, runs, dates, df)

    monkeypatch.setattr(Dataset, "replace", capture_plan_and_replace)
    transform_tables(Batch.of_tables(Inputs(spark, folder)), warehouse, [DELIVERIES])
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: .*REBALANCE", plans[0]
    )
    assert "distance_km" in shuffled_columns and "record_seq" not in shuffled_columns


def test_load_joins_with_runs_only_if_batch_contains_other_runs(
    warehouse, frame, plan_of, monkeypatch
):
    run_schema = "depot_id string, extraction_date date"
    upserted_dfs = []
    df = frame(
        f"{run_schema}, delivery_id string", ["north", DAY_1, "a"], [None, DAY_1, "b"]
    )
    df.write.parquet(
        warehouse.processed(DELIVERIES).path, partitionBy="extraction_date"
    )
    monkeypatch.setattr(
        "waybill.plans.load.upsert", lambda *args, **_: upserted_dfs.append(args[1])
    )
    for depots in (["north", None], [None]):
        runs_df = frame(run_schema, *([depot, DAY_1] for depot in depots))
        load(warehouse, datasets=[DELIVERIES.dataset], runs=runs_df)
    assert [
        collect_row_counts(batch_df, "delivery_id") for batch_df in upserted_dfs
    ] == [row_multiset(*zip("ab")), row_multiset(("b",))]
    assert "Join" not in plan_of(upserted_dfs[0], "simple")
