"""Tests for versioned tables and upserts."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_1, DAY_2, DAY_3, at, row_multiset, collect_row_counts
from waybill.operators.upsert import DuplicateKeyError, upsert
from waybill.sources import table as tables
from waybill.sources.folders import IterationCheckpointer, materialize, scratch_folder
from waybill.sources.table import ConcurrentWriteError, Table

ID_VALUE_SCHEMA = "id string, value int"
ID_TIME_SCHEMA = "id string, time timestamp_ntz"


@pytest.fixture
def table(spark, frame, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "a table+é"))
    seeded_table.overwrite(frame(ID_VALUE_SCHEMA, ["a", 1], ["b", 1], [None, 1]))
    return seeded_table


def test_reader_keeps_snapshot_after_overwrite(table, frame):
    snapshot_df = table.read()
    assert table.overwrite(frame(ID_VALUE_SCHEMA, ["c", 2])) == 1
    assert snapshot_df.count() == 3
    assert collect_row_counts(table.read()) == row_multiset(("c", 2))


def test_failed_write_leaves_table_unchanged(table, frame):
    batch_df = materialize(frame(ID_VALUE_SCHEMA, ["a", 2], ["c", 2]))
    failing_df = batch_df.withColumn(
        "value", F.raise_error("lost executor").cast("int")
    )
    for write in (table.overwrite, table.append, lambda df: upsert(table, df, ["id"])):
        with pytest.raises(Exception, match="lost executor"):
            write(failing_df)
    assert collect_row_counts(table.read()) == row_multiset(
        ("a", 1), ("b", 1), (None, 1)
    )


def test_concurrent_write_from_stale_version_is_rejected(
    spark, table, frame, monkeypatch
):
    other_writer = Table(spark, table.path)
    stale_version = table.version()
    other_writer.overwrite(frame(ID_VALUE_SCHEMA, ["rival", 2]))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(frame(ID_VALUE_SCHEMA, ["slow", 2]))
    assert collect_row_counts(other_writer.read()) == row_multiset(("rival", 2))


def test_append_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="holds"):
        table.append(frame("id string, value string", ["a", "1"]))


def test_replace_clears_partitions_with_no_new_rows(spark, frame, tmp_path):
    partitioned_table = Table(spark, str(tmp_path), partition_by="day")
    partitioned_table.overwrite(
        frame("value int, day date", [1, DAY_1], [2, DAY_2], [3, DAY_3])
    )
    partitioned_table.replace(
        frame("day date", [DAY_1], [DAY_2]), frame("value int, day date", [9, DAY_2])
    )
    assert collect_row_counts(partitioned_table.read()) == row_multiset(
        (9, DAY_2), (3, DAY_3)
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, frame, tmp_path):
    history = {str(i): at(i * 12 * 60) for i in range(40)} | {"undated": None}
    table = Table(spark, str(tmp_path), partition_by="time")
    files_before = set(
        table.store(frame(ID_TIME_SCHEMA, *history.items())).inputFiles()
    )
    updates = {"0": at(0, DAY_3), "1": None, "2": at(1, DAY_2)}
    upsert(table, frame(ID_TIME_SCHEMA, *updates.items()), ["id"])
    assert collect_row_counts(table.read()) == row_multiset(
        *(history | updates).items()
    )
    rewritten_partitions = {
        Path(file).parent.name for file in files_before - set(table.read().inputFiles())
    }
    assert rewritten_partitions == {f"stored_day={DAY_1}", f"stored_day={DAY_2}"}
    assert str(DAY_1) not in table.version().folders


def test_repeated_appends_trigger_partition_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_DAY", 3)
    table = Table(spark, str(tmp_path), partition_by="time")
    for i in range(4):
        table.append(frame(ID_TIME_SCHEMA, [str(i), at(0)]), {f"mark {i}": True})
    assert len(table.version().folders[str(DAY_1)]) == 2
    assert table.read().count() == len(table.version().marks) == 4


def test_upsert_replaces_whole_rows_and_always_inserts_null_keys(table, frame):
    upsert(
        table, frame("VALUE int, Id string", [None, "a"], [2, "c"], [2, None]), ["ID"]
    )
    assert collect_row_counts(table.read()) == row_multiset(
        ("a", None), ("b", 1), ("c", 2), (None, 1), (None, 2)
    )


def test_upsert_rejects_duplicate_keys(table, frame):
    with pytest.raises(DuplicateKeyError):
        upsert(table, frame(ID_VALUE_SCHEMA, ["c", 1], ["c", 2]), ["id"])
    assert table.version().number == 1


def test_upsert_with_recency_ignores_older_rows(table, frame):
    upsert(
        table,
        frame(ID_VALUE_SCHEMA, ["a", 0], ["b", 2], ["c", 0]),
        ["id"],
        recency="value",
    )
    assert collect_row_counts(table.read()) == row_multiset(
        ("a", 1), ("b", 2), ("c", 0), (None, 1)
    )


def test_upsert_into_key_only_table_inserts_unmatched_rows(table, frame):
    upsert(
        table, frame(ID_VALUE_SCHEMA, ["a", 1], ["a", 2], [None, 1]), ["id", "value"]
    )
    assert collect_row_counts(table.read()) == row_multiset(
        ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)
    )


def test_upserts_match_dict_update_semantics(spark, frame, tmp_path):
    rng = random.Random(0)
    expected = {str(key): 0 for key in range(30)}
    target_table = Table(spark, str(tmp_path))
    target_table.overwrite(frame(ID_VALUE_SCHEMA, *expected.items()).repartition(3))
    first_batch, second_batch = (
        {str(key): value for key in rng.sample(range(40), 15)} for value in (1, 2)
    )
    for batch in (first_batch, second_batch, second_batch):
        upsert(target_table, frame(ID_VALUE_SCHEMA, *batch.items()).coalesce(1), ["id"])
        expected |= batch
        assert collect_row_counts(target_table.read()) == row_multiset(
            *expected.items()
        )


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark, frame):
    with scratch_folder(spark) as scratch_path:
        assert materialize(frame(ID_VALUE_SCHEMA, ["a", 1]), scratch_path).count() == 1
    assert scratch_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_path).exists()


def test_checkpointer_keeps_only_latest_iteration(spark, frame, tmp_path):
    checkpointer = IterationCheckpointer(spark, str(tmp_path))
    df = frame(ID_VALUE_SCHEMA, ["a", 1])
    for _ in range(3):
        df = checkpointer.save(df.withColumn("value", F.col("value") * 2))
    assert (
        collect_row_counts(df) == row_multiset(("a", 8))
        and len(list(tmp_path.iterdir())) == 1
    )


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_upsert_copies_full_files_without_shuffle_until_file_limit(
    spark, frame, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr("waybill.operators.joins.FILTER_WORDS", filter_words)
    monkeypatch.setattr(tables, "FILES_PER_DAY", 1)
    history = {str(i): at(i % 2 * 24 * 60) for i in range(4000)}
    history |= {None: at(0), "undated": None, "dated later": None}
    table = Table(spark, str(tmp_path), partition_by="time")
    table.overwrite(frame(ID_TIME_SCHEMA, *history.items()))
    batch = {str(i): at(1) for i in range(20)} | {
        "dated later": at(1, DAY_2),
        "x": None,
    }
    for expected_file_count in (6, 3):
        upsert(table, frame(ID_TIME_SCHEMA, *batch.items()), ["id"])
        assert collect_row_counts(table.read()) == row_multiset(
            *(history | batch).items()
        )
        assert len(table.read().inputFiles()) == expected_file_count
