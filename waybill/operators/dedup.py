"""Deterministic deduplication.

All operators reduce rows map-side before the shuffle, so a hot key with many versions or
duplicates costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import split_by_bloom_filter


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that no column is null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select `key` and `columns` once per key, assuming rows with the same key are identical."""
    return df.select(key, *columns).distinct()


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate materialized rows whose `key` is mostly unique.

    For most rows, only the key hash is shuffled. Rows that share a hash are compared in full, so
    hash collisions cause no data loss.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    hash_counts = hashed.groupBy("_hash").agg(F.count("*").alias("_copies"))
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, hash_counts.filter(F.col("_copies") > 1).select("_hash")
    )
    return unique_rows.drop("_hash").unionByName(
        possible_duplicates.drop("_hash").distinct()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, treating nulls as oldest.

    Spark optimizes the row number filter into a per-key limit both before and after the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def latest_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    """Like `latest_per_key`, but add each key's row count. Unused columns are not pruned."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"),
        F.count("*").alias(count_column),
    )
    return latest.select(*keys, "_latest.*", count_column)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on `keys` (all columns by default), keeping the first row seen.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds the row's state, and
    Spark has no map-side deduplication for streams, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys or stream.columns)
    )
