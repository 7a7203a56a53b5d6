"""Helpers for document DataFrames with `doc_id` and `text` columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import SLICE_BYTES, slice_texts
from waybill.llm.key_lists import join_on_keys, unique_column_name

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at `SLICE_BYTES` unless the session already sets a limit.

    With Spark's default of 64 MB, each task holds several off-heap buffers of that size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, so other columns can't collide with internal ones."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `left_semi` or `left_anti` join of `document_key` to `keys.key`."""
    join_keys = keys.select(F.col("key").alias(unique_column_name(documents, "key")))
    return join_on_keys(documents, document_key(), join_keys, how)


def with_target_flag(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and an `is_target` flag for ids present in `target_ids.doc_id`."""
    targets = target_ids.select(F.col("doc_id").cast("long").alias("target")).distinct()
    joined = join_on_keys(
        select_id_and_text(documents), F.col("doc_id"), targets, "left"
    )
    return joined.select(
        "doc_id", "text", F.col("target").isNotNull().alias("is_target")
    )


def map_texts(
    text: Column,
    schema: str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply a vectorized function to a text column in size-bounded slices.

    `func_factory` creates the function once per task. Nulls are passed to it as empty strings, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            for rows in slice_texts(texts):
                yield func(texts[rows])

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer can't duplicate it in a filter or projection.
    udf = F.arrow_udf(map_batches, schema).asNondeterministic()
    return udf(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))
