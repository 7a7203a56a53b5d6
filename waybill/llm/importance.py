"""Data selection via importance resampling (DSIR; Xie et al., 2023).

Two generative models assign a probability to each bucket of hashed word n-grams: one is fitted on
the target documents, the other on the full corpus. A text's importance weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import slice_texts
from waybill.llm.documents import document_key, map_texts, with_target_flag
from waybill.llm.words import Words, sequence_hashes
from waybill.operators.frames import literal_rows
from waybill.sources.folders import materialize, scratch_folder


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target distribution to the raw corpus."""

    log_ratios: np.ndarray
    order: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target_ids: DataFrame,
        order: int = 2,
        buckets: int = 2**14,
        prior_per_bucket: float = 10.0,
    ) -> ImportanceModel:
        """Fit the model from corpus and target counts of n-grams of 1 to `order` words.

        Text is not normalized. The target model is smoothed with `prior_per_bucket` pseudocounts
        per bucket on average, following the raw distribution. A small target therefore gives
        weights near 1, and an empty target gives exactly 1. Duplicate rows are all counted, and
        null ids are never in the target. At most `buckets` rows are collected to the driver.
        """
        if min(order, buckets, prior_per_bucket) <= 0:
            raise ValueError("order, buckets and prior_per_bucket must be positive")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * buckets, np.int64)
            for batch in batches:
                for rows in slice_texts(batch["text"]):
                    is_target = batch["is_target"][rows].to_numpy(zero_copy_only=False)
                    for row_indices, features in _hash_ngram_features(
                        batch["text"][rows], order, buckets
                    ):
                        counts += np.bincount(
                            2 * features + is_target[row_indices], None, len(counts)
                        )
            other, target = counts.reshape(-1, 2).T
            nonzero = np.flatnonzero(other + target)
            yield pa.record_batch(
                {"bucket": nonzero, "other": other[nonzero], "target": target[nonzero]}
            )

        flagged = with_target_flag(documents, target_ids).select("text", "is_target")
        totals = (
            flagged.mapInArrow(count_ngrams, "bucket long, other long, target long")
            .groupBy("bucket")
            .agg(F.sum("other").alias("other"), F.sum("target").alias("target"))
            .toArrow()
        )
        other, target = (
            np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), buckets)
            for name in ("other", "target")
        )
        raw_probs = (other + target + 1) / (other + target + 1).sum()
        smoothed_counts = target + prior_per_bucket * buckets * raw_probs
        return cls(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs), order)

    def log_weight(self, spark: SparkSession, text: Column) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or blank."""
        log_ratios_bc = spark.sparkContext.broadcast(self.log_ratios)
        order = self.order

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            log_weights = np.zeros(len(texts))
            for row_indices, features in _hash_ngram_features(
                texts, order, len(log_ratios_bc.value)
            ):
                log_weights += np.bincount(
                    row_indices, log_ratios_bc.value[features], len(texts)
                )
            return pa.array(log_weights)

        return map_texts(text, "double", lambda: compute_log_weights)


def resample(
    documents: DataFrame, model: ImportanceModel, size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` documents without replacement, using the model's importance weights.

    Returns one row per input row: `doc_id`, `log_weight`, `gumbel_score`, `draw` (1-based sampling
    rank) and `selected`. The noise is derived from a hash of the seed, id and text, so the sample
    is reproducible regardless of input partitioning.

    Null or blank texts have null scores, rank last and are never selected. Duplicate rows tie and
    get consecutive ranks, so exactly `size` rows are selected if at least that many are non-blank.
    Null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    text = F.col("text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2.0**52
    weighted = documents.select(
        document_key().alias("key"),
        F.when(text.rlike(r"[^\x20\x09-\x0D]"), model.log_weight(spark, text)).alias(
            "log_weight"
        ),
    )
    scored = weighted.select(
        "key.doc_id",
        "log_weight",
        (F.col("log_weight") - F.log(-F.log(uniform))).alias("gumbel_score"),
    )
    ranked = _with_global_row_number(
        scored, "draw", F.desc_nulls_last("gumbel_score"), F.asc_nulls_last("doc_id")
    )
    return ranked.withColumn(
        "selected", (F.col("draw") <= size) & F.col("log_weight").isNotNull()
    )


def _with_global_row_number(
    df: DataFrame, output_col: str, *sort_cols: Column
) -> DataFrame:
    """Add a global row number without moving all rows to a single partition.

    Each range partition is numbered independently, then shifted by its cumulative offset.
    """
    sort_cols = (*sort_cols, F.col("tie_break"))
    with scratch_folder(df.sparkSession) as scratch:
        staged = materialize(
            df.withColumn("tie_break", F.monotonically_increasing_id()), scratch
        )
        partitioned = staged.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        position_cols = {
            "range": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        partitioned = materialize(partitioned.withColumns(position_cols))
    # Only one row per partition is collected, which also bounds the broadcast size.
    partition_stats = sorted(
        partitioned.groupBy("range").agg(F.min("place"), F.count("*")).collect()
    )
    starts = accumulate((count for *_, count in partition_stats), initial=1)
    offsets = [
        (part_id, start - min_id)
        for (part_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets = F.broadcast(
        literal_rows(df.sparkSession, offsets, "range int, shift long")
    )
    row_number = (F.col("place") + F.col("shift")).alias(output_col)
    return partitioned.join(offsets, "range").select(*df.columns, row_number)


def _hash_ngram_features(
    texts: pa.Array, order: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all n-grams, for each n from 1 to `order`."""
    words = Words.of(texts)
    for length in range(1, order + 1):
        starts = words.window_starts(length)
        hashes = sequence_hashes(words.hashes, starts, length)
        yield words.texts[starts], ((hashes >> 32) * np.uint64(buckets) >> 32).view(
            np.int64
        )
