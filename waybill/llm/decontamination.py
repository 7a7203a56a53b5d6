"""Detect short benchmark items in long documents using MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item and a long document.
Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, here into
powers of two. For each partition, a document is split into passages of twice that size with 50%
overlap. An item fits entirely within one passage, so its containment gives a lower bound on
similarity, which determines the number of hash functions. Passages and items that share a MinHash
value are candidates, and each candidate is verified by counting the item's shingles in the whole
document.

Items shorter than a shingle bypass MinHash. They are partitioned by word count and looked up with
every document n-gram of those lengths, so they have no false negatives.

Items are joined rather than broadcast, so there is no limit on their number. Only a size-capped
Bloom filter is broadcast, to drop non-matching values before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unique_per_row,
    struct_array,
)
from waybill.llm.documents import document_key, filter_by_key, map_texts
from waybill.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words, sequence_hashes
from waybill.operators.joins import skew_join
from waybill.sources.folders import materialize, scratch_folder

# Bloom filter size limit. A saturated filter increases shuffle volume but doesn't affect results.
MAX_FILTER_BITS = 2**28

_FILTER_BITS_PER_KEY = 64
_FILTER_PROBES = 4
_SKETCH = "bands array<long>, shingles array<long>"


def find_benchmark_matches(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Match documents to benchmark items (`item_id`, `text`) with containment >= `threshold`.

    Returns one row per distinct pair: the document's `key` and `doc_id`, `item_id`, `n_shingles`
    (of the item), `n_shared` and their ratio `containment`. There are no false positives. If the
    shared shingles are as close together in the document as in the item, the false negative
    probability is below `miss_rate`.

    A-Z are lowercased and ASCII punctuation separates words. An item shorter than a shingle is
    treated as a single shingle and matches every text that contains its words consecutively,
    however common they are. Null and blank texts never match, null ids are preserved, and duplicate
    rows count once. Texts are never truncated. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, threshold and miss_rate between 0 and 1"
        )
    # In the worst case, an item is a quarter of the size of its passage.
    min_similarity = threshold / (5 - threshold)
    hasher = _MinHasher(
        shingle_words, math.ceil(math.log(miss_rate, 1 - min_similarity))
    )
    text = F.col("text")
    row_id = F.monotonically_increasing_id()

    with scratch_folder(documents.sparkSession) as scratch:
        sketch = map_texts(text, f"partition long, {_SKETCH}", lambda: hasher.items)
        index = items.select("item_id", "text").distinct().withColumn("sketch", sketch)
        index = materialize(
            index.select(row_id.alias("item"), "item_id", "sketch.*"), scratch
        )
        sizes, bloom_filter = _build_sizes_and_bloom_filter(index)

        sketch = map_texts(
            text, _SKETCH, lambda: partial(hasher.passages, sizes, bloom_filter.value)
        )
        candidate_docs = (
            documents.select(document_key().alias("key"), sketch.alias("sketch"))
            .filter(F.size("sketch.bands") > 0)
            .select(
                row_id.alias("suspect"),
                "key",
                F.array_distinct("sketch.bands").alias("bands"),
                F.array_distinct("sketch.shingles").alias("shingles"),
            )
        )
        return materialize(
            _verify_candidates(materialize(candidate_docs, scratch), index, threshold)
        )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop rows matched by `find_benchmark_matches`, preserving other rows and their duplicates."""
    matches = find_benchmark_matches(documents, items, shingle_words, threshold)
    return filter_by_key(documents, matches, "left_anti")


def _build_sizes_and_bloom_filter(index: DataFrame) -> tuple[list[int], Broadcast]:
    """Return the partition sizes in use and a broadcast Bloom filter of item bands and shingles."""
    keys = index.select(
        "partition", F.explode(F.concat("bands", "shingles")).alias("key")
    )
    counts = dict(keys.groupBy("partition").count().collect())
    n_bits = min(
        _FILTER_BITS_PER_KEY * 2 ** sum(counts.values()).bit_length(), MAX_FILTER_BITS
    )
    low = F.col("key").bitwiseAND(2**32 - 1)
    high = F.shiftrightunsigned("key", 32)
    probes = F.array(
        *((low + probe * high) % n_bits for probe in range(_FILTER_PROBES))
    )
    nonzero_words = (
        keys.select(F.explode(probes).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return sorted(counts), index.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    hits = np.arange(len(keys))
    mask = np.uint64(64 * len(bloom_filter) - 1)
    bits = keys & mask
    for _ in range(_FILTER_PROBES):
        words = bloom_filter.take((bits >> 6).view(np.int64))
        is_set = np.flatnonzero(words >> (bits & 63) & 1 == 1)
        hits = hits[is_set]
        bits = (bits[is_set] + (keys[hits] >> 32)) & mask
    return hits


def _group_hashes_by_row(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> pa.Array:
    """Group hashes by row index into a list array of length `n_rows`."""
    sorted_hashes = hashes[np.argsort(rows, kind="stable")].view(np.int64)
    return list_array(
        sorted_hashes, lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    )


def _verify_candidates(
    candidate_docs: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    band = F.explode("bands").alias("band")
    candidate_pairs = (
        candidate_docs.select("suspect", F.size("shingles").alias("at_most"), band)
        .join(
            index.select("item", F.size("shingles").alias("n_shingles"), band), "band"
        )
        .filter(F.try_divide("at_most", "n_shingles") >= threshold)
        .select("suspect", "item", "n_shingles")
        .distinct()
    )
    with_document = skew_join(
        candidate_pairs, candidate_docs.drop("bands"), ["suspect"], "inner"
    )
    item_shingles = index.select("item", "item_id", F.col("shingles").alias("wanted"))
    return (
        skew_join(with_document, item_shingles, ["item"], "inner")
        .withColumn("n_shared", F.size(F.array_intersect("wanted", "shingles")))
        .withColumn("containment", F.try_divide("n_shared", "n_shingles"))
        .filter(F.col("containment") >= threshold)
        .select("key", "key.doc_id", "item_id", "n_shingles", "n_shared", "containment")
        .distinct()
    )


@dataclass(frozen=True)
class _MinHasher:
    """Compute MinHash sketches on executors.

    Each band is a single MinHash value tagged with its hash function and partition. An n-word item
    shorter than a shingle is assigned to partition -n and uses its shingle as its only band.
    """

    shingle_words: int
    hashes: int

    def items(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        unique_shingles, indices, offsets = unique_per_row(
            *words.shingles(self.shingle_words)
        )
        shingles = unique_shingles[indices]
        sizes = np.diff(offsets)
        has_full_shingle = words.counts >= self.shingle_words
        is_short = ~has_full_shingle & (sizes > 0)
        partitions = 2 ** np.ceil(np.log2(sizes.clip(1))).astype(np.int64)
        partitions[is_short] = -words.counts[is_short]
        signatures = self._minima(shingles, offsets[:-1][sizes > 0])[
            has_full_shingle[sizes > 0]
        ]
        band_offsets = lengths_to_offsets(self.hashes * has_full_shingle + is_short)
        bands = np.empty(band_offsets[-1], np.uint64)
        is_short_band = is_short[offsets_to_row_indices(band_offsets)]
        bands[~is_short_band] = self._bands(
            signatures, partitions[has_full_shingle, None]
        )
        bands[is_short_band] = shingles[offsets[:-1][is_short]]
        return struct_array(
            partition=partitions,
            bands=list_array(bands.view(np.int64), band_offsets),
            shingles=list_array(shingles.view(np.int64), offsets),
        )

    def passages(
        self, partitions: Sequence[int], bloom_filter: np.ndarray, texts: pa.Array
    ) -> pa.Array:
        """Return each text's passage bands and shingles that pass the Bloom filter.

        Shingles are only returned for texts with at least one passing band.
        """
        words = Words.of(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        shingles, offsets = words.shingles(self.shingle_words)
        window_hits = [
            self._windows(words, -size, bloom_filter) for size in partitions if size < 0
        ]
        band_hits = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *window_hits]
        starts = signatures = None
        for size in (size for size in partitions if size > 0):
            # A passage spans two blocks. Block signatures are merged from those of smaller blocks.
            n_blocks = -(-np.diff(offsets) // size)
            prev_starts = starts
            starts = concat_ranges(offsets[:-1], n_blocks, size)
            if prev_starts is None:
                signatures = self._minima(shingles, starts)
            else:
                signatures = np.minimum.reduceat(
                    signatures, np.searchsorted(prev_starts, starts)
                )
            rows = offsets_to_row_indices(lengths_to_offsets(n_blocks))
            next_blocks = np.minimum(
                np.arange(len(rows)) + 1, np.cumsum(n_blocks)[rows] - 1
            )
            bands = self._bands(np.minimum(signatures, signatures[next_blocks]), size)
            hits = _probe_bloom_filter(bloom_filter, bands)
            band_hits.append((rows[hits // self.hashes], bands[hits]))

        rows, bands = map(np.concatenate, zip(*band_hits))
        hit_counts = np.bincount(rows, minlength=len(texts))
        positions = concat_ranges(offsets[:-1], np.diff(offsets) * (hit_counts > 0))
        positions = positions[_probe_bloom_filter(bloom_filter, shingles[positions])]
        shingle_hits = [
            (
                offsets_to_row_indices(np.searchsorted(positions, offsets)),
                shingles[positions],
            ),
            *window_hits,
        ]
        return struct_array(
            bands=_group_hashes_by_row(rows, bands, len(texts)),
            shingles=_group_hashes_by_row(
                *map(np.concatenate, zip(*shingle_hits)), len(texts)
            ),
        )

    def _windows(
        self, words: Words, length: int, bloom_filter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each `length`-word window that passes the filter."""
        starts = words.window_starts(length)
        hashes = sequence_hashes(words.hashes, starts, length)
        hits = _probe_bloom_filter(bloom_filter, hashes)
        return words.texts[starts[hits]], hashes[hits]

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return MinHash signatures: one row per shingle segment, one column per hash function."""
        values = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        return np.column_stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )

    def _bands(self, signatures: np.ndarray, partition: np.ndarray | int) -> np.ndarray:
        tags = mix64(
            (partition * self.hashes + np.arange(self.hashes)).astype(np.uint64)
        )
        return mix64(signatures + tags).ravel()
