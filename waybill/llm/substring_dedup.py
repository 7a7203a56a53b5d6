"""Substring deduplication against earlier documents, using fixed-size blocks as anchors.

Every repeat of `window` words contains a full block of half that length, aligned to a multiple of
the block length in the earlier document. Only these non-overlapping blocks are indexed, and every
sliding window of block length probes the index. Only around a hit are both sides extended to full
windows, which are then compared and merged into maximal repeats.

Hits are never joined pairwise. Each extended window is aggregated to the minimum document id that
contains it, so a passage in a million documents costs no more than a million distinct passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    struct_array,
    merge_overlapping_spans,
)
from waybill.llm.documents import select_id_and_text
from waybill.llm.messages import Columns
from waybill.llm.words import SECOND_HASH, Words, sequence_hashes
from waybill.llm.zones import ZONE_BYTES, Zones, fingerprints, explode_copies

_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, kept_text string,
    repeats array<struct<start: long, end: long>>, copies long"""

# Anchors need few bits because a false positive only costs an extension that finds no match.
_ANCHOR_BITS = 28
_WINDOW_BITS = 63
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_EMPTY_ARRAY = np.zeros(0, np.int64)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 13, zone_bytes: int = ZONE_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `kept_text` (the remaining
    words, joined by single spaces) and `repeats` (the maximal removed spans, as end-exclusive word
    positions).

    Words are compared without normalization, and duplicates are detected against the original
    input. A null or blank text has no words and yields an empty string. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and null ids sort last. Texts
    are never truncated or split, regardless of length. Other columns are ignored, and empty input
    gives an empty result. Windows are compared using two hashes, with an error rate below one in
    10^12 at any corpus size.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    search = _DuplicateSubstringSearch(window, block=(window + 1) // 2)
    zones = Zones.of(select_id_and_text(documents), zone_bytes)
    hits = zones.ask(search.probes_and_anchors, _find_hits)
    first_occurrences = zones.ask(search.extended_hits, _find_first_occurrences, hits)
    return explode_copies(
        zones.apply(search.cut_repeats, _RESULT_SCHEMA, first_occurrences)
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """The three passes over a zone: probe anchors, extend hits and remove duplicate spans."""

    window: int
    block: int

    def probes_and_anchors(self, zone: pa.Table) -> tuple[np.ndarray, Columns]:
        """Return each distinct probe with bit flags: 1 if it is an anchor, 2 if it is repeated."""
        words = Words.of(zone["text"])
        starts, keys, probe_key_indices = self._probes(words)
        anchors = np.searchsorted(
            starts, words.window_starts(self.block, step=self.block)
        )
        flags = 2 * (np.bincount(probe_key_indices) > 1)
        flags[probe_key_indices[anchors]] |= 1
        return keys, [fingerprints(keys, _ANCHOR_BITS), flags]

    def extended_hits(
        self, zone: pa.Table, is_hit: np.ndarray = _EMPTY_ARRAY
    ) -> tuple[np.ndarray, Columns]:
        """Return the distinct windows that contain a hit.

        Each comes with its minimum document id in this zone and whether a larger id also has it.
        """
        words = Words.of(zone["text"])
        probe_starts, _, probe_key_indices = self._probes(words)
        cumulative_hits = np.zeros(len(words.starts) + 1, np.int64)
        cumulative_hits[probe_starts + 1] = is_hit[probe_key_indices]
        np.cumsum(cumulative_hits, out=cumulative_hits)
        starts = words.window_starts(self.window)
        starts = starts[
            cumulative_hits[starts + self.window - self.block + 1]
            > cumulative_hits[starts]
        ]

        hashes = sequence_hashes(words.hashes, starts, self.window)
        keys, first_indices, window_key_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        doc_ids = _get_doc_ids(zone)[words.texts[starts]]
        first_ids = _min_per_group(doc_ids, window_key_indices, len(keys))
        in_later = (
            np.bincount(window_key_indices, doc_ids > first_ids[window_key_indices]) > 0
        )
        return keys, [self._checks(words, starts[first_indices]), first_ids, in_later]

    def cut_repeats(
        self,
        zone: pa.Table,
        checks: np.ndarray = _EMPTY_ARRAY,
        global_first_ids: np.ndarray = _EMPTY_ARRAY,
    ) -> pa.Table:
        words = Words.of(zone["text"])
        starts = words.window_starts(self.window)
        match_indices = (
            pc.index_in(self._checks(words, starts), pa.array(checks))
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[
            np.append(global_first_ids, _NULL_ID_SENTINEL)[match_indices]
            < _get_doc_ids(zone)[words.texts[starts]]
        ]

        # Extend windows by one word so adjacent ones merge. A two-word gap between texts prevents
        # merging across text boundaries.
        padded_starts = starts + 2 * words.texts[starts]
        merged_starts, merged_ends = merge_overlapping_spans(
            padded_starts, padded_starts + self.window + 1
        )
        span_starts = starts[np.searchsorted(padded_starts, merged_starts)]
        lengths = merged_ends - merged_starts - 1
        is_removed = np.zeros(len(words.starts), bool)
        is_removed[concat_ranges(span_starts, lengths)] = True
        relative_starts = span_starts - words.offsets[words.texts[span_starts]]
        repeats = struct_array(start=relative_starts, end=relative_starts + lengths)
        return pa.table(
            {
                "doc_id": zone["doc_id"],
                "n_words": words.counts,
                "n_removed": row_sums(is_removed, words.offsets),
                "kept_text": _join_kept_words(words, ~is_removed),
                "repeats": list_array(
                    repeats, np.searchsorted(span_starts, words.offsets)
                ),
                "copies": zone["copies"],
            }
        )

    def _probes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = words.window_starts(self.block)
        hashes = sequence_hashes(words.hashes, starts, self.block)
        return starts, *np.unique(hashes, return_inverse=True)

    def _checks(self, words: Words, starts: np.ndarray) -> np.ndarray:
        hashes = sequence_hashes(words.hashes, starts, self.window, SECOND_HASH)
        return fingerprints(hashes, _WINDOW_BITS)


def _find_hits(probes: np.ndarray, flags: np.ndarray) -> tuple[None, Columns]:
    """Flag as a hit every occurrence of an indexed block that appears more than once."""
    group_ids, _ = pd.factorize(probes)
    is_indexed = np.bincount(group_ids, flags & 1) > 0
    is_repeated = np.bincount(group_ids, 1 + (flags >> 1)) > 1
    return None, [(is_indexed & is_repeated)[group_ids]]


def _find_first_occurrences(
    checks: np.ndarray, first_ids: np.ndarray, in_later: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return each window's minimum document id to the zones where it occurs under a larger id."""
    group_ids, unique_fingerprints = pd.factorize(checks)
    global_first_ids = _min_per_group(first_ids, group_ids, len(unique_fingerprints))[
        group_ids
    ]
    return (global_first_ids < first_ids) | (in_later == 1), [checks, global_first_ids]


def _min_per_group(
    doc_ids: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_ids = np.full(num_groups, _NULL_ID_SENTINEL)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids


def _get_doc_ids(zone: pa.Table) -> np.ndarray:
    return zone["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join the words selected by `keep_mask` with single spaces, giving one string per text."""
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    kept_words = binary_array(words.data, boundaries).take(
        2 * np.flatnonzero(keep_mask)
    )
    words_per_text = list_array(
        kept_words, lengths_to_offsets(keep_mask)[words.offsets]
    )
    return pc.binary_join(words_per_text, b" ").view(pa.string())
