"""Quality filters for repetition within a text, measured with a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array and form an interval of the longest
common prefix (LCP) array. The LCP value of the innermost interval containing a suffix is the length
of the longest repeat starting there. Maximal repeats (those not contained in another) are merged
into spans. Each text is evaluated independently, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    list_array,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
    struct_array,
    merge_overlapping_spans,
)
from waybill.llm.documents import map_texts
from waybill.llm.words import Words

# Characters treated as markup or decoration rather than content.
SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, repeat_chars long, n_maximal_repeats long,
    longest_repeat long, spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Per-text thresholds for the repetition filter.

    A repeat is a sequence of `repeat_words` or more words that occurs at least twice in the text.
    """

    repeat_words: int = 5
    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_repeated_chars_percent: int = 20
    max_longest_repeat: int = 200


def measure_repetition(
    text: Column, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct column with the text's repetition metrics and filter result.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, and `n_dup_lines` (non-blank
      lines that duplicate an earlier line)
    - `spans`: the union of all repeats, including first and overlapping occurrences, as
      end-exclusive word positions
    - `n_repeat_words` and `repeat_chars`: the number of words and characters covered by `spans`
    - `n_maximal_repeats` (occurrences not inside a longer repeat) and `longest_repeat` (in words)
    - `base_failed`: the text has too few words, or too many of its words are in repeats
    - `kept`: not `base_failed`, and within the repeated-character and longest-repeat thresholds

    A text exactly at a threshold passes. A null or blank text has all-zero metrics and fails. Texts
    are never truncated or split, regardless of length.
    """
    if rules.repeat_words < 1:
        raise ValueError("a repeat must have at least one word")
    return map_texts(text, _REPORT_SCHEMA, lambda: partial(_report, rules))


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep rows whose `text` passes `rules`, preserving other columns, null ids and duplicates."""
    return documents.filter(measure_repetition(F.col("text"), rules)["kept"])


def build_suffix_array(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The suffix at i has `suffix_lengths[i]` symbols.

    Concatenated texts must not share any symbols. Also returns the ranks after each iteration: two
    suffixes have equal `ranks[k]` if their first 2^k symbols match. Each iteration sorts only the
    suffixes that are still tied.
    """
    suffix_array = np.argsort(symbols)
    slots = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    rank = np.zeros(len(suffix_array), np.int32)
    ranks = []
    while True:
        is_run_start = run_start_mask(keys)
        rank[suffix_array[slots]] = np.maximum.accumulate(slots * is_run_start)
        ranks.append(rank.copy())
        slots = slots[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(slots):
            return suffix_array, ranks
        tied = suffix_array[slots]
        prefix_length = 2 ** (len(ranks) - 1)
        secondary_rank = np.where(
            prefix_length < suffix_lengths[tied],
            rank.take(tied + prefix_length, mode="clip") + 1,
            0,
        )
        keys = rank[tied].astype(np.int64) << 32 | secondary_rank
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[slots], keys = tied[sort_order], keys[sort_order]


def repeat_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the longest repeat length starting at each position, or 0 if below `min_length`."""
    suffix_array, ranks = build_suffix_array(symbols, suffix_lengths)
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(left), np.int64)
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    for step, rank in reversed(list(enumerate(ranks))):
        ranks_match = rank.take(left + lcp, mode="clip") == rank.take(
            right + lcp, mode="clip"
        )
        lcp += (ranks_match & (lcp < max_lcp)) * 2**step
    lcp[lcp < min_length] = 0
    lengths = np.zeros(len(symbols), np.int64)
    lengths[left] = lcp
    lengths[right] = np.maximum(lengths[right], lcp)
    return lengths


def _report(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    suffix_lengths = words.offsets[1:][words.texts] - np.arange(len(words.texts))
    symbols = words.hashes + words.texts.astype(np.uint64)
    lengths = repeat_lengths(symbols, suffix_lengths, rules.repeat_words)
    maximal_starts = np.flatnonzero(lengths)
    maximal_starts = maximal_starts[
        run_start_mask(maximal_starts + lengths[maximal_starts])
    ]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.texts[maximal_starts], lengths[maximal_starts])
    starts, ends = merge_overlapping_spans(
        maximal_starts, maximal_starts + lengths[maximal_starts]
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = words.offsets[words.texts[starts]]

    char_offsets = lengths_to_offsets(_count_code_points(words))
    word_chars = np.diff(char_offsets[words.offsets])
    repeat_chars = row_sums(char_offsets[ends] - char_offsets[starts], span_offsets)
    repeat_words = row_sums(ends - starts, span_offsets)
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_repeated_words_percent * words.counts
    )
    within_limits = (longest_repeat <= rules.max_longest_repeat) & (
        100 * repeat_chars <= rules.max_repeated_chars_percent * word_chars
    )
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded_texts]),
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed & within_limits,
        repeat_chars=repeat_chars,
        n_maximal_repeats=np.diff(np.searchsorted(maximal_starts, words.offsets)),
        longest_repeat=longest_repeat,
        spans=list_array(
            struct_array(start=starts - text_starts, end=ends - text_starts),
            span_offsets,
        ),
    )


def _count_code_points(words: Words) -> np.ndarray:
    """Count the code points in each word as its byte length minus its UTF-8 continuation bytes."""
    continuation_word_indices = np.searchsorted(
        words.ends, np.flatnonzero(words.data >> 6 == 0b10)
    )
    return (
        words.ends
        - words.starts
        - np.bincount(continuation_word_indices, minlength=len(words.ends))
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
