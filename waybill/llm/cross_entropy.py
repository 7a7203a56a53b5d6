"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on known-good documents, and a background model on all documents.
So that their per-token loss difference reflects only the domain of the text, the models share a
vocabulary, order and smoothing, and the background counts are scaled down to the size of the
target. The vocabulary and n-gram counts can be arbitrarily large, and are never collected in one
place. They stay sharded, and each zone of documents first looks up which of its words are in the
vocabulary, then fetches the counts it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unique_per_row,
    sorted_unique,
    slice_texts,
)
from waybill.llm.documents import with_target_flag
from waybill.llm.messages import Columns
from waybill.llm.words import LOWER_CASE, Words, sequence_hashes
from waybill.llm.zones import ZONE_BYTES, Zones, add_up, fingerprints, explode_copies

_RESULT_SCHEMA = """doc_id long, n_words long, target_entropy double, background_entropy double,
    entropy_difference double, copies long"""

# Arbitrary sentinel hashes for the three special tokens.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_UNKNOWN = 0xA4093822299F31D0
_NGRAM_BITS = 42
_WORD_BITS = 56
_EMPTY_WORDS = np.zeros(0, np.int64)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior_weight: float = 500.0,
    min_documents: int = 2,
    zone_bytes: int = ZONE_BYTES,
) -> DataFrame:
    """Score how much better the target model predicts each text than the background model does.

    Returns, per input row: `doc_id`, `n_words`, `target_entropy` and `background_entropy` (bits per
    token, including the end-of-text token) and `entropy_difference`, the mean per-token loss
    difference. Lower is closer to the target. Scoring is leave-one-out: a document's own counts are
    excluded from both models, so being in the target gives it no advantage. Duplicates under other
    ids do count, and bias its score towards the background.

    Each order is smoothed with the next lower one as a prior worth `prior_weight` observations. The
    vocabulary is every ASCII-lowercased word that occurs in at least `min_documents` target
    documents; all other words map to a single unknown token.

    Null or blank text has null scores. A null id is never in the target. Duplicate rows all count,
    and get equal scores. With no target documents, both models are uniform. Text is never
    truncated. Other columns are ignored, and empty input gives an empty result.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("order and prior_weight must be positive")
    flagged_df = with_target_flag(documents, target_ids)
    vocab_size = vocabulary_size(flagged_df.where("is_target"), min_documents)
    models = _NgramModels(vocab_size, min_documents, order, prior_weight)
    zones = Zones.of(flagged_df, zone_bytes)
    in_vocab = zones.ask(models.count_holders, models.in_vocabulary)
    ngram_counts = zones.ask(models.count, add_up, in_vocab)
    return explode_copies(
        zones.apply(models.score, _RESULT_SCHEMA, in_vocab, ngram_counts)
    )


def vocabulary_size(target_df: DataFrame, min_documents: int) -> int:
    """Count the distinct ASCII-lowercased words that occur in at least `min_documents` documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                words = Words.of(batch["text"][row_slice], LOWER_CASE)
                unique_hashes, codes, _ = unique_per_row(words.hashes, words.offsets)
                yield pa.record_batch(
                    {
                        "word": unique_hashes.view(np.int64),
                        "documents": np.bincount(codes),
                    }
                )

    partial_counts = target_df.select("text").mapInArrow(
        count_words, "word long, documents long"
    )
    doc_frequencies = partial_counts.groupBy("word").agg(
        F.sum("documents").alias("documents")
    )
    return doc_frequencies.where(F.col("documents") >= min_documents).count()


@dataclass(frozen=True)
class _NgramModels:
    """The vocabulary, count and score passes over a zone. Target columns precede background ones."""

    vocabulary_size: int
    min_documents: int
    order: int
    prior_weight: float

    def count_holders(self, zone: pa.Table) -> tuple[np.ndarray, Columns]:
        """Return each distinct word with its document frequency in the zone's target documents."""
        words = Words.of(zone["text"], LOWER_CASE)
        codes, keys = pd.factorize(words.hashes, sort=True)
        weights = zone["copies"].to_numpy() * zone["is_target"].to_numpy()
        doc_word_pairs = sorted_unique(
            (words.texts << 32 | codes)[weights[words.texts] > 0]
        )
        doc_frequencies = np.bincount(
            doc_word_pairs & 0xFFFFFFFF, weights[doc_word_pairs >> 32], len(keys)
        )
        return keys, [fingerprints(keys, _WORD_BITS), doc_frequencies]

    def in_vocabulary(
        self, words: np.ndarray, doc_frequencies: np.ndarray
    ) -> tuple[None, Columns]:
        _, (totals,) = add_up(words, doc_frequencies)
        return None, [totals >= max(self.min_documents, 1)]

    def count(
        self, zone: pa.Table, in_vocab: np.ndarray = _EMPTY_WORDS
    ) -> tuple[np.ndarray, Columns]:
        keys, ngram_codes, offsets = self._grams(zone, in_vocab)
        columns = [fingerprints(keys, _NGRAM_BITS)]
        for weights in _token_weights(zone, offsets):
            columns.append(
                sum(np.bincount(codes, weights, len(keys)) for codes in ngram_codes)
            )
        return keys, columns

    def score(self, zone: pa.Table, *responses: np.ndarray) -> pa.Table:
        # A zone of blank texts makes no vocabulary lookups, so it only gets the two count columns.
        in_vocab, *corpus_counts = (
            responses if len(responses) == 3 else (_EMPTY_WORDS, *responses)
        )
        keys, ngram_codes, offsets = self._grams(zone, in_vocab)
        doc_indices = offsets_to_row_indices(offsets)
        token_counts = np.diff(offsets)
        doc_ngram_codes = (
            pd.factorize(doc_indices * len(keys) + codes)[0] for codes in ngram_codes
        )
        own_counts = np.array([np.bincount(codes)[codes] for codes in doc_ngram_codes])
        target, background = (
            counts[ngram_codes] - own_counts * weights
            for counts, weights in zip(corpus_counts, _token_weights(zone, offsets))
        )
        background = background * (target[0] / np.maximum(background[0], 1))
        target = self._losses(target, offsets)
        background = self._losses(background, offsets)

        def mean_per_document(losses: np.ndarray) -> pa.Array:
            return pa.array(
                np.bincount(doc_indices, losses) / token_counts, mask=token_counts == 1
            )

        return pa.table(
            {
                "doc_id": zone["doc_id"],
                "n_words": token_counts - 1,
                "target_entropy": mean_per_document(target),
                "background_entropy": mean_per_document(background),
                "entropy_difference": mean_per_document(target - background),
                "copies": zone["copies"],
            }
        )

    def _grams(
        self, zone: pa.Table, in_vocab: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, a matrix of indices into them, and the document offsets.

        Row n of the matrix identifies the n-gram ending at each token. `in_vocab` flags whether
        each distinct word, in ascending hash order, is in the vocabulary.
        """
        words = Words.of(zone["text"], LOWER_CASE)
        in_vocab = in_vocab[pd.factorize(words.hashes, sort=True)[0]]
        padded_offsets = lengths_to_offsets(words.counts + self.order)
        starts = padded_offsets[:-1] + self.order - 1
        tokens = np.full(padded_offsets[-1], _START, np.uint64)
        tokens[concat_ranges(starts, words.counts)] = np.where(
            in_vocab, words.hashes, np.uint64(_UNKNOWN)
        )
        tokens[padded_offsets[1:] - 1] = _END
        ends = concat_ranges(starts, words.counts + 1) + 1
        hashes = [sequence_hashes(tokens, ends - n, n) for n in range(self.order + 1)]
        ngram_codes, keys = pd.factorize(
            np.concatenate(hashes), sort=True, size_hint=len(ends)
        )
        return (
            keys,
            ngram_codes.reshape(self.order + 1, -1),
            lengths_to_offsets(words.counts + 1),
        )

    def _losses(self, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each token's loss in bits from the counts of the 0- to n-grams ending at it."""
        probability = 1 / (self.vocabulary_size + 2)
        context_counts = counts[0]
        for ngram_counts in counts[1:]:
            probability = (ngram_counts + self.prior_weight * probability) / (
                context_counts + self.prior_weight
            )
            context_counts = np.roll(ngram_counts, 1)
            # A text's first context is the start token, which occurs as often as the end token.
            context_counts[offsets[:-1]] = counts[1][offsets[1:] - 1]
        return -np.log2(probability)


def _token_weights(zone: pa.Table, offsets: np.ndarray) -> Columns:
    copies = zone["copies"].to_numpy()
    target_copies = copies * zone["is_target"].to_numpy()
    return [np.repeat(weights, np.diff(offsets)) for weights in (target_copies, copies)]
