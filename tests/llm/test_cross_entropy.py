import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm.cross_entropy import cross_entropy_difference, vocabulary_size

PRIOR_WEIGHT = 3.0


def brute_force_cross_entropy(rows, target_ids, order):
    words_by_row = {row: split_into_words(ascii_lowercase(row[1])) for row in rows}
    doc_freq = Counter(
        word for row in rows if row[0] in target_ids for word in set(words_by_row[row])
    )
    vocabulary = {word for word, count in doc_freq.items() if count >= 2}

    def extract_ngrams(words):
        mapped_words = [word if word in vocabulary else "<unknown>" for word in words]
        tokens = ["<start>"] * (order - 1) + mapped_words + ["<end>"]
        ends = range(order, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def count_tokens(corpus):
        return sum(len(words_by_row[row]) + 1 for row in corpus)

    def compute_cross_entropy(row, corpus, scale):
        ngram_counts = Counter()
        context_counts = Counter()
        log_losses = []
        for ngram, count in sum(map(counts_by_row.get, corpus), Counter()).items():
            ngram_counts[ngram] = scale * count
            context_counts[ngram[:-1]] += scale * count
        for ngrams in extract_ngrams(words_by_row[row]):
            prob = 1 / (len(vocabulary) + 2)
            for ngram in ngrams:
                prob = (ngram_counts[ngram] + PRIOR_WEIGHT * prob) / (
                    context_counts[ngram[:-1]] + PRIOR_WEIGHT
                )
            log_losses.append(-math.log2(prob))
        return sum(log_losses) / len(log_losses)

    counts_by_row = {
        row: Counter(
            ngram for ngrams in extract_ngrams(words_by_row[row]) for ngram in ngrams
        )
        for row in rows
    }
    for row in rows:
        other_rows = [other for other in rows if other != row]
        target_rows = [other for other in other_rows if other[0] in target_ids]
        target = compute_cross_entropy(row, target_rows, 1)
        background = compute_cross_entropy(
            row, other_rows, count_tokens(target_rows) / count_tokens(other_rows)
        )
        scores = (
            (target, background, target - background)
            if words_by_row[row]
            else (None,) * 3
        )
        yield row[0], len(words_by_row[row]), *scores


@pytest.mark.parametrize(
    "order, targets", [(1, {7}), (2, {1, 7, 20, 21}), (3, {20, 21}), (2, ())]
)
def test_scores_match_brute_force_for_typical_and_edge_case_rows(frame, order, targets):
    rows = [
        (n, generate_text(n, 60, vocabulary=12)) for n in range(20, 30)
    ] + make_edge_case_documents()
    result = cross_entropy_difference(
        with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *rows)),
        frame("doc_id long", (None,), *((doc_id,) for doc_id in [*targets, *targets])),
        order,
        PRIOR_WEIGHT,
        zone_bytes=50_000,
    )
    actual, expected = (
        sorted(map(tuple, scored_rows), key=lambda row: str(row[:2]))
        for scored_rows in (
            result.collect(),
            brute_force_cross_entropy(rows, targets, order),
        )
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_in_domain_texts_score_lower_than_out_of_domain_texts(frame):
    in_domain = [(n, generate_text(n, 200, vocabulary=30)) for n in range(40)]
    out_of_domain = [(n, generate_text(n, 200, vocabulary=300)) for n in range(40, 60)]
    targets_df = frame("doc_id long", *((n,) for n in range(20)))
    result = cross_entropy_difference(
        frame(DOCUMENTS_SCHEMA, *in_domain, *out_of_domain), targets_df
    )
    scores = [row.entropy_difference for row in result.orderBy("doc_id").collect()]
    assert max(scores[20:40]) < 0 < min(scores[40:])


def test_vocabulary_includes_all_words_meeting_min_document_frequency(frame):
    targets_df = frame("text string", ("a b c d",), ("A b c d",), ("a a b",), ("a e",))
    assert [vocabulary_size(targets_df, min_docs) for min_docs in (1, 2, 3, 4, 5)] == [
        5,
        4,
        2,
        1,
        0,
    ]


def test_partitions_without_words_or_targets_match_brute_force(frame):
    rows = [(1, None), (2, " "), (3, "a b a"), (4, "A b c"), (5, "c d a")]
    targets_df = frame("doc_id long", (3,), (4,))
    result = cross_entropy_difference(
        frame(DOCUMENTS_SCHEMA, *rows), targets_df, 2, PRIOR_WEIGHT, zone_bytes=1
    )
    expected = [
        pytest.approx(row) for row in brute_force_cross_entropy(rows, {3, 4}, 2)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_vocabulary_over_one_million_words_is_not_truncated(spark, frame):
    n_words = 2**20 + 1
    text_expr = f"array_join(sequence(id - id + 1, {n_words}), ' ') as text"
    docs_df = spark.range(2).selectExpr("id as doc_id", text_expr)
    targets = [(0,), (1,)]
    result = cross_entropy_difference(
        docs_df, frame("doc_id long", *targets), 2, PRIOR_WEIGHT
    )
    # Each unigram and bigram occurs exactly once in the other document.
    unigram_prob = (1 + PRIOR_WEIGHT / (n_words + 2)) / (n_words + 1 + PRIOR_WEIGHT)
    entropy = -math.log2((1 + PRIOR_WEIGHT * unigram_prob) / (1 + PRIOR_WEIGHT))
    assert [row[1:] for row in result.collect()] == [
        pytest.approx((n_words, entropy, entropy, 0))
    ] * 2


def test_empty_input_returns_no_rows(frame):
    assert (
        cross_entropy_difference(
            frame(DOCUMENTS_SCHEMA), frame("doc_id long")
        ).collect()
        == []
    )
