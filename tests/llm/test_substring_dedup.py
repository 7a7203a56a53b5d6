import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    make_edge_case_documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm.substring_dedup import remove_duplicate_substrings

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(rows, width):
    rank = {doc_id: math.inf if doc_id is None else doc_id for doc_id, _ in rows}
    min_rank, expected = {}, Counter()
    for doc_id, text in rows:
        for ngram in word_ngrams(split_into_words(text), width):
            min_rank[ngram] = min(min_rank.get(ngram, math.inf), rank[doc_id])
    for doc_id, text in rows:
        words, removed_positions = split_into_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if min_rank[ngram] < rank[doc_id]:
                removed_positions.update(range(start, start + width))
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


def test_detects_duplicates_of_at_least_13_words_at_every_offset(frame):
    source_words = generate_text(0, 60).split()
    excerpts = [
        source_words[start : start + length]
        for length in (12, 13, 30)
        for start in range(15)
    ]
    rows = [
        (n + 1, f"a{n} {' '.join(excerpt)} z{n}") for n, excerpt in enumerate(excerpts)
    ]
    result = remove_duplicate_substrings(
        frame(DOCUMENTS_SCHEMA, (0, " ".join(source_words)), *rows), zone_bytes=500
    )
    spans = [
        list(map(tuple, row.repeats)) for row in result.orderBy("doc_id").collect()
    ]
    assert spans == [[]] * 16 + [[(1, 14)]] * 15 + [[(1, 31)]] * 15


@pytest.mark.parametrize("width, vocabulary", [(1, 900), (4, 6), (13, 2)])
def test_matches_brute_force_on_heavily_duplicated_text(frame, width, vocabulary):
    rng = random.Random(width)
    rows = [
        (rng.randrange(90), generate_text(n, rng.randrange(70), vocabulary))
        for n in range(120)
    ]
    result = remove_duplicate_substrings(
        frame(DOCUMENTS_SCHEMA, *rows), width, zone_bytes=1500
    )
    assert collect_row_counts(result, *RESULT_COLUMNS) == brute_force_substring_dedup(
        rows, width
    )


def test_matches_brute_force_on_edge_cases(frame):
    documents = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *make_edge_case_documents())
    )
    result = remove_duplicate_substrings(documents, zone_bytes=20_000)
    assert collect_row_counts(result, *RESULT_COLUMNS) == brute_force_substring_dedup(
        make_edge_case_documents(), 13
    )


def test_preserves_all_duplicate_rows_of_hot_key(spark):
    duplicates_df = spark.range(70_000).selectExpr("1L as doc_id", "'the same' as text")
    assert (
        remove_duplicate_substrings(duplicates_df)
        .filter("kept_text = 'the same'")
        .count()
        == 70_000
    )


def test_texts_are_shuffled_once(frame):
    result = remove_duplicate_substrings(
        frame(DOCUMENTS_SCHEMA, (1, generate_text(0, 20)), (2, generate_text(0, 20)))
    )
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(frame):
    assert remove_duplicate_substrings(frame(DOCUMENTS_SCHEMA)).collect() == []
