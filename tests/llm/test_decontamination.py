import random
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    replace_random_words,
    ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    shingle_set,
    word_ngrams,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm import decontamination
from waybill.llm.decontamination import drop_contaminated, find_benchmark_matches

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "item_id", "n_shingles", "n_shared")


def brute_force_matches(rows, items):
    def tokenize(text):
        normalized = ascii_lowercase(text).translate(
            dict.fromkeys(map(ord, string.punctuation), " ")
        )
        return split_into_words(normalized)

    def extract_ngrams(words):
        return {ngram for n in range(1, 6) for ngram in word_ngrams(words, n)}

    item_shingles = [
        (item_id, shingle_set(tokenize(text), 5)) for item_id, text in set(items)
    ]
    return Counter(
        (doc_id, item_id, len(shingles), len(shingles & doc_ngrams))
        for doc_id, doc_ngrams in (
            (doc_id, extract_ngrams(tokenize(text))) for doc_id, text in set(rows)
        )
        for item_id, shingles in item_shingles
        if shingles and 5 * len(shingles & doc_ngrams) >= 4 * len(shingles)
    )


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_matches_brute_force_across_item_lengths(frame, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    lengths = [5, 6, 9, 13, 21, 37, 69, 300] * 3
    items = [(n, generate_text(n, length)) for n, length in enumerate(lengths)]
    rows = []
    for n in range(100, 300):
        leaked_text = replace_random_words(rng.choice(items)[1], rng.randrange(3), n)
        padding = generate_text(n, rng.randrange(400)), generate_text(
            n + 999, rng.randrange(400)
        )
        rows.append((n, f'{padding[0]} "{leaked_text.upper()}", {padding[1]}'))
    expected = brute_force_matches(rows, items)
    assert 80 < len(expected) < 170
    assert (
        collect_row_counts(
            find_benchmark_matches(
                frame(DOCUMENTS_SCHEMA, *rows), frame(ITEMS_SCHEMA, *items)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_items_shorter_than_a_shingle_are_found_inside_documents(
    frame, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    items = [(1, "a"), (2, "b c"), (3, "d e f"), (4, "g h i j")]
    rows = [
        (1, f"A, {generate_text(1, 50)}"),
        (2, f"{generate_text(2, 50)} b-c b c {generate_text(3, 50)} d e f"),
        (3, "x g h i j"),
        (4, "x b c"),
        (5, "c b d e x f g h i"),
        (6, "j b"),
    ]
    matches_df = find_benchmark_matches(
        frame(DOCUMENTS_SCHEMA, *rows).coalesce(1), frame(ITEMS_SCHEMA, *items)
    )
    expected_pairs = [(1, 1), (2, 2), (2, 3), (3, 4), (4, 2)]
    assert collect_row_counts(matches_df, *RESULT_COLUMNS) == Counter(
        (*pair, 1, 1) for pair in expected_pairs
    )


def test_edge_case_documents_and_items_match_brute_force(frame):
    rows = make_edge_case_documents()
    docs_df, items_df = (
        with_conflicting_columns(frame(schema, *rows))
        for schema in (DOCUMENTS_SCHEMA, ITEMS_SCHEMA)
    )
    assert collect_row_counts(
        find_benchmark_matches(docs_df, items_df), *RESULT_COLUMNS
    ) == brute_force_matches(rows, rows)


def test_drops_documents_at_or_above_threshold(frame):
    item_words = generate_text(0, 14).split()
    clean_rows = [
        (1, " ".join(item_words[:11])),
        (1, " ".join(item_words[:11])),
        (None, None),
        (2, "other"),
    ]
    contaminated_rows = [(2, " ".join(item_words[:12])), (None, " ".join(item_words))]
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *clean_rows, *contaminated_rows)
    )
    clean_df = drop_contaminated(
        docs_df, frame(ITEMS_SCHEMA, (1, " ".join(item_words)))
    )
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_empty_documents_or_benchmark_returns_no_matches(frame):
    row = (1, generate_text(0, 20))
    assert (
        find_benchmark_matches(
            frame(DOCUMENTS_SCHEMA), frame(ITEMS_SCHEMA, row)
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            frame(DOCUMENTS_SCHEMA, row), frame(ITEMS_SCHEMA)
        ).collect()
        == []
    )
