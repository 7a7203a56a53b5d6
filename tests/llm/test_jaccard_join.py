import math
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    replace_random_words,
    ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    shingle_set,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm import jaccard_join, signature_tree
from waybill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from waybill.llm.signature_tree import (
    TreeLevel,
    find_similar_pairs,
    build_token_bitmaps,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = [
        shingle_set(split_into_words(ascii_lowercase(text)), shingle_size)
        for _, text in rows
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    for _ in rows:
        labels = [
            min([label, *(labels[j] for j in neighbours)])
            for label, neighbours in zip(labels, adjacency)
        ]
    return Counter(
        (
            doc_id,
            len(shingles),
            None if component == math.inf else component,
            len(neighbours),
        )
        for (doc_id, _), shingles, component, neighbours in zip(
            rows, shingle_sets, labels, adjacency
        )
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_clusters_chains_and_random_overlaps_match_brute_force(frame, width, percent):
    rng = random.Random(width)
    words = generate_text(2, 200).split()
    texts = [
        replace_random_words(generate_text(1, 120), rng.randrange(5), seed)
        for seed in range(70)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        generate_text(seed, rng.randrange(12), vocabulary=3) for seed in range(80)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = cluster_near_duplicates(
        frame(DOCUMENTS_SCHEMA, *rows),
        width,
        percent / 100,
        page_sets=8,
        zone_bytes=9000,
    )
    assert collect_row_counts(result) == brute_force_clusters(rows, width, percent)


@pytest.fixture
def sets_on_pages(monkeypatch):
    """Spy on `_page_pairs` to record how many shingle sets each join assigns to page pairs."""
    counts = []
    original_page_pairs = jaccard_join._page_pairs

    def page_pairs_spy(*args):
        df = original_page_pairs(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(jaccard_join, "_page_pairs", page_pairs_spy)
    return counts


def test_large_clique_is_clustered_without_pairwise_comparison(frame, sets_on_pages):
    rows = [
        (doc_id, f"{generate_text(1, 100)} serial{doc_id // 2}")
        for doc_id in range(600)
    ]
    result = cluster_near_duplicates(frame(DOCUMENTS_SCHEMA, *rows), page_sets=10)
    assert collect_row_counts(result, "component_id", "n_links") == {(0, 599): 600}
    assert sets_on_pages == [0]


def fill_template(doc_id, n_fields):
    words = generate_text(1, 104).split()
    words[10 : 10 + 10 * n_fields : 10] = [f"field{doc_id}"] * n_fields
    return " ".join(words)


def test_templated_documents_are_compared_as_one_set_per_template(frame, sets_on_pages):
    rows = [(n, fill_template(n, 1 + n % 4)) for n in range(400)]
    result = cluster_near_duplicates(frame(DOCUMENTS_SCHEMA, *rows), page_sets=10)
    assert collect_row_counts(result) == brute_force_clusters(rows, 5, 80)
    assert sets_on_pages[0] <= 4 * 4


def test_templated_documents_below_threshold_are_not_clustered(frame):
    rows = [(n, fill_template(n, 3)) for n in range(50)]
    result = cluster_near_duplicates(frame(DOCUMENTS_SCHEMA, *rows))
    assert collect_row_counts(result) == Counter((n, 100, n, 0) for n in range(50))


def test_dissimilar_variants_are_clustered_transitively_via_base_text(frame):
    rows = [(n, f"a b c d e f g h i extra{n}") for n in range(3)] + [
        (3, "a b c d e f g h i")
    ]
    result = cluster_near_duplicates(
        frame(DOCUMENTS_SCHEMA, *rows), shingle_words=1, threshold=0.9
    )
    assert collect_row_counts(result) == Counter(
        [(0, 10, 0, 1), (1, 10, 0, 1), (2, 10, 0, 1), (3, 9, 0, 3)]
    )


def test_connected_cliques_with_outliers_match_brute_force(frame):
    base_text = generate_text(1, 200)
    texts = [
        replace_random_words(text, n_edits, seed)
        for text in (base_text, replace_random_words(base_text, 3, 999))
        for seed, n_edits in enumerate([0, 0, *[1] * 60, *[2, 3, 4, 5, 6] * 6])
    ]
    rows = list(enumerate(texts + texts[:20]))
    result = cluster_near_duplicates(frame(DOCUMENTS_SCHEMA, *rows), page_sets=12)
    assert collect_row_counts(result) == brute_force_clusters(rows, 5, 80)


def test_similarity_threshold_is_inclusive(frame):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "b c d e f g h i"),
    ]
    result = cluster_near_duplicates(
        frame(DOCUMENTS_SCHEMA, *rows), shingle_words=1, threshold=0.9
    )
    assert collect_row_counts(result) == Counter(
        [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]
    )


def test_edge_case_rows_match_brute_force(frame):
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *make_edge_case_documents())
    )
    result = cluster_near_duplicates(docs_df, zone_bytes=20_000)
    assert collect_row_counts(result) == brute_force_clusters(
        make_edge_case_documents(), 5, 80
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(frame):
    a = generate_text(1, 80)
    b = generate_text(2, 80)
    c = generate_text(3, 80)
    expected_rows = [(2, a), (3, b), (None, c), (5, None), (5, None), (6, " ")]
    duplicate_rows = [(2, a), (4, replace_random_words(a, 1, 0)), (None, b)]
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *duplicate_rows, *expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        expected_rows
    )


def test_empty_input_returns_no_rows(frame):
    assert cluster_near_duplicates(frame(DOCUMENTS_SCHEMA)).collect() == []


def test_traversal_prunes_subtrees_with_insufficient_overlap(monkeypatch):
    tokens = np.arange(256 * 20).reshape(256, 20).repeat(2, axis=0).ravel()
    sizes = np.full(512, 20)
    leaves = TreeLevel(build_token_bitmaps(tokens, 20 * np.arange(513)), sizes, sizes)
    monkeypatch.setattr(
        signature_tree, "common_bits", Mock(wraps=signature_tree.common_bits)
    )
    left, right = find_similar_pairs(leaves, leaves, Fraction(9, 10))
    assert sorted(zip(left, right)) == [(i, i + 1) for i in range(0, 512, 2)]
    n_comparisons = sum(
        len(call.args[2]) for call in signature_tree.common_bits.call_args_list
    )
    assert n_comparisons < 0.01 * math.comb(512, 2)
