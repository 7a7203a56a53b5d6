"""Test the generic operators against brute-force implementations in plain Python."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_1, DAY_2, DAY_3, row_multiset, collect_row_counts
from waybill.operators.compare import difference_summary
from waybill.operators.dedup import latest_per_key, latest_with_count
from waybill.operators.frames import conform_to_schema, literal_rows
from waybill.operators.graph import connected_components, page_rank
from waybill.operators.intervals import find_overlapping_claims
from waybill.operators.joins import as_of_join, semi_join, anti_join
from waybill.operators.ordered import HOT_GROUP_SETTING, OrderedGroups
from waybill.operators.quantiles import exact_quantiles
from waybill.schemas import DRIVERS


def test_deduplication_keeps_entire_latest_row(frame):
    df = frame(
        "id string, seq int, text string",
        ["a", 1, "old"],
        ["a", 2, None],
        ["a", 2, None],
    )
    assert collect_row_counts(latest_per_key(df, ["id"], ["seq"])) == row_multiset(
        ("a", 2, None)
    )
    assert collect_row_counts(
        latest_with_count(df, ["id"], ["seq"], "copies")
    ) == row_multiset(("a", 2, None, 3))


def test_conform_to_schema_matches_columns_case_insensitively(frame):
    df = frame(
        "HIRE_DATE string, extra int, Driver_Id int",
        ["2026-02-01", 0, 7],
        ["soon", 0, 8],
    )
    typed_df = conform_to_schema(df, DRIVERS.schema)
    assert typed_df.columns == DRIVERS.columns
    assert collect_row_counts(typed_df) == row_multiset(
        ("7", None, DAY_1, None), ("8", None, None, None)
    )


def test_semi_and_anti_joins_are_null_safe(frame):
    df = frame("id string", ["a"], ["b"], [None])
    keys_df = frame("id string", ["a"], [None])
    assert collect_row_counts(semi_join(df, keys_df)) == row_multiset(("a",), (None,))
    assert collect_row_counts(anti_join(df, keys_df)) == row_multiset(("b",))


def test_as_of_join_uses_effective_version_even_if_value_is_null(frame):
    days_df = frame(
        "id string, day date", ["a", DAY_1], ["a", DAY_2], ["a", DAY_3], [None, DAY_3]
    )
    versions = [["a", DAY_2, "A"], ["a", DAY_3, None], [None, DAY_1, "B"]]
    joined_df = as_of_join(
        days_df, frame("id string, day date, zone string", *versions), "id", "day"
    )
    assert collect_row_counts(joined_df) == row_multiset(
        ("a", DAY_1, None), ("a", DAY_2, "A"), ("a", DAY_3, None), (None, DAY_3, None)
    )


def test_tables_are_compared_as_multisets(frame):
    before_df = frame("id string", ["a"], ["a"], ["a"], [None])
    after_df = frame("id string", ["a"], [None], ["b"])
    assert collect_row_counts(difference_summary(before_df, after_df)) == row_multiset(
        (4, 3, 2, 1)
    )


@pytest.mark.parametrize("hot_rows", [20, 10_000], ids=["sliced", "whole"])
def test_window_operations_match_sequential_scan_of_each_group(spark, hot_rows):
    rng = random.Random(0)
    groups = {
        name: [rng.choice([None, *range(-5, 9)]) for _ in range(size)]
        for name, size in {"hot": 400, "warm": 60, "cold": 4, "single": 1}.items()
    }
    rows = [
        (name, *indexed_value)
        for name, values in groups.items()
        for indexed_value in enumerate(values)
    ]
    expected = []
    for name, position, value in rows:
        padded = [None, *groups[name], None]
        preceding = [x for x in groups[name][:position] if x is not None]
        running_aggs = (max(preceding), sum(preceding)) if preceding else (None, None)
        expected.append(
            (
                name,
                position,
                value,
                padded[position],
                padded[position + 2],
                *running_aggs,
            )
        )

    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, hot_rows)
    with_duplicates_df = literal_rows(
        session, rows + rows[::7], "name string, position int, value int"
    )
    ordered = (
        OrderedGroups.of(with_duplicates_df, ["name"], ["position"])
        .with_previous("previous", F.col("value"))
        .with_next("next", F.col("value"))
        .with_earlier_max("highest", F.col("value"))
        .with_earlier_sum("total", F.col("value"))
    )
    assert collect_row_counts(ordered.rows) == row_multiset(*expected)
    assert (ordered.sliced is None) == (hot_rows > len(rows))


def test_exact_quantiles_use_nearest_rank(frame):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randint(-9, 9) for _ in range(size)) for size in (1, 2, 10, 71)
    }
    df = frame(
        "size int, value int", *([n, v] for n, values in groups.items() for v in values)
    )
    quantiles_df = exact_quantiles(
        df, ["size"], "value", median=Fraction(1, 2), p90=Fraction(9, 10)
    )
    assert collect_row_counts(quantiles_df, "count", "median", "p90") == row_multiset(
        *(
            (n, v[math.ceil(n / 2) - 1], v[math.ceil(9 * n / 10) - 1])
            for n, v in groups.items()
        )
    )


def test_overlapping_intervals_match_pairwise_comparison(frame):
    rng, claims = random.Random(0), []
    for claim_id in range(150):
        start = rng.randrange(400) * 1800
        end = start + rng.choice([1, 1800, 3600, 3601, 40 * 3600, 10**9])
        claims.append((claim_id, rng.choice("xy"), rng.choice("aab"), start, end))
    expected = [
        (a[1], a[0], b[0], overlap)
        for a, b in itertools.combinations(claims, 2)
        if a[1] == b[1]
        and a[2] != b[2]
        and (overlap := min(a[4], b[4]) - max(a[3], b[3])) > 0
    ]
    df = frame(
        "id int, resource string, holder string, start bigint, end bigint", *claims
    )
    assert collect_row_counts(find_overlapping_claims(df)) == row_multiset(*expected)


def test_connected_components_of_long_chain_and_star_graphs(frame):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 350)),
        (500, 500),
    ]
    roots_df = connected_components(frame("source int, target int", *edges))
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 350), 999], 300
    )
    assert collect_row_counts(roots_df) == row_multiset(*expected.items())


def test_page_rank_redistributes_dangling_node_rank_to_all_nodes(frame):
    edges_df = frame(
        "source string, target string, weight int", ["a", "b", 3], ["a", "c", 1]
    )
    expected = dict.fromkeys("abc", 1 / 3)
    for _ in range(3):
        base_rank = 0.15 / 3 + 0.85 * (expected["b"] + expected["c"]) / 3
        contribution = 0.85 * expected["a"]
        expected = {
            "a": base_rank,
            "b": base_rank + contribution * 3 / 4,
            "c": base_rank + contribution / 4,
        }
    ranks = dict(page_rank(edges_df, 0.85, 3).select("node", "rank").collect())
    assert ranks == pytest.approx(expected)
