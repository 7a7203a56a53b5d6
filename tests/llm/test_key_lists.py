"""Key-list joins return exact results whether the keys or only their Bloom filter is broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts
from waybill.llm import key_lists
from waybill.llm.key_lists import join_on_keys


@pytest.mark.parametrize("broadcast_keys", [key_lists.BROADCAST_KEYS, -1])
@pytest.mark.parametrize(
    "listed", [[], [None, *range(0, 9000, 3)]], ids=["empty", "long"]
)
def test_joins_are_exact(frame, monkeypatch, broadcast_keys, listed):
    monkeypatch.setattr(key_lists, "BROADCAST_KEYS", broadcast_keys)
    ids = [None, 3, 3, 4, 4, *range(-50, 5000)]
    key_set = set(listed) - {None}
    df = frame(
        "id long, block string, bitmap long",
        *[(row_id, "kept", row_id) for row_id in ids],
    )
    keys_df = frame("listed long", *[[key] for key in listed])

    def collect_join(how: str) -> Counter:
        return collect_row_counts(join_on_keys(df, F.col("id"), keys_df, how))

    assert collect_join("left_semi") == Counter(
        (n, "kept", n) for n in ids if n in key_set
    )
    assert collect_join("left_anti") == Counter(
        (n, "kept", n) for n in ids if n not in key_set
    )
    assert collect_join("left") == Counter(
        (n, "kept", n, n if n in key_set else None) for n in ids
    )


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(spark):
    keys_df = spark.range(0, 200_000, 10).toDF("listed")
    candidate_df, unmatched_df = key_lists._split_by_bloom_filter(
        spark.range(200_000), F.col("id"), keys_df, 20_000
    )
    assert 20_000 <= candidate_df.count() < 22_000
    assert candidate_df.count() + unmatched_df.count() == 200_000


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(key_lists, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_lists, "MAX_FILTER_BLOCKS", 1)
    evens_df = spark.range(0, 200_000, 2).toDF("listed")
    odds_df = join_on_keys(spark.range(200_000), F.col("id"), evens_df, "left_anti")
    assert collect_row_counts(odds_df.groupBy(F.col("id") % 2).count()) == Counter(
        [(1, 100_000)]
    )
