"""Joins between a large, possibly skewed table and a table with one row per key.

Input tables get no broadcast hint, because every dimension grows with the business. Spark
broadcasts a side whose runtime size is under its threshold, and otherwise shuffles both sides
and splits the skewed partitions of the large one. Only the bounded-size Bloom filter in
`split_by_bloom_filter` is broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. The filter saturates above roughly ten million keys.
FILTER_WORDS = 2**19


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `dimension` to `facts` so that hot keys in `facts` are split across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. The partitioning of both `dimension` and the result is
    therefore hidden from the planner.
    """
    joined = facts.join(_hide_partitioning(dimension, on[-1]), list(on), how)
    return _hide_partitioning(joined, on[-1])


def _hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in an identity expression to hide its partitioning from the planner."""
    return rows.withColumn(key, F.greatest(key, key))


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality."""
    return _filter_join(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`; the complement of `semi_join`."""
    return _filter_join(rows, keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches, without shuffling them.

    Uses a Bloom filter of `keys`, so possible matches still need an exact join. More keys increase
    the false positive rate, but the filter size stays bounded.
    """
    if not _key_types_match(rows, keys):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_mask = F.lit(0)
    for shift in (32, 40, 48, 56):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _key_types_match(rows: DataFrame, keys: DataFrame) -> bool:
    """Check that the join key types match, which is required for equal values to hash equally."""
    return rows.select(*keys.columns).dtypes == keys.dtypes


def _filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup_keys = keys.select(
        *(F.greatest(key, key).alias(f"_wanted_{key}") for key in keys.columns)
    )
    conditions = [
        F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys.columns
    ]
    if _key_types_match(rows, keys):
        # IDs often share a prefix, so the join sorts them much faster by hash.
        conditions.insert(
            0, F.xxhash64(*keys.columns) == F.xxhash64(*lookup_keys.columns)
        )
    return rows.join(lookup_keys, conditions, how)


def as_of_join(
    daily_facts: DataFrame, versions: DataFrame, key: str, day: str
) -> DataFrame:
    """Join each row to the latest version of its key dated on or before its `day`.

    Both sides must have at most one row per key and day, so aggregate the facts first. The two
    are then merged in a single window pass, with partition size bounded by the number of days.
    """
    attributes = [column for column in versions.columns if column not in (key, day)]
    changes = versions.filter(F.col(key).isNotNull()).select(
        key, day, F.struct(*attributes).alias("_version")
    )
    merged = daily_facts.unionByName(changes, allowMissingColumns=True)
    window = Window.partitionBy(key).orderBy(day, F.col("_version").isNull())
    forward_filled = merged.withColumn(
        "_in_force", F.last("_version", ignorenulls=True).over(window)
    )
    return forward_filled.filter(F.col("_version").isNull()).select(
        *daily_facts.columns, "_in_force.*"
    )
