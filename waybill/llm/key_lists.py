"""Joins of wide rows, such as documents, against a key list without shuffling most of the rows.

The key list is counted, and broadcast if it is small. For a large list, a size-bounded Bloom filter
is broadcast instead, and only the rows that pass it are shuffled for an exact join with the list.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a list of fixed-width keys.
BROADCAST_KEYS = 500_000

# Caps the filter at 64 MB, enough for about 50 million keys. Beyond that, more false positives
# are shuffled.
MAX_FILTER_BLOCKS = 2**14

# Number of bits in a Spark bitmap.
_BLOCK_BITS = 2**15
_BITS_PER_KEY = 16
_PROBES = 3


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Join `rows` to the single-column `keys_df` on `key`.

    `how` is `left`, `left_semi` or `left_anti`. The column of `keys_df` must have the same type as
    `key` and a name not used in `rows`. Null keys never match.
    """
    (key_name,), num_keys = keys_df.columns, keys_df.count()
    join_condition = key == F.col(key_name)
    if num_keys <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys_df), join_condition, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, key, keys_df, num_keys)
    joined_df = candidates_df.join(keys_df, join_condition, how)
    if how == "left":
        unmatched_df = unmatched_df.select("*", F.lit(None))
    return joined_df if how == "left_semi" else joined_df.union(unmatched_df)


def _split_by_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `keys_df` and those whose key is definitely not."""
    num_blocks = min(num_keys * _BITS_PER_KEY // _BLOCK_BITS + 1, MAX_FILTER_BLOCKS)
    block_col = unique_column_name(rows, "block")
    bitmap_col = unique_column_name(rows, "bitmap")

    def get_block_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_blocks))

    def get_bit_positions(value: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(_BLOCK_BITS))
            for seed in range(_PROBES)
        ]

    def is_bit_set(bit: Column) -> Column:
        byte = F.substr(bitmap_col, F.shiftright(bit, 3) + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)

    bloom_filter_df = (
        keys_df.select(
            get_block_index(keys_df[0]).alias(block_col),
            F.explode(F.array(*get_bit_positions(keys_df[0]))),
        )
        .groupBy(block_col)
        .agg(F.bitmap_construct_agg("col").alias(bitmap_col))
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter_df), get_block_index(key) == F.col(block_col), "left"
    )
    might_match = reduce(and_, map(is_bit_set, get_bit_positions(key)))
    return probed_df.filter(might_match).drop(block_col, bitmap_col), probed_df.filter(
        ~might_match
    ).drop(block_col, bitmap_col)
