"""Compare tables as multisets of rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import union_all

# Number of distinct rows a task can aggregate in memory without spilling.
ROWS_PER_TASK = 250_000


def count_occurrences(dfs: Sequence[DataFrame], size: int = 0) -> DataFrame:
    """Count each distinct row's occurrences in each input as `_copies_0`, `_copies_1`, ...

    Uses one shuffle and skips map-side aggregation, because matching rows are in different files.
    `size` is the approximate row count of one input, used to give large tables more partitions.
    """
    columns = dfs[0].columns
    combined = union_all(df.withColumn("_side", F.lit(i)) for i, df in enumerate(dfs))
    num_partitions = size // ROWS_PER_TASK
    if num_partitions > int(
        combined.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        combined = combined.repartition(num_partitions, *columns)
    else:
        combined = combined.repartition(*columns)
    count_exprs = [
        F.count_if(F.col("_side") == i).alias(f"_copies_{i}") for i in range(len(dfs))
    ]
    return combined.groupBy(*columns).agg(*count_exprs)


def difference_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the total and unmatched row counts of each side."""
    return count_occurrences([before, after]).agg(*_diff_aggregates(0, 1))


def difference_summaries(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return each pair's `name` and `difference_summary`. Its first side should be materialized.

    Pairs with the same schema are compared together, so a DataFrame shared by several pairs is
    read and shuffled once, and rows they have in common are stored once.
    """
    pairs_by_schema = defaultdict(dict)
    for name, pair in pairs.items():
        pairs_by_schema[tuple(tuple(df.dtypes) for df in pair)][name] = pair

    def compare_group(group: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
        dfs = list(dict.fromkeys(df for pair in group.values() for df in pair))
        summaries = [
            F.struct(
                F.lit(name).alias("name"), *_diff_aggregates(*map(dfs.index, pair))
            )
            for name, pair in group.items()
        ]
        occurrences = count_occurrences(dfs, dfs[0].count())
        return occurrences.agg(F.array(*summaries).alias("pairs")).select(
            F.inline("pairs")
        )

    return union_all(map(compare_group, pairs_by_schema.values()))


def _diff_aggregates(first: int, second: int) -> list[Column]:
    before = F.col(f"_copies_{first}")
    after = F.col(f"_copies_{second}")
    counts = {
        "rows_before": before,
        "rows_after": after,
        "only_before": F.greatest(before - after, F.lit(0)),
        "only_after": F.greatest(after - before, F.lit(0)),
    }
    return [F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
