"""Skew-aware window operations (lag, lead, running sum, running maximum) over ordered groups.

A standard window sends each group to one task, which becomes a straggler when one hub, courier
or placeholder id holds a large share of the table. Such hot groups are range-partitioned into
consecutive slices. Each slice is windowed independently, seeded with an aggregate of the preceding
slices, so the result matches the standard window. Without hot groups the standard window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.sources.folders import materialize

# A group is sliced if its estimated row count exceeds both the average rows per task and this
# threshold, which the session config can override.
HOT_GROUP_ROWS = 10_000
HOT_GROUP_SETTING = "spark.waybill.hotGroupRows"

# Group sizes are estimated from a sample in which a group at the threshold has this many rows.
_SAMPLED_ROWS_AT_THRESHOLD = 100
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class OrderedGroups:
    """Distinct rows, grouped by non-null `keys` and totally ordered in each group by `order`."""

    keys: list[str]
    order: list[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        scratch_dir: str | None = None,
    ) -> OrderedGroups:
        """Group and deduplicate rows. Rows with equal `keys` and `order` must be exact duplicates.

        Hot groups are materialized in `scratch_dir`, by default a new folder in shared storage.
        """
        keys = list(keys)
        order = list(order)
        spark = df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
        hot_keys_df = _find_hot_keys(df.select(*keys), num_tasks)
        if hot_keys_df is None:
            return cls(keys, order, _deduplicate_sorted(df, keys, order), None)

        partitioned_df = (
            df.join(hot_keys_df, keys, "left_semi")
            .distinct()
            .repartitionByRange(num_tasks * _SLICES_PER_TASK, *keys, *order)
        )
        # Materialize because the range boundaries would otherwise change between evaluations.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id()), scratch_dir
        )
        return cls(
            keys,
            order,
            _deduplicate_sorted(df.join(hot_keys_df, keys, "left_anti"), keys, order),
            sliced_df,
        )

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's `value`; null for a group's first row."""
        last_value = F.max_by(value, F.struct(*self.order))
        return self._scan(
            name, value, lambda col, window: F.lag(col).over(window), last_value
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's `value`; null for a group's last row."""
        first_value = F.min_by(value, F.struct(*self.order))
        return self._scan(
            name,
            value,
            lambda col, window: F.lead(col).over(window),
            first_value,
            ahead=True,
        )

    def with_earlier_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum `value` over the group's preceding rows; null if there are none."""
        return self._scan(
            name,
            value,
            lambda col, window: F.max(col).over(_preceding_rows_window(window)),
            F.max(value),
        )

    def with_earlier_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of `value` over the group's preceding rows; null if there are none."""
        return self._scan(
            name,
            value,
            lambda col, window: F.sum(col).over(_preceding_rows_window(window)),
            F.sum(value),
        )

    def _scan(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        ahead: bool = False,
    ) -> OrderedGroups:
        """Add `window_fn(value, window)`. `slice_agg` is the aggregate carried between slices."""
        group_window = Window.partitionBy(*self.keys)
        unsliced_df = self.whole.withColumn(
            name, window_fn(value, group_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced_df)

        # Add one boundary row per slice to summarize the preceding slices (following, if `ahead`).
        slice_keys = [*self.keys, "_slice"]
        boundary_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(slice_agg.alias("_value"), F.lit(1 if ahead else -1).alias("_side"))
            .withColumn(
                "_value", window_fn(F.col("_value"), group_window.orderBy("_slice"))
            )
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy("_side", *self.order)
        sliced_df = (
            self.sliced.withColumns({"_value": value, "_side": F.lit(0)})
            .unionByName(boundary_df, allowMissingColumns=True)
            .withColumn(name, window_fn(F.col("_value"), slice_window))
            .filter(F.col("_side") == 0)
            .drop("_value", "_side")
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _deduplicate_sorted(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Drop adjacent duplicates, reusing the sort that every window operation already needs."""
    window = Window.partitionBy(*keys).orderBy(*order)
    matches_previous = [
        F.col(name).eqNullSafe(F.lag(name).over(window)) for name in order
    ]
    is_duplicate = reduce(and_, matches_previous, F.row_number().over(window) > 1)
    return df.withColumn("_copy", is_duplicate).filter(~F.col("_copy")).drop("_copy")


def _find_hot_keys(keys_df: DataFrame, num_tasks: int) -> DataFrame | None:
    """Estimate the hot keys, if any. Sampling only affects routing; every row is still processed.

    Fewer than `num_tasks` keys can exceed the average rows per task, so they are safe to broadcast.
    """
    spark = keys_df.sparkSession
    row_threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / row_threshold)
    sample_counts_df = (
        keys_df.sample(fraction=fraction, seed=0).groupBy(*keys_df.columns).count()
    )
    rows_per_task = sample_counts_df.agg(F.sum("count")).scalar() / num_tasks
    hot_counts_df = sample_counts_df.filter(
        F.col("count") > F.greatest(rows_per_task, F.lit(row_threshold * fraction))
    )
    hot_keys = hot_counts_df.drop("count").toArrow()
    return (
        F.broadcast(spark.createDataFrame(hot_keys, keys_df.schema))
        if hot_keys.num_rows
        else None
    )
