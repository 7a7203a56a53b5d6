"""Exact quantiles of integer measures, without collecting a group's values."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Compute `count`, `mean` and quantiles per key; quantile p has ascending rank ceil(p * count).

    Rows are first aggregated into a histogram, so the window sees one row per distinct value.
    This suits measures such as durations in seconds, whose range does not grow with the data.
    """
    histogram_df = rows.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    window = Window.partitionBy(*keys)
    ranked_df = histogram_df.withColumns(
        {
            "_rank": F.sum("_rows").over(window.orderBy(value_col)),
            "_size": F.sum("_rows").over(window),
        }
    )

    def build_quantile_expr(quantile: Fraction):
        rank_reached = (
            F.col("_rank") * quantile.denominator >= F.col("_size") * quantile.numerator
        )
        return F.min(F.when(rank_reached, F.col(value_col)))

    return ranked_df.groupBy(*keys).agg(
        F.sum("_rows").alias("count"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("_rows")) / F.sum("_rows")
        ).alias("mean"),
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
