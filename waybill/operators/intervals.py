"""Time interval overlap detection whose cost scales with the number of overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join

# Time bin (cell) widths in seconds, from an hour to millennia. Each interval uses the smallest
# width at which it spans at most `_MAX_CELLS` bins, so even a mistyped year stays cheap.
_MAX_CELLS = 32
_CELL_WIDTHS = tuple(3600 * _MAX_CELLS**level for level in range(6))


def find_overlapping_claims(claims: DataFrame) -> DataFrame:
    """Find pairs of claims by different holders that overlap in time on the same resource.

    A claim has a unique `id`, a `resource`, a `holder`, and a half-open interval [`start`, `end`)
    in non-negative integer seconds. The result has `resource`, `id_a`, `id_b` (the greater ID) and
    the `overlap` in seconds. The claims are read several times, so they should be materialized.

    Two claims overlap if and only if the later one starts inside the earlier one, so each pair is
    found once, in the time bin where the later claim starts. Each claim is first joined only to the
    distinct *holders* with a claim starting in its bins, so same-holder pairs are never generated.
    """
    duration = F.col("end") - F.col("start")
    candidate_widths = [
        F.when(duration <= width * _MAX_CELLS, width) for width in _CELL_WIDTHS
    ]
    claims_with_width = claims.withColumn(
        "width", F.coalesce(*candidate_widths, F.lit(_CELL_WIDTHS[-1]))
    )
    distinct_widths = claims_with_width.agg(F.collect_set("width")).scalar()

    bin_keys = ["resource", "width", "cell"]
    binned_claims = claims_with_width.withColumn(
        "cell",
        F.explode(
            F.sequence(_cell_index(F.col("start")), _cell_index(F.col("end") - 1))
        ),
    )
    claim_starts = (
        claims.withColumn("widths", distinct_widths)
        .withColumn("width", F.explode("widths"))
        .select(
            "resource",
            "width",
            _cell_index(F.col("start")).alias("cell"),
            *(
                F.col(name).alias(f"later_{name}")
                for name in ("id", "holder", "start", "end")
            ),
        )
    )
    holder_start_ranges = claim_starts.groupBy(*bin_keys, "later_holder").agg(
        F.min("later_start").alias("first_start"),
        F.max("later_start").alias("last_start"),
    )
    candidates = skew_join(
        binned_claims, holder_start_ranges, bin_keys, "inner"
    ).filter(
        (F.col("holder") != F.col("later_holder"))
        & (F.col("first_start") < F.col("end"))
        & (F.col("last_start") >= F.col("start"))
    )
    starts_later = (F.col("later_start") > F.col("start")) | (
        (F.col("later_start") == F.col("start")) & (F.col("later_id") > F.col("id"))
    )
    pairs = candidates.join(claim_starts, [*bin_keys, "later_holder"]).filter(
        starts_later & (F.col("later_start") < F.col("end"))
    )
    return pairs.select(
        "resource",
        F.least("id", "later_id").alias("id_a"),
        F.greatest("id", "later_id").alias("id_b"),
        (F.least("end", "later_end") - F.col("later_start")).alias("overlap"),
    )


def _cell_index(seconds: Column) -> Column:
    return F.call_function("div", seconds, F.col("width"))
