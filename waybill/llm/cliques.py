"""Find cliques of sets that are guaranteed to be similar, without pairwise comparisons.

If two sets are missing m and n of a centre's c tokens and have x and y extra tokens, their
intersection is at least c - m - n and their union at most c + x + y. So all sets with
m + t x <= (1 - t) c / 2 have a pairwise Jaccard similarity of at least t. This holds for any
centre; a better one only covers more sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import to_flat_bytes
from waybill.operators.joins import skew_join


def find_clique_members(
    sets: DataFrame, is_sampled: Column, threshold: Fraction
) -> DataFrame:
    """Return the rows near the centre of their `group`, which form one clique per group.

    Each set has `n_shingles` distinct 64-bit tokens, and the binary `shingles` column holds at
    least those shared with other sets. A centre consists of the tokens in a majority of the group's
    `is_sampled` rows. One task processes those rows, so the caller must keep the sample small.
    """

    def is_near(sizes: pa.Array, shingles: pa.Array, centres: pa.Array) -> pa.Array:
        rows = zip(sizes.to_pylist(), shingles.to_pylist(), centres.to_pylist())
        return pa.array([_is_near_centre(*row, threshold) for row in rows], pa.bool_())

    sample_df = sets.filter(is_sampled).select("group", "shingles")
    centres = sample_df.groupBy("group").applyInArrow(
        lambda sample: _compute_centre(sample), "group long, centre binary"
    )
    # Marked nondeterministic so that the optimizer does not push the UDF into the join condition.
    is_near_udf = F.arrow_udf(is_near, "boolean").asNondeterministic()
    joined_df = skew_join(sets, centres, ["group"], "inner")
    return joined_df.filter(is_near_udf("n_shingles", "shingles", "centre")).drop(
        "centre"
    )


def _compute_centre(sample: pa.Table) -> pa.Table:
    data, _ = to_flat_bytes(sample["shingles"])
    tokens, counts = np.unique(data.view(np.uint64), return_counts=True)
    centre = tokens[2 * counts > len(sample)]
    return pa.table({"group": sample["group"][:1], "centre": [centre.tobytes()]})


def _is_near_centre(
    size: int, shingles: bytes, centre: bytes, threshold: Fraction
) -> bool:
    set_tokens = np.frombuffer(shingles, np.uint64)
    centre_tokens = np.frombuffer(centre, np.uint64)
    num_shared = len(np.intersect1d(set_tokens, centre_tokens, assume_unique=True))
    num_missing = len(centre_tokens) - num_shared
    num_extra = size - num_shared
    return 2 * (num_missing + threshold * num_extra) <= (1 - threshold) * len(
        centre_tokens
    )
