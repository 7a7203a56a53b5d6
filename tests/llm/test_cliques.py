import itertools
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from waybill.llm.cliques import find_clique_members

SHINGLE_SETS_SCHEMA = "number int, group long, n_shingles long, shingles binary"


def collect_clique_members(frame, shingle_sets, sample_size, threshold):
    rows = [
        (n, 1, len(shingles), np.fromiter(shingles, np.uint64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    members_df = find_clique_members(
        frame(SHINGLE_SETS_SCHEMA, *rows), F.col("number") < sample_size, threshold
    )
    return sorted(row.number for row in members_df.collect())


def test_all_member_pairs_meet_jaccard_threshold(frame):
    rng = random.Random(1)
    shingle_sets = [
        set(range(100)) ^ set(rng.sample(range(200), n % 20)) for n in range(200)
    ]
    members = [
        shingle_sets[i]
        for i in collect_clique_members(frame, shingle_sets, 30, Fraction(4, 5))
    ]
    assert 100 < len(members) < 200
    assert all(
        5 * len(a & b) >= 4 * len(a | b) for a, b in itertools.combinations(members, 2)
    )


def test_includes_set_at_exactly_half_the_max_distance(frame):
    shingle_sets = [range(100), range(10, 100), range(11, 100), range(112), range(113)]
    assert collect_clique_members(frame, shingle_sets, 1, Fraction(4, 5)) == [0, 1, 3]


def test_group_without_sampled_sets_or_common_shingles_has_no_members(frame):
    assert collect_clique_members(frame, [range(5), range(5)], 0, Fraction(4, 5)) == []
    assert (
        collect_clique_members(frame, [range(5), range(5, 10)], 2, Fraction(4, 5)) == []
    )
