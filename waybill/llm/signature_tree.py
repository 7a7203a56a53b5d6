"""Signature trees for exact set similarity search within a single task.

Each leaf is one set, stored as a bitmap with one bit per token. An internal node stores the OR of
its children's bitmaps and the range of their set sizes. The bits shared by two nodes give an upper
bound on the overlap of any two sets below them, so a dual-tree traversal can prune entire pairs of
subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from waybill.llm.arrays import offsets_to_row_indices

_FANOUT = 4
_WORDS_AT_ONCE = 2**20


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a signature tree. Siblings are stored contiguously."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        first_child_indices = np.arange(0, len(self.bitmaps), _FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, first_child_indices),
            np.minimum.reduceat(self.smallest, first_child_indices),
            np.maximum.reduceat(self.largest, first_child_indices),
        )


def build_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set. Tokens unique to one set cannot add to an overlap and get no bit."""
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_positions = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros(
        (len(offsets) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    word_indices = (
        offsets_to_row_indices(offsets)[is_shared[token_ids]] * bitmaps.shape[1]
        + bit_positions // 64
    )
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    return bitmaps


def common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of rows `left[a]` and `right[b]`."""
    counts = np.zeros(len(a), np.int64)
    batch_size = max(_WORDS_AT_ONCE // left.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of leaves whose Jaccard similarity is at least `threshold`.

    Leaves should be ordered so that similar sets are adjacent. For a self-join (`left is right`),
    each pair of distinct leaves is returned once.
    """
    levels = [(left, right)]
    while any(len(side.bitmaps) > 1 for side in levels[-1]):
        levels.append(tuple(side.parents() for side in levels[-1]))

    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    for left_level, right_level in reversed(levels):
        a = (_FANOUT * a[:, None] + child_a).ravel()
        b = (_FANOUT * b[:, None] + child_b).ravel()
        is_valid = (a < len(left_level.bitmaps)) & (b < len(right_level.bitmaps))
        if left is right:
            is_valid &= a < b if left_level is left else a <= b
        a, b = a[is_valid], b[is_valid]
        # At the leaf level, these bounds are the exact intersection and union sizes.
        overlap = common_bits(left_level.bitmaps, right_level.bitmaps, a, b)
        overlap = np.minimum(
            overlap, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        size_sums = np.maximum(left_level.smallest[a], overlap) + np.maximum(
            right_level.smallest[b], overlap
        )
        is_candidate = (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )
        a, b = a[is_candidate], b[is_candidate]
    return a, b
