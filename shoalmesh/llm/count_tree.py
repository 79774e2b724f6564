"""An R-tree over sets represented as vectors of token counts per group.

The overlap of two sets is at most the sum of the element-wise minimum of their count vectors. Using
the upper corner of a node's bounding box instead bounds the overlap with every set in its subtree.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from shoalmesh.llm.arrays import RaggedArray

_FAN_OUT = 8
# Number of array elements compared per batch.
_BLOCK_CELLS = 1 << 18


def count_vectors(sets: RaggedArray, n_groups: int) -> np.ndarray:
    """Return a matrix with one row per set of hashes, counting its elements in each group."""
    flat_indices = sets.owners() * n_groups + (sets.values % n_groups).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sets) * n_groups).reshape(
        len(sets), n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether set pairs with the given overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def sum_row_pairs(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return the sum of `combine(left[i], right[j])` for each column (i, j) of `pairs`."""
    sums = np.empty(pairs.shape[1], dtype=np.int64)
    batch_size = _BLOCK_CELLS // max(left.shape[1], 1) + 1
    for start in range(0, len(sums), batch_size):
        left_rows, right_rows = pairs[:, start : start + batch_size]
        sums[start : start + batch_size] = combine(
            left[left_rows], right[right_rows]
        ).sum(axis=1, dtype=np.uint32)
    return sums


class CountTree:
    """A bulk-loaded R-tree of count vectors.

    Each node stores only what pruning needs: its bounding box's upper corner and minimum set size.
    """

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > _FAN_OUT:
            corners, min_sizes = self._levels[0]
            child_starts = np.arange(0, len(corners), _FAN_OUT)
            parents = np.maximum.reduceat(corners, child_starts), np.minimum.reduceat(
                min_sizes, child_starts
            )
            self._levels.insert(0, parents)

    def candidates(self, queries: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a (2, n) array of (query, point) index pairs that may meet the threshold."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        pairs = np.stack(
            [np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)]
        )
        for corners, min_sizes in self._levels:
            children = (pairs[1, :, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            pairs = np.stack([np.repeat(pairs[0], _FAN_OUT), children])
            pairs = pairs.compress(children < len(corners), axis=1)
            max_overlap = sum_row_pairs(np.minimum, queries, corners, pairs)
            is_candidate = is_similar(
                max_overlap, sizes[pairs[0]] + min_sizes[pairs[1]], threshold
            )
            pairs = pairs.compress(is_candidate, axis=1)
        return np.stack([pairs[0], self._order[pairs[1]]])


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order `indices` by recursively splitting on the axis (or set size) with the widest range."""
    if len(indices) <= _FAN_OUT:
        return indices
    axes = np.column_stack([sizes[indices], points[indices]])
    indices = indices[np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], kind="stable")]
    # Split at a power of two so that tree nodes stay aligned with the split.
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, sizes, half) for half in halves])
