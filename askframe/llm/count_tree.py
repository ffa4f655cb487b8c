"""Set similarity join on shingle sets, using R-trees over their count vectors (Zhang et al., TKDE 2020).

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The intersection size of
two sets is at most the sum of their element-wise minima. The same sum over the upper corners of two bounding boxes is
an upper bound for every pair of sets they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from askframe.functions.batches import slices_by_weight
from askframe.llm.shingles import JaccardThreshold

_FAN_OUT = 8
_SHINGLES_PER_GROUP = 4
_MIN_GROUPS, _MAX_GROUPS = 16, 1024
_CELLS_PER_STEP = 1 << 20

type Pairs = tuple[np.ndarray, np.ndarray]


def count_vectors(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set. Larger sets use more buckets, since collisions make all sets look similar."""
    num_buckets = min(
        max(len(shingles) // len(sizes) // _SHINGLES_PER_GROUP, _MIN_GROUPS),
        _MAX_GROUPS,
    )
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + shingles % num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sizes), num_buckets
    )


class _Level(NamedTuple):
    """One R-tree level: the upper corner and the minimum and maximum set size of each bounding box."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.corners), _FAN_OUT)
        reducers = (np.maximum, np.minimum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A packed R-tree over the given `rows` of `points`. At level 0, each bounding box is a single point."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self._rows = _bulk_load_order(points, rows)
        sizes = points[self._rows].sum(axis=1, dtype=np.int64)
        self._levels = [_Level(points[self._rows], sizes, sizes)]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def join(self, other: CountTree, threshold: JaccardThreshold) -> Iterator[Pairs]:
        """Yield batches of candidate row pairs that pass upper-bound pruning. A self-join yields each pair once."""
        roots = np.zeros(1, np.int64)
        return self._descend(
            other,
            threshold,
            max(len(self._levels), len(other._levels), 2) - 2,
            (roots, roots),
        )

    def _descend(
        self, other: CountTree, threshold: JaccardThreshold, depth: int, parents: Pairs
    ) -> Iterator[Pairs]:
        left_level, right_level = (
            tree._levels[min(depth, len(tree._levels) - 1)] for tree in (self, other)
        )
        offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        batch_size = _CELLS_PER_STEP // _FAN_OUT**2 // left_level.corners.shape[1]
        for start in range(0, len(parents[0]), batch_size):
            left, right = (
                (side[start : start + batch_size, None] * _FAN_OUT + offset)
                for side, offset in zip(parents, offsets)
            )
            is_valid = (left < len(left_level.corners)) & (
                right < len(right_level.corners)
            )
            if other is self:
                is_valid &= left <= right if depth else left < right
            left, right = left[is_valid], right[is_valid]

            max_overlap = np.minimum(
                left_level.corners[left], right_level.corners[right]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(left_level.largest[left], right_level.largest[right]),
            )
            is_candidate = threshold.is_reached(
                max_overlap, left_level.smallest[left] + right_level.smallest[right]
            )
            if depth:
                yield from self._descend(
                    other,
                    threshold,
                    depth - 1,
                    (left[is_candidate], right[is_candidate]),
                )
            elif is_candidate.any():
                yield self._rows[left[is_candidate]], other._rows[right[is_candidate]]


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting at a subtree boundary along the widest dimension, including set size."""
    if len(rows) <= _FAN_OUT:
        return rows
    coordinates = np.column_stack(
        [points[rows], points[rows].sum(axis=1, dtype=np.int64)]
    )
    rows = rows[
        np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable")
    ]
    split_index = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, rows[:split_index]),
            _bulk_load_order(points, rows[split_index:]),
        ]
    )


class IntersectionCounter:
    """Exact intersection sizes for contiguously stored sets, using bitsets of the values found in two or more sets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        _, codes, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[codes]
        bits = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        self._words = np.zeros((len(sizes), bits.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._words,
            (set_indices, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.empty(len(left), np.int64)
        for batch in slices_by_weight(
            np.full(len(left), self._words.shape[1]), _CELLS_PER_STEP
        ):
            overlaps[batch] = np.bitwise_count(
                self._words[left[batch]] & self._words[right[batch]]
            ).sum(axis=1)
        return overlaps
