"""Score a block of queries against a block of items within a task.

Scoring has two stages. `screen` approximates every pair's score with one fast matrix multiplication and returns error
bounds. `exact` then rescores only the few remaining candidates in double precision.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from askframe.functions.batches import PART_BYTES, rows_to_binary, to_matrix
from askframe.functions.vectors import row_norms, row_dot_products, normalize_rows

# Vectors are treated as sparse if their fraction of nonzero elements is below this, as with hashed questions.
_SPARSE_DENSITY_THRESHOLD = 0.1
# Block dimensions for sparse multiplication, sized to fit in the CPU cache.
_SPARSE_BLOCK_ROWS = 8
_SPARSE_BLOCK_COLUMNS = 2048
# Dot products of vectors up to this norm stay well within the float32 range.
_MAX_FLOAT32_NORM = 1e15
# Screening error scales with a block's largest item norm, so float32 is limited to this max-to-median norm ratio.
_MAX_NORM_RATIO = 16


def sparse_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` for a sparse `left` in row blocks, skipping each block's all-zero columns."""
    row_blocks = []
    for start in range(0, len(left), _SPARSE_BLOCK_ROWS):
        rows = slice(start, start + _SPARSE_BLOCK_ROWS)
        nonzero_dims = np.flatnonzero(left[rows].any(axis=0))
        row_blocks.append((rows, nonzero_dims, left[rows, nonzero_dims]))

    product = np.empty((len(left), right.shape[1]), right.dtype)
    for start in range(0, right.shape[1], _SPARSE_BLOCK_COLUMNS):
        columns = slice(start, start + _SPARSE_BLOCK_COLUMNS)
        for rows, nonzero_dims, values in row_blocks:
            np.matmul(values, right[nonzero_dims, columns], out=product[rows, columns])
    return product


class Scorer(ABC):
    """Base class for scorers, created once per task from the queries and given item blocks through `offer`.

    A pair's *closeness* is its score, signed so that higher is better. Its *rating* is the value that `screen`
    approximates: the closeness itself, or a cheaper, monotonically increasing function of it.
    """

    # 1 if higher scores are better, -1 if lower scores are better.
    sign = 1
    # Pairs with an approximate score at or below this value never match.
    no_match = -np.inf

    def rating_of(self, closeness: np.ndarray) -> np.ndarray:
        return closeness

    def closeness_of(self, approx_scores: np.ndarray) -> np.ndarray:
        return approx_scores

    def arrange(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the query indices in the most efficient order for screening."""
        return query_idx

    @abstractmethod
    def query_prints(self) -> pa.Array:
        """Return a fingerprint per query, shared only by queries that score identically."""

    @abstractmethod
    def item_prints(self, items: pa.Table) -> pa.Array:
        """Return a fingerprint per item, shared only by items that score identically."""

    @abstractmethod
    def offer(self, items: pa.Table) -> None:
        """Set `items` as the current block for `screen` and `exact`."""

    @abstractmethod
    def screen(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores for the given queries against the current block, and an error bound per query."""

    @abstractmethod
    def exact(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Return exact scores for the query-item pairs at the given indices."""


class VectorScorer(Scorer):
    """Base scorer for queries and items that both have an `embedding` column."""

    def __init__(self, queries: pa.Table):
        self.queries = to_matrix(queries["embedding"])
        self.query_norms = row_norms(self.queries)

    def item_vectors(self, items: pa.Table) -> np.ndarray:
        return to_matrix(items["embedding"])

    def query_prints(self) -> pa.Array:
        return rows_to_binary(self.queries)

    def item_prints(self, items: pa.Table) -> pa.Array:
        return rows_to_binary(self.item_vectors(items))

    def offer(self, items: pa.Table) -> None:
        self.items = self.item_vectors(items)
        self.item_norms = row_norms(self.items)

    def products(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        step = max(1, PART_BYTES // max(self.items[0].nbytes, 1))
        slices = (
            slice(start, start + step) for start in range(0, len(query_idx), step)
        )
        return np.concatenate(
            [
                row_dot_products(self.queries[query_idx[s]], self.items[item_idx[s]])
                for s in slices
            ]
        )


class Cosine(VectorScorer):
    """Cosine similarity scorer that screens in float32. Zero vectors never match."""

    def __init__(self, queries: pa.Table):
        super().__init__(queries)
        self.query_scales = 1 / np.where(self.query_norms > 0, self.query_norms, 1.0)
        self.is_sparse = (
            np.count_nonzero(self.queries)
            < _SPARSE_DENSITY_THRESHOLD * self.queries.size
        )

    def arrange(self, query_idx: np.ndarray) -> np.ndarray:
        """Sort sparse queries so that those sharing the most frequent nonzero dimensions are adjacent."""
        if not self.is_sparse:
            return query_idx
        is_nonzero = (self.queries != 0)[query_idx]
        sparsity_patterns = np.packbits(
            is_nonzero[:, np.argsort(-is_nonzero.sum(axis=0))], axis=1
        )
        return query_idx[np.lexsort(sparsity_patterns.T[::-1])]

    def offer(self, items: pa.Table) -> None:
        super().offer(items)
        self.directions = np.asarray(
            normalize_rows(self.items, np.float32).T,
            order="C" if self.is_sparse else "K",
        )

    def screen(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matmul = sparse_product if self.is_sparse else np.matmul
        normalized_queries = np.empty(
            (len(query_idx), self.queries.shape[1]), np.float32
        )
        np.multiply(
            self.queries.take(query_idx, axis=0),
            self.query_scales[query_idx, None],
            out=normalized_queries,
        )
        approx_scores = matmul(normalized_queries, self.directions)
        approx_scores[self.query_norms[query_idx] == 0] = self.no_match
        approx_scores[:, self.item_norms == 0] = self.no_match
        return approx_scores, np.full(
            len(query_idx), (self.items.shape[1] + 2) * float(np.finfo(np.float32).eps)
        )

    def exact(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return self.products(query_idx, item_idx) / (
            self.query_norms[query_idx] * self.item_norms[item_idx]
        )


def _select_screening_dtype(item_norms: np.ndarray, max_query_norm: float) -> type:
    """Return float32, or float64 if float32 could overflow or an outlier item norm would dominate the error bound."""
    max_item_norm = item_norms.max()
    within_norm_ratio = max_item_norm <= _MAX_NORM_RATIO * np.median(item_norms)
    return (
        np.float32
        if within_norm_ratio and max_item_norm + max_query_norm < _MAX_FLOAT32_NORM
        else np.float64
    )


class DotProduct(VectorScorer):
    """Unnormalized dot product scorer that screens in float32 when the vector norms allow it."""

    def __init__(self, queries: pa.Table):
        super().__init__(queries)
        self.longest_query = self.query_norms.max(initial=0)

    def item_vectors(self, items: pa.Table) -> np.ndarray:
        return super().item_vectors(items).astype(np.float64)

    def offer(self, items: pa.Table) -> None:
        super().offer(items)
        self.factors = self._factors().T

    def _factors(self) -> np.ndarray:
        """Return the per-item vectors that queries are multiplied by during screening."""
        return self.items.astype(
            _select_screening_dtype(self.item_norms, self.longest_query), copy=False
        )

    def screen(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        approx_scores = (
            self.queries[query_idx].astype(self.factors.dtype, copy=False)
            @ self.factors
        )
        relative_error = (self.items.shape[1] + 2) * float(
            np.finfo(approx_scores.dtype).eps
        )
        return (
            approx_scores,
            relative_error * self.query_norms[query_idx] * self.item_norms.max(),
        )

    def exact(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return self.products(query_idx, item_idx)


class EuclideanDistance(DotProduct):
    """Euclidean distance scorer. Exact scores use vector differences to avoid catastrophic cancellation.

    Screening uses the negative squared distance, `2 q.x - q.q - x.x`, which takes one matrix multiplication. Queries
    and items are first centred on the block mean, so a shared offset causes no loss of precision.
    """

    sign = -1

    def rating_of(self, closeness: np.ndarray) -> np.ndarray:
        return -np.square(closeness)

    def closeness_of(self, approx_scores: np.ndarray) -> np.ndarray:
        return -np.sqrt(np.maximum(-approx_scores, 0))

    def _factors(self) -> np.ndarray:
        self.centre = self.items.mean(axis=0)
        centred = self.items - self.centre
        norms = row_norms(centred)
        self.radius = norms.max()
        dtype = _select_screening_dtype(
            norms, self.longest_query + row_norms(self.centre)
        )
        return np.hstack(
            [2 * centred, -np.ones((len(centred), 1)), -(norms**2)[:, None]],
            dtype=dtype,
        )

    def screen(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = self.queries[query_idx] - self.centre
        norms = row_norms(centred)
        augmented = np.hstack(
            [centred, (norms**2)[:, None], np.ones((len(centred), 1))],
            dtype=self.factors.dtype,
        )
        relative_error = (
            2 * (augmented.shape[1] + 2) * float(np.finfo(augmented.dtype).eps)
        )
        return augmented @ self.factors, relative_error * (norms + self.radius) ** 2

    def exact(self, query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return row_norms(self.queries[query_idx] - self.items[item_idx])


_METRICS = {"cosine": Cosine, "dot": DotProduct, "l2": EuclideanDistance}


def get_scorer_class(metric: str) -> type[VectorScorer]:
    """Return the scorer class for the `cosine`, `dot` or `l2` metric."""
    if metric not in _METRICS:
        raise ValueError(
            f"the metric must be one of {', '.join(_METRICS)}, not {metric!r}"
        )
    return _METRICS[metric]
