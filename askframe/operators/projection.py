"""Dimensionality reduction with principal component analysis (PCA), fitted in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from askframe.functions.batches import (
    make_batch_udf,
    broadcast_bounded,
    from_matrix,
    to_matrix,
)
from askframe.operators.aggregates import sum_arrays


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted PCA projection: the `mean` and the orthonormal principal components, one per row of `directions`."""

    mean: np.ndarray
    directions: np.ndarray

    def apply(self, vectors: Column | str) -> Column:
        """Subtract the mean from each vector and project it onto the principal components."""
        projection_bc = broadcast_bounded(self, self.directions.nbytes)

        def project(batch: pa.Array) -> pa.Array:
            # Unlike matmul, `einsum` sums every row in the same order, so identical vectors give identical results.
            return from_matrix(
                np.einsum(
                    "ij,kj->ik",
                    to_matrix(batch) - projection_bc.value.mean,
                    projection_bc.value.directions,
                )
            )

        return make_batch_udf(lambda: project, "array<double>")(vectors)


def fit_projection(
    vectors: DataFrame, dimensions: int, num_components: int
) -> Projection:
    """Fit a projection onto the top `num_components` principal components of the `embedding` column."""
    if not 0 < num_components <= dimensions:
        raise ValueError(
            f"between 1 and {dimensions} directions can be kept, not {num_components}"
        )
    moments = sum_arrays(
        vectors.select("embedding"), _compute_moments, (dimensions + 1, dimensions + 1)
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    return Projection(mean, np.ascontiguousarray(eigenvectors.T[::-1][:num_components]))


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the second moments, sums and row count in one matrix product by appending a 1 to each vector."""
    augmented = np.column_stack([to_matrix(batch["embedding"]), np.ones(len(batch))])
    return augmented.T @ augmented
