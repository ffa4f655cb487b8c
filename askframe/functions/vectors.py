"""Vector arithmetic for Spark columns and NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import PART_BYTES, make_batch_udf, to_matrix

# Scores are compared at this precision so that floating-point summation error does not affect ranking.
SCORE_DECIMALS = 6
SCORE_STEP = 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class VectorSpace:
    """The embedding model and dimensionality that stored vectors must share to be comparable."""

    model_id: str
    dimensions: int

    def has_model(self) -> Column:
        return F.col("model_id").eqNullSafe(self.model_id)

    def has_sound_vector(self) -> Column:
        """Return whether `embedding` is a finite, nonzero vector with the expected dimensions. Never null."""
        is_finite = F.forall("embedding", lambda element: F.abs(element) < float("inf"))
        return (
            (F.size("embedding") == self.dimensions)
            & is_finite
            & is_nonzero("embedding")
        ).eqNullSafe(True)

    def usable(self, vectors_df: DataFrame) -> DataFrame:
        """Filter to rows with a matching `model_id` and a valid `embedding`."""
        return vectors_df.filter(self.has_model() & self.has_sound_vector())


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector, lambda element: element != 0)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the double-precision cosine similarity of two vector columns, or null if either is null or zero."""
    return make_batch_udf(lambda: _pairwise_cosines, "double", PART_BYTES)(left, right)


def _pairwise_cosines(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    non_null_mask = np.logical_and(lefts.is_valid(), rights.is_valid())
    left = to_matrix(lefts.filter(non_null_mask))
    right = to_matrix(rights.filter(non_null_mask))
    similarities = np.full(len(non_null_mask), np.nan)
    with np.errstate(invalid="ignore"):
        similarities[non_null_mask] = row_dot_products(left, right) / (
            row_norms(left) * row_norms(right)
        )
    return pa.array(similarities, mask=np.isnan(similarities))


def vector_sum(vector_col: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise sum of a vector column, in double precision."""
    return F.expr(
        "array(" + ", ".join(f"sum({vector_col}[{i}])" for i in range(dimensions)) + ")"
    )


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in double precision."""
    return np.einsum("...i,...i->...", left, right, dtype=np.float64)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row."""
    return np.sqrt(row_dot_products(matrix, matrix))


def normalize_rows(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    norms = row_norms(matrix)
    return np.divide(
        matrix,
        np.where(norms > 0, norms, 1.0)[..., None],
        out=np.empty(matrix.shape, dtype),
    )


def score_steps(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to whole units of `SCORE_STEP`, rounding half away from zero as in SQL."""
    steps = scores * 10.0**SCORE_DECIMALS
    steps += np.copysign(0.5, steps)
    return np.trunc(steps, out=steps)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to the precision used for ranking. Adding 0.0 normalizes negative zero."""
    return score_steps(scores) / 10.0**SCORE_DECIMALS + 0.0
