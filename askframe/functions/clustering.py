"""Per-batch k-means steps, run as distributed passes by `askframe.operators.cells` and `quantization`."""

from __future__ import annotations

import numpy as np

from askframe.functions.vectors import SCORE_STEP, score_steps, normalize_rows

_PAIRS_PER_PRODUCT = 2**16
_PAIRS_PER_BLOCK = 2**18
_SEEDING_TRIALS = 4


def _split_into_blocks(
    points: np.ndarray, centroids: np.ndarray, block_pairs: int = _PAIRS_PER_PRODUCT
) -> list[np.ndarray]:
    return np.array_split(points, len(points) * len(centroids) // block_pairs + 1)


def nearest_by_distance(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    augmented = np.column_stack([centroids, -0.5 * (centroids**2).sum(axis=1)]).T
    padded = np.column_stack([points, np.ones(len(points))])
    return np.concatenate(
        [
            (block @ augmented).argmax(axis=1)
            for block in _split_into_blocks(padded, centroids)
        ]
    )


def nearest_by_cosine(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's `count` nearest centroids by rounded cosine similarity, nearest first.

    Centroids must be unit vectors. Ties go to the lower index.
    """

    def find_nearest_exact(block: np.ndarray) -> np.ndarray:
        quantized_scores = score_steps(normalize_rows(block) @ centroids.T)
        if count == 1:
            return quantized_scores.argmax(axis=1)[:, None]
        # Encode the centroid index in the lowest digits so one integer key sorts by similarity, then by index.
        sort_keys = np.arange(len(centroids)) - len(
            centroids
        ) * quantized_scores.astype(np.int64)
        return np.sort(sort_keys)[:, :count] % len(centroids)

    def find_nearest_fast(block: np.ndarray) -> np.ndarray:
        """Assign points in float32, falling back to exact scoring when the top two centroids nearly tie."""
        scores = normalize_rows(block, np.float32) @ centroids_f32.T
        row_idx = np.arange(len(block))
        labels = scores.argmax(axis=1)
        top_scores = scores[row_idx, labels]
        scores[row_idx, labels] = -np.inf
        near_tie = top_scores - scores.max(axis=1) <= 2 * (
            SCORE_STEP + (block.shape[1] + 2) * np.finfo(np.float32).eps
        )
        labels[near_tie] = find_nearest_exact(block[near_tie])[:, 0]
        return labels[:, None]

    centroids_f32 = centroids.astype(np.float32)
    assign, block_pairs = (
        (find_nearest_fast, _PAIRS_PER_BLOCK)
        if count == 1
        else (find_nearest_exact, _PAIRS_PER_PRODUCT)
    )
    return np.concatenate(
        [
            assign(block).astype(np.int32)
            for block in _split_into_blocks(points, centroids, block_pairs)
        ]
    )


def cluster_sums(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the sum of its points, followed by the point count."""
    dim_sums = [np.bincount(labels, column, num_clusters) for column in points.T]
    return np.column_stack([*dim_sums, np.bincount(labels, minlength=num_clusters)])


def update_centres(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Recompute centroids as cluster means from `cluster_sums` output. Empty clusters keep their centroid."""
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] / np.maximum(counts, 1), centroids)


def init_kmeans_plus_plus(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    vectors_f32 = unit_vectors.astype(np.float32)

    def compute_distances(row_idx: np.ndarray | list[int]) -> np.ndarray:
        return np.maximum(
            1 - SCORE_STEP - (vectors_f32 @ vectors_f32[row_idx].T).T, 0, order="C"
        )

    rng = np.random.default_rng(0)
    centroid_idx = [0]
    min_distances = compute_distances(centroid_idx)[0]
    while len(centroid_idx) < count and min_distances.any():
        cum_distances = np.cumsum(min_distances, dtype=np.float64)
        candidate_idx = np.searchsorted(
            cum_distances, rng.random(_SEEDING_TRIALS) * cum_distances[-1], side="right"
        )
        candidate_distances = np.minimum(
            compute_distances(candidate_idx), min_distances
        )
        best_candidate = candidate_distances.sum(axis=1).argmin()
        centroid_idx.append(candidate_idx[best_candidate])
        min_distances = candidate_distances[best_candidate]
    return unit_vectors[centroid_idx]
