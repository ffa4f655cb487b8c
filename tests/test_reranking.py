"""Efficiency tests for reranker candidate retrieval and feature extraction."""

import math

import numpy as np
import pytest

from askframe.functions import clustering
from askframe.functions.vectors import score_steps, normalize_rows
from askframe.operators import reranking
from tests.helpers import create_chunks_df, create_df, md5, collect_sorted_rows


def test_pair_features_exclude_text_columns_from_vector_joins(spark, monkeypatch):
    pairs = create_df(
        spark,
        [(1, md5("red fox")), (1, "gone"), (2, md5("red fox"))],
        "question_id bigint, chunk_id string",
    )
    questions = create_df(
        spark, [(1, "Red hen?")], "question_id bigint, question string"
    )
    question_vectors = create_df(
        spark, [(1, [1.0, 0.0])], "question_id bigint, embedding array<float>"
    )
    chunk_vectors = create_df(
        spark, [(md5("red fox"), [3.0, 4.0])], "chunk_id string, embedding array<float>"
    )
    original_with_cosine = reranking.with_cosine
    input_columns = []

    def spy_with_cosine(df, *vectors):
        input_columns.extend(df.columns)
        return original_with_cosine(df, *vectors)

    monkeypatch.setattr(reranking, "with_cosine", spy_with_cosine)
    features_df = reranking.add_pair_features(
        pairs,
        questions,
        create_chunks_df(spark, {"a.txt": ["red fox"]}),
        question_vectors,
        chunk_vectors,
    )
    expected = pytest.approx([0.6, 1, 0.5, 0.5, math.log(3), math.log(3)])
    assert collect_sorted_rows(features_df, "question_id", "features") == [
        (1, expected)
    ]
    assert input_columns == pairs.columns


def test_only_near_ties_between_cells_are_scored_in_double_precision(monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(60, 16))
    points = rng.normal(size=(5000, 16))
    centroids[1], centroids[3], points[0] = (
        centroids[0],
        centroids[2] + rng.normal(0, 1e-6, 16),
        0,
    )
    centroids = normalize_rows(centroids)
    rescored_row_counts = []

    def spy_score_steps(scores):
        rescored_row_counts.append(len(scores))
        return score_steps(scores)

    monkeypatch.setattr(clustering, "score_steps", spy_score_steps)
    expected = score_steps(normalize_rows(points) @ centroids.T).argmax(axis=1)
    assert (
        clustering.nearest_by_cosine(points, centroids)[:, 0].tolist()
        == expected.tolist()
    )
    assert sum(rescored_row_counts) < 500
