import numpy as np
import pytest

from askframe.llm import neighbour_graph, queries
from askframe.llm.graph_search import search_graph
from askframe.llm.neighbour_graph import build_graph
from tests.helpers import create_df, collect_sorted_rows, read_parquet_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def nearest_by_brute_force(vectors, query_ids, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float32).astype(
        np.float64
    )
    hits = []
    for query_id in sorted(query_ids):
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_indices = [
            index
            for index in np.argsort(-scores, kind="stable")[: k + 1]
            if ids[index] != query_id
        ][:k]
        hits += [
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_indices, 1)
        ]
    return hits


def compute_recall(hits, exact_hits):
    exact_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_hits
    }
    matched_scores = [
        (score, exact_scores[query_id, vec_id])
        for query_id, _, vec_id, score in hits
        if (query_id, vec_id) in exact_scores
    ]
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
    assert all(
        actual == pytest.approx(expected, rel=1e-12)
        for actual, expected in matched_scores
    )
    return len(matched_scores) / len(exact_hits)


def test_graph_neighbours_has_high_recall(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(medium_dir, "embeddings")
    }
    exact_hits = nearest_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(
            collect_sorted_rows(queries.graph_neighbours(spark, medium_dir)), exact_hits
        )
        >= 0.95
    )


def test_nn_descent_finds_neighbours_and_beam_widens_to_reach_min_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "_NODES_PER_SHARD", 40)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1200, 16)) * rng.lognormal(0, 0.3, (1200, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    graph = build_graph(vectors_df, degree=10)
    edges = dict(graph.edges.collect())
    assert max(map(len, edges.values())) <= 3 * 10 + 1
    assert (
        np.mean(
            [
                vec_id in edges[node]
                for node, _, vec_id, _ in nearest_by_brute_force(vectors, vectors, 3)
            ]
        )
        > 0.6
    )

    result = search_graph(
        graph, vectors_df.filter("vec_id < 100"), k=10, beam=1, min_recall=0.998
    )
    recall = compute_recall(
        collect_sorted_rows(result.hits),
        nearest_by_brute_force(vectors, range(100), 10),
    )
    assert (
        result.beam > 11
        and result.recall >= 0.998
        and recall == pytest.approx(result.recall, abs=0.02)
    )


def test_large_graph_is_searched_in_bounded_segments_without_a_job_per_step(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "_NODES_PER_SEGMENT", 150)
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(502, 8)).tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    graph = build_graph(vectors_df, degree=6)
    edges = dict(graph.edges.collect())
    assert graph.segments == 4 and sorted(edges) == sorted(vectors)
    assert all(
        neighbour in vectors and neighbour % 4 == node % 4
        for node in edges
        for neighbour in edges[node]
    )

    checkpoint_calls = []
    original_checkpoint = type(vectors_df).checkpoint
    monkeypatch.setattr(
        type(vectors_df),
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or original_checkpoint(df),
    )
    result = search_graph(graph, vectors_df, k=5, beam=len(vectors), trial_queries=20)
    assert (
        compute_recall(
            collect_sorted_rows(result.hits),
            nearest_by_brute_force(vectors, vectors, 5),
        )
        == result.recall
        == 1
    )
    assert len(checkpoint_calls) <= 7


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_vectors = {vec_id: [1.0, 1.0] for vec_id in range(10, 300)} | {
        1: [2.0, 0.0],
        2: [-1.0, 0.0],
        400: [0.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (10, [1.0, 1.0]),
        (500, [3.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 600),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, VECTORS_SCHEMA), "node", "query", "rank", "score"
    )
    valid_vectors[500] = [3.0, 0.0]
    assert collect_sorted_rows(
        search_graph(build_graph(vectors_df), vectors_df, k=3).hits
    ) == nearest_by_brute_force(valid_vectors, valid_vectors, 3)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {vec_id: [1.0, float(vec_id)] for vec_id in range(count)}
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        search_graph(build_graph(vectors_df), vectors_df).hits
    ) == nearest_by_brute_force(vectors, vectors, 20)
