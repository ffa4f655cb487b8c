"""Check that approximate and learned jobs stay within tolerance of exact NumPy results."""

import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest
from askframe.plans.index import build_index
from askframe.queries import answers, approximate, chunking
from askframe.queries.answers_sql import ANSWER_QUESTIONS_SQL
from askframe.queries.indexing_sql import SYNC_INDEX_SQL
from tests.brute_force import l2_normalize, load_valid_vectors, words
from tests.comparison import connect
from tests.helpers import collect_sorted_rows, read_parquet_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_relevant_pairs(data_dir):
    labels = read_parquet_rows(data_dir, "relevance_labels")
    return {
        (row["question_id"], row["chunk_id"]) for row in labels if row["relevant"] == 1
    }


def validate_hits_and_compute_recall(hits, query_ids, item_ids, similarities):
    """Assert that each query has four correctly ranked and scored hits, and return tie-aware recall@4."""
    index_by_id = {item_id: i for i, item_id in enumerate(item_ids)}
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in query_ids for rank in (1, 2, 3, 4)
    ]
    item_indices = np.array([index_by_id[hit[2]] for hit in hits]).reshape(-1, 4)
    scores = np.array([hit[3] for hit in hits]).reshape(-1, 4)
    np.testing.assert_allclose(
        scores, np.take_along_axis(similarities, item_indices, axis=1), atol=1e-9
    )
    score_diffs = np.diff(scores.round(6))
    assert (
        (score_diffs < 0) | ((score_diffs == 0) & (np.diff(item_indices) > 0))
    ).all()
    return (scores.round(6) >= np.partition(similarities, -4)[:, [-4]].round(6)).mean()


@pytest.mark.parametrize(
    ("job", "least"),
    [(approximate.ann_join, 0.9), (approximate.compressed_search, 0.8)],
)
def test_approximate_search_meets_recall_target(spark, data_dir, job, least):
    question_ids, question_vectors = load_valid_vectors(data_dir, "question_vectors")
    chunk_ids, chunk_vectors = load_valid_vectors(data_dir, "chunk_vectors")
    hits = collect_sorted_rows(job(spark, data_dir))
    assert (
        validate_hits_and_compute_recall(
            hits,
            question_ids,
            chunk_ids,
            l2_normalize(question_vectors) @ l2_normalize(chunk_vectors).T,
        )
        >= least
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_cell_search_meets_recall_target_and_matches_exact_answers_given_same_sources(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as conn:
        exact_rows = sorted(conn.sql(ANSWER_QUESTIONS_SQL).fetchall())
    approx_rows = collect_sorted_rows(
        answers.answer_questions_by_cells(spark, data_dir)
    )
    num_matched_sources = 0
    for row, exact_row in zip(approx_rows, exact_rows, strict=True):
        sources, exact_sources = row[3], exact_row[3]
        assert len(set(sources)) == len(exact_sources) and (
            row == exact_row or sources != exact_sources
        )
        num_matched_sources += len(set(sources) & set(exact_sources))
    assert num_matched_sources >= answers.DEFAULT_ANSWER_RECALL * sum(
        len(row[3]) for row in exact_rows
    )


def test_synced_cells_contain_all_current_chunks_with_nonzero_embeddings(
    spark, awkward_dir
):
    with connect(awkward_dir) as conn:
        synced_rows = conn.sql(SYNC_INDEX_SQL).fetchall()
    expected = sorted(
        (chunk_id,) for chunk_id, _, embedding, _ in synced_rows if any(embedding)
    )
    assert (
        collect_sorted_rows(
            approximate.sync_index_cells(spark, awkward_dir).dropna(), "chunk_id"
        )
        == expected
    )


def test_related_documents_meets_recall_target(spark, data_dir):
    vectors_by_id = dict(zip(*load_valid_vectors(data_dir, "chunk_vectors")))
    chunk_ids_by_path = defaultdict(set)
    for row in read_parquet_rows(data_dir, "doc_chunks"):
        if row["chunk_id"] in vectors_by_id:
            chunk_ids_by_path[row["path"]].add(row["chunk_id"])
    paths = sorted(chunk_ids_by_path)
    doc_vectors = l2_normalize(
        np.array(
            [
                np.mean(
                    [vectors_by_id[chunk_id] for chunk_id in chunk_ids_by_path[path]],
                    axis=0,
                )
                for path in paths
            ]
        )
    )
    similarities = doc_vectors @ doc_vectors.T
    np.fill_diagonal(similarities, -2)
    assert (
        validate_hits_and_compute_recall(
            collect_sorted_rows(approximate.related_documents(spark, data_dir)),
            paths,
            paths,
            similarities,
        )
        >= 0.9
    )


def test_trained_cell_cohesion_is_close_to_kmeans_baseline(spark, data_dir):
    chunk_ids, vectors = load_valid_vectors(data_dir, "chunk_vectors")
    unit_vectors = l2_normalize(vectors)

    def compute_centroid_similarities(labels):
        cluster_sums = np.zeros((64, 64))
        np.add.at(cluster_sums, labels, unit_vectors)
        return (unit_vectors * l2_normalize(cluster_sums[labels])).sum(
            axis=1
        ), cluster_sums

    centroids = np.resize(unit_vectors, (64, 64))
    for _ in range(10):
        baseline_scores, cluster_sums = compute_centroid_similarities(
            (unit_vectors @ l2_normalize(centroids).T).argmax(axis=1)
        )
        centroids = np.where(
            cluster_sums.any(axis=1, keepdims=True), cluster_sums, centroids
        )

    ids, cells, scores = zip(
        *collect_sorted_rows(approximate.train_index_cells(spark, data_dir))
    )
    assert list(ids) == chunk_ids and 0 <= min(cells) and max(cells) < 64
    np.testing.assert_allclose(
        scores, compute_centroid_similarities(np.array(cells))[0], atol=1e-9
    )
    assert np.mean(scores) >= 0.97 * baseline_scores.mean()
    assert len(
        {(vector.tobytes(), cell) for vector, cell in zip(vectors, cells)}
    ) == len(np.unique(vectors, axis=0))


def test_compressed_vectors_have_low_reconstruction_error(spark, data_dir):
    chunk_ids, vectors = load_valid_vectors(data_dir, "chunk_vectors")
    ids, codes, reconstructed = zip(
        *collect_sorted_rows(approximate.compress_vectors(spark, data_dir))
    )
    assert list(ids) == chunk_ids and set(map(len, codes)) == {16}
    assert ((np.array(reconstructed) - l2_normalize(vectors)) ** 2).sum(
        axis=1
    ).mean() <= 0.15
    assert len(set(zip(map(bytes, vectors), map(bytes, codes)))) == len(
        np.unique(vectors, axis=0)
    )
    assert len(
        {(bytes(code), tuple(vector)) for code, vector in zip(codes, reconstructed)}
    ) == len(set(map(bytes, codes)))


def test_index_sizing_is_within_error_bounds(spark, data_dir):
    rows_by_folder = defaultdict(list)
    for row in read_parquet_rows(data_dir, "doc_chunks"):
        for folder in (
            "/",
            row["path"].partition("/")[0] if "/" in row["path"] else "",
        ):
            rows_by_folder[folder].append(row)
    estimates = collect_sorted_rows(chunking.approx_index_sizing(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (folder, len(rows)) for folder, rows in sorted(rows_by_folder.items())
    ]
    for (
        folder,
        num_chunks,
        num_documents,
        num_distinct_chunks,
        median,
        p95,
    ) in estimates:
        for estimate, column in (
            (num_documents, "path"),
            (num_distinct_chunks, "chunk_id"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows_by_folder[folder]}), rel=0.05, abs=2
            )
        lengths = np.sort([len(row["chunked_text"]) for row in rows_by_folder[folder]])
        for estimate, quantile in ((median, 0.5), (p95, 0.95)):
            assert (
                np.abs(
                    np.flatnonzero(lengths == estimate) + 1 - quantile * num_chunks
                ).min()
                <= 0.01 * num_chunks + 1
            )


def test_frequent_question_counts_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        filter(
            None,
            (
                " ".join(words(row["question"]))
                for row in read_parquet_rows(data_dir, "questions")
            ),
        )
    )
    estimates = dict(answers.approx_frequent_questions(spark, data_dir).collect())
    assert {
        question
        for question, count in counts.items()
        if count >= 0.005 * counts.total()
    } <= set(estimates)
    for question, estimate in estimates.items():
        assert (
            counts[question] >= 0.004 * counts.total()
            and abs(estimate - counts[question]) <= 0.001 * counts.total()
        )
