"""Tests for the top-k join, both within a single task and distributed on Spark."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askframe.functions import ranking as ranking_module
from askframe.functions.batches import from_matrix
from askframe.functions.ranking import GROUP, GROUPS, Ranking, partition_top_k
from askframe.functions.scoring import Cosine, get_scorer_class
from askframe.operators import matching
from askframe.operators.joins import MaterializedFrame
from askframe.operators.matching import find_top_matches
from askframe.runtime import TASK_BYTES_SETTING, TASKS_PER_CORE, is_plain_scan
from tests.comparison import connect
from tests.helpers import get_executed_plan, collect_sorted_rows, session_settings


def rank_by_brute_force(queries, items, metric, ranking):
    hits = []
    for query in queries.to_pylist():
        candidates = []
        for item in items.to_pylist():
            left = query["embedding"]
            right = item["embedding"]
            dot_product = math.sumprod(left, right)
            norm_product = math.hypot(*left) * math.hypot(*right)
            if item.get(GROUP) in query.get(GROUPS, [None]) and (
                norm_product or metric != "cosine"
            ):
                similarity = {
                    "dot": dot_product,
                    "l2": -math.dist(left, right),
                    "cosine": dot_product / (norm_product or 1),
                }[metric]
                candidates.append(
                    (-round(similarity, 6), item["owner"], item["chunk_id"])
                )
        candidates.sort()
        if ranking.min_score is not None:
            candidates = [hit for hit in candidates if -hit[0] >= ranking.min_score]
        if ranking.distinct:
            candidates = [
                hit
                for i, hit in enumerate(candidates)
                if hit[1] not in [other[1] for other in candidates[:i]]
            ]
        hits += [(query["question_id"], hit[2]) for hit in candidates[: ranking.k]]
    return sorted(hits)


def match_in_single_task(queries, items, ranking, batch_rows):
    batches = partition_top_k(
        queries, items.to_batches(batch_rows), ["question_id"], ranking
    )
    return sorted(
        (row["question_id"], row["chunk_id"])
        for batch in batches
        for row in batch.to_pylist()
    )


@settings(max_examples=250, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    metric=st.sampled_from(["cosine", "dot", "l2"]),
    k=st.sampled_from([1, 2, 5, 100, None]),
    dimensions=st.sampled_from([2, 3, 96]),
    grouped=st.booleans(),
    distinct=st.booleans(),
    batch_rows=st.sampled_from([3, 17, 100]),
)
def test_partition_top_k_matches_brute_force(
    seed, metric, k, dimensions, grouped, distinct, batch_rows
):
    rng = np.random.default_rng(seed)

    def generate_vectors(count):
        """Generate small-integer vectors, sparse in high dimensions, so ties, duplicates and zero vectors are common."""
        values = rng.integers(-1, 3, (count, dimensions)) * (
            rng.random((count, dimensions)) < 3 / dimensions
        )
        return from_matrix(values.astype(np.float32))

    queries = pa.table({"question_id": range(14), "embedding": generate_vectors(14)})
    items = pa.table(
        {
            "owner": rng.integers(0, 9, 70),
            "chunk_id": rng.permutation(70),
            "embedding": generate_vectors(70),
        }
    )
    if grouped:
        queries = queries.append_column(
            GROUPS, pa.array([rng.permutation(4)[: 1 + n % 3] for n in range(14)])
        )
        items = items.append_column(GROUP, pa.array(rng.integers(1, 5, 70)))
    metric, min_score, distinct = (
        (metric, None, distinct) if k else ("cosine", 0.5, False)
    )
    ranking = Ranking(
        k,
        get_scorer_class(metric),
        ("owner", "chunk_id"),
        min_score=min_score,
        distinct=distinct,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking_module, "_PAIRS_PER_PRODUCT", 200)
        patch.setattr(ranking_module, "_PAIRS_PER_RESCORING", 11)
        assert match_in_single_task(
            queries, items, ranking, batch_rows
        ) == rank_by_brute_force(queries, items, metric, ranking)


@pytest.mark.parametrize("metric", ["cosine", "dot", "l2"])
def test_screening_preserves_near_ties(metric):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=256)
    queries, items = (
        (centroid + rng.normal(0, 3e-3, (count, 256))).astype(np.float32)
        for count in (5, 400)
    )
    queries = pa.table({"question_id": range(5), "embedding": from_matrix(queries)})
    items = pa.table(
        {
            "owner": [0] * 400,
            "chunk_id": rng.permutation(400),
            "embedding": from_matrix(items),
        }
    )
    ranking = Ranking(4, get_scorer_class(metric))
    assert match_in_single_task(queries, items, ranking, 150) == rank_by_brute_force(
        queries, items, metric, ranking
    )


@pytest.mark.parametrize("arguments", [{"k": 0}, {"k": None}])
def test_ranking_rejects_invalid_k(arguments):
    with pytest.raises(ValueError):
        Ranking(**arguments)


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, as_if_large):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "id",
        f"if(id % 3 = 0, 0, id) AS {GROUP}",
        f"array(1F, float({GROUP})) AS embedding",
    )
    queries_df = df.selectExpr(
        "id AS question_id", "embedding", f"array({GROUP}) AS {GROUPS}"
    )
    item_count = spark.sparkContext.accumulator(0)

    class CountingCosine(Cosine):
        def item_prints(self, items):
            item_count.add(len(items))
            return super().item_prints(items)

    hits_df = find_top_matches(
        queries_df, df.withColumnRenamed("id", "chunk_id"), Ranking(2, CountingCosine)
    )
    expected = [
        (question_id, chunk_id)
        for question_id in range(900)
        for chunk_id in ([question_id] if question_id % 3 else [0, 3])
    ]
    assert collect_sorted_rows(hits_df, "question_id", "chunk_id") == expected
    assert item_count.value < 700


def test_partial_top_k_results_do_not_grow_with_partition_count(spark):
    items_df = spark.range(0, 2000, 1, 1000).selectExpr(
        "id AS chunk_id", "array(1F, float(id)) AS embedding"
    )
    queries_df = spark.range(1).selectExpr(
        "id AS question_id", "array(1F, 0F) AS embedding"
    )
    task_count = spark.sparkContext.accumulator(0)

    def make_counting_scorer(query_block):
        task_count.add(1)
        return Cosine(query_block)

    assert collect_sorted_rows(
        find_top_matches(queries_df, items_df, Ranking(2, make_counting_scorer)),
        "chunk_id",
    ) == [(0,), (1,)]
    assert task_count.value <= max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism, 8
    )


def test_large_batch_scans_items_in_place_and_deduplicates_queries(
    spark, as_if_large, tmp_path
):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id", "array(float(cos(id % 60)), float(sin(id % 60))) AS embedding"
    )
    df.filter("id < 60").withColumnRenamed("id", "chunk_id").coalesce(1).write.parquet(
        str(tmp_path / "items")
    )
    query_count = spark.sparkContext.accumulator(0)
    item_count = spark.sparkContext.accumulator(0)

    class CountingCosine(Cosine):
        def offer(self, items):
            query_count.add(len(self.queries))
            item_count.add(len(items))
            super().offer(items)

    items_df = spark.read.parquet(str(tmp_path / "items"))
    hits_df = find_top_matches(
        df.withColumnRenamed("id", "question_id"), items_df, Ranking(1, CountingCosine)
    )
    assert collect_sorted_rows(hits_df, "question_id", "chunk_id") == [
        (i, i % 60) for i in range(600)
    ]
    assert (query_count.value, item_count.value) == (60, 2 * 60)
    assert is_plain_scan(
        items_df.filter("chunk_id > 0").select("embedding")
    ) and not is_plain_scan(items_df.distinct())


def test_query_memory_per_task_is_bounded_for_broadcastable_batch(spark):
    embedding_expr = "concat(array(float(cos(id)), float(sin(id))), array_repeat(0F, 2046)) AS embedding"
    queries_df = spark.range(4000).selectExpr("id AS question_id", embedding_expr)
    items_df = spark.range(0, 3, 1, 1).selectExpr("id AS chunk_id", embedding_expr)

    def make_memory_limited_scorer(query_block):
        if query_block.nbytes > 24 * 1024**2:
            raise MemoryError(f"a task holds {query_block.nbytes} bytes of queries")
        return Cosine(query_block)

    hits_df = find_top_matches(
        queries_df, items_df, Ranking(1, make_memory_limited_scorer)
    )
    nearest_ids = np.cos(np.arange(4000)[:, None] - np.arange(3)).argmax(axis=1)
    assert collect_sorted_rows(hits_df, "question_id", "chunk_id") == list(
        enumerate(nearest_ids.tolist())
    )


def test_queries_searching_most_groups_are_not_replicated_per_bin(spark, as_if_large):
    embedding_expr = "array(float(cos(id / 100)), float(sin(id / 100))) AS embedding"
    queries_df = spark.range(30).selectExpr(
        "id AS question_id", embedding_expr, f"sequence(0L, 199L) AS {GROUPS}"
    )
    items_df = spark.range(600).selectExpr(
        "id AS chunk_id", embedding_expr, f"id % 300 AS {GROUP}"
    )
    query_count = spark.sparkContext.accumulator(0)

    def make_counting_scorer(query_block):
        query_count.add(len(query_block))
        return Cosine(query_block)

    with session_settings(spark, {TASK_BYTES_SETTING: 400}):
        hits_df = find_top_matches(
            queries_df, items_df, Ranking(1, make_counting_scorer)
        )
        assert collect_sorted_rows(hits_df, "question_id", "chunk_id") == [
            (i, i) for i in range(30)
        ]
    assert query_count.value <= 30 * spark.sparkContext.defaultParallelism


def test_large_k_skips_segment_maxima_once_score_thresholds_stabilize(monkeypatch):
    rng = np.random.default_rng(2)
    queries, items = (
        from_matrix(rng.normal(size=(count, 8)).astype(np.float32))
        for count in (10, 4000)
    )
    queries = pa.table({"question_id": range(10), "embedding": queries})
    items = pa.table(
        {"owner": [0] * 4000, "chunk_id": rng.permutation(4000), "embedding": items}
    )
    original_raise_floors = ranking_module._TopKAccumulator._raise_floors
    calls = []
    monkeypatch.setattr(
        ranking_module._TopKAccumulator,
        "_raise_floors",
        lambda *args: calls.append(original_raise_floors(*args)),
    )
    assert match_in_single_task(
        queries, items, Ranking(20), 200
    ) == rank_by_brute_force(queries, items, "cosine", Ranking(20))
    assert len(calls) <= 5


@pytest.mark.parametrize("metric", ["dot", "l2"])
@pytest.mark.parametrize(
    ("scale", "offset", "outlier", "precision"),
    [
        (1, 0, 1, "f4"),
        (1e-2, 1e3, 1, "f4"),
        (1e-30, 0, 1, "f4"),
        (1e30, 0, 1, "f8"),
        (1, 0, 1e30, "f8"),
    ],
)
def test_unnormalized_vectors_are_screened_in_float32_when_safe(
    metric, scale, offset, outlier, precision
):
    rng = np.random.default_rng(4)
    queries, items = (
        rng.normal(offset, scale, (count, 16)).astype(np.float32) for count in (6, 300)
    )
    items[0] *= outlier
    queries = pa.table({"question_id": range(6), "embedding": from_matrix(queries)})
    items = pa.table(
        {
            "owner": [0] * 300,
            "chunk_id": rng.permutation(300),
            "embedding": from_matrix(items),
        }
    )
    ranking = Ranking(4, get_scorer_class(metric))
    assert match_in_single_task(queries, items, ranking, 100) == rank_by_brute_force(
        queries, items, metric, ranking
    )
    scorer = ranking.scorer(queries)
    scorer.offer(items)
    assert scorer.screen(np.arange(6))[0].dtype == precision


def test_excess_duplicates_are_dropped_without_sorting_vectors(spark, tmp_path):
    items_df = spark.range(30).selectExpr(
        "nullif(id, 29) AS chunk_id", "array(float(least(id, 20))) AS embedding"
    )
    items_df.write.parquet(str(tmp_path / "items"))
    pruned_df = matching._without_spare_copies(
        spark.read.parquet(str(tmp_path / "items")), Ranking(3)
    )
    assert collect_sorted_rows(pruned_df, "chunk_id") == [
        (chunk_id,) for chunk_id in [None, *range(22)]
    ]
    assert "Sort" not in get_executed_plan(pruned_df)


def test_range_partitioning_bounds_partition_size_for_skewed_group(spark):
    items_df = spark.range(4000).selectExpr(
        "id AS chunk_id", "array_repeat(0F, 256) AS embedding", f"0 AS {GROUP}"
    )
    with session_settings(spark, {TASK_BYTES_SETTING: 256 * 1024}):
        partitioned_df = matching._range_partition_by_group(
            MaterializedFrame(items_df), Ranking()
        )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            partitioned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 400
