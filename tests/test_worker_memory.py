"""Test Python worker memory usage when processing a full batch. All test text is synthetic."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from askframe.functions import tokens
from askframe.functions.batches import make_batch_udf, from_matrix, to_lists
from askframe.functions.quoting import extractive_answer
from askframe.functions.ranking import GROUP, GROUPS, Ranking, partition_top_k
from askframe.functions.scoring import Cosine
from askframe.models.embedders import HashingEmbedder
from askframe.operators.chunking import Splitter
from askframe.operators.parsing import python_extractor
from askframe.operators.search import diversify

MB = 1024**2


def measure_peak_memory(func):
    """Call `func` and return its result and the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def in_worker(spark, monkeypatch):
    """Run the most recently created Arrow UDF on one batch, as a worker would, under `measure_peak_memory`."""
    original_arrow_udf = F.arrow_udf
    captured_funcs = []

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    return lambda *columns: measure_peak_memory(
        lambda: pa.concat_arrays(list(captured_funcs[-1](iter([columns]))))
    )


def test_file_parsing_uses_bounded_memory(in_worker):
    texts = [f"{i} " + "page " * 2000 for i in range(1500)] + ["long " * 300_000]
    python_extractor(lambda content: [content.decode()])(F.col("content"))
    parsed, peak_bytes = in_worker(pa.array([*texts, None], pa.binary()))
    assert parsed.field("pages").to_pylist() == [[text] for text in texts] + [None]
    assert peak_bytes < 6 * MB


def test_document_splitting_uses_bounded_memory(in_worker):
    pages = [[f"{i} " + "x" * 1000] for i in range(10_000)]
    Splitter().split_pages("pages")
    chunks, peak_bytes = in_worker(pa.array(pages))
    assert chunks.field("chunked_text").to_pylist() == pages
    assert peak_bytes < 4 * MB


def test_worker_releases_freed_memory_to_os(in_worker):
    retained_arrays, rss_samples = [], []

    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_scratch_arrays(values):
        scratch = [np.ones(4096) for _ in range(4096)]
        retained_arrays.extend(scratch[63::64])
        rss_samples.append(get_rss_bytes())
        return values

    make_batch_udf(lambda: allocate_scratch_arrays, "bigint")
    assert in_worker(pa.array([7]))[0].to_pylist() == [7]
    assert get_rss_bytes() < rss_samples[0] - 64 * MB


def test_extractive_answer_batches_long_passages_by_size_not_row_count(in_worker):
    passages = [["red hen. " * 500 + f"red fox {i}."] for i in range(2000)]
    extractive_answer("question", "passages")
    answers, peak_bytes = in_worker(
        pa.array(["red fox"] * 2000), pa.array([["c"]] * 2000), pa.array(passages)
    )
    assert answers.to_pylist() == [f"red fox {i} [c]" for i in range(2000)]
    assert peak_bytes < 30 * MB


def test_partition_top_k_retains_only_top_hits_while_yielding_batches():
    def make_unit_vectors(angles):
        return from_matrix(np.column_stack([np.cos(angles), np.sin(angles)]))

    queries = pa.table(
        {
            "question_id": range(10_000),
            "embedding": make_unit_vectors(np.linspace(0, 0.1, 10_000)),
        }
    )
    items = pa.table(
        {
            "chunk_id": range(3),
            "text": ["x" * 1000] * 3,
            "embedding": make_unit_vectors(np.array([1.5, 1, 0.5])),
        }
    )
    baseline_bytes = pa.total_allocated_bytes()
    hit_batches = partition_top_k(
        queries, items.to_batches(1), ["question_id"], Ranking(1, carry=("text",))
    )
    first_batch = next(hit_batches)
    assert pa.total_allocated_bytes() - baseline_bytes < 30 * MB
    assert (
        pa.Table.from_batches([first_batch, *hit_batches])["chunk_id"].to_pylist()
        == [2] * 10_000
    )


def test_diversify_uses_bounded_memory(spark, in_worker):
    hits = spark.range(1).selectExpr(
        "id AS question_id", "id AS chunk_id", "1 AS rank", "1D AS score"
    )
    diversify(
        hits, spark.range(1).selectExpr("id AS chunk_id", "array(1F) AS embedding")
    )
    ranks = (np.arange(20) - np.arange(3000)[:, None]) % 20 + 1
    vectors = to_lists(
        from_matrix(np.tile(np.eye(20, 64, dtype=np.float32), (3000, 1))),
        np.full(3000, 20),
    )
    selected_indices, peak_bytes = in_worker(
        from_matrix(ranks), from_matrix(1 / ranks), vectors
    )
    assert selected_indices.to_pylist() == [
        [(i + offset) % 20 for offset in range(4)] for i in range(3000)
    ]
    assert peak_bytes < 8 * MB


def test_token_count_cache_uses_bounded_memory():
    cache = tokens._TokenCountCache(len)
    total, peak_bytes = measure_peak_memory(
        lambda: sum(cache[f"{i:060}"] for i in range(300_000))
    )
    assert total == 60 * 300_000
    assert peak_bytes < 20 * MB


def test_hashing_embedder_uses_bounded_memory():
    embed = HashingEmbedder().open()
    repeats = np.arange(10_000) % 300
    texts = pa.array(["red fox " * count or None for count in repeats])
    vectors, peak_bytes = measure_peak_memory(lambda: embed(texts))
    assert np.array_equal(vectors, repeats[:, None] * embed(pa.array(["red fox"])))
    assert peak_bytes < 35 * MB


def test_large_item_batch_is_scored_in_blocks():
    vectors = np.random.default_rng(5).normal(size=(10_000, 256)).astype(np.float32)
    queries = pa.table(
        {"question_id": range(10), "embedding": from_matrix(vectors[::1000])}
    )
    items = pa.record_batch(
        {"chunk_id": range(10_000), "embedding": from_matrix(vectors)}
    )
    block_sizes = []

    class RecordingCosine(Cosine):
        def offer(self, block):
            block_sizes.append(block.nbytes)
            super().offer(block)

    hits = pa.Table.from_batches(
        partition_top_k(queries, [items], ["question_id"], Ranking(1, RecordingCosine))
    )
    assert hits.sort_by("question_id")["chunk_id"].to_pylist() == list(
        range(0, 10_000, 1000)
    )
    assert sum(block_sizes) >= vectors.nbytes and max(block_sizes) <= 6 * MB


def test_scorer_does_not_copy_query_matrix():
    vectors = np.random.default_rng(6).normal(size=(8000, 512)).astype(np.float32)
    queries = pa.table({"embedding": from_matrix(vectors)})

    def compute_scores():
        scorer = Cosine(queries)
        assert np.shares_memory(scorer.queries, vectors)
        scorer.offer(queries.slice(0, 1))
        return scorer.screen(np.arange(10))[0], scorer.exact(
            np.arange(8000), np.zeros(8000, int)
        )

    (approx_scores, exact_scores), peak_bytes = measure_peak_memory(compute_scores)
    unit_vectors = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert np.allclose(exact_scores, unit_vectors @ unit_vectors[0], rtol=0, atol=1e-12)
    assert np.allclose(approx_scores[:, 0], exact_scores[:10], rtol=0, atol=1e-5)
    assert peak_bytes < 5 * MB


def test_searching_many_groups_per_query_uses_bounded_memory():
    angles = np.linspace(0, 1, 10_000)
    vectors = from_matrix(np.column_stack([np.cos(angles), np.sin(angles)]))
    groups = (2 * np.arange(400) + np.arange(10_000)[:, None] % 2).astype(np.int32)
    queries = pa.table(
        {
            "question_id": range(10_000),
            "embedding": vectors,
            GROUPS: from_matrix(groups),
        }
    )
    items = pa.record_batch(
        {"chunk_id": [0, 1], "embedding": vectors[:2], GROUP: [10, 799]}
    )
    hits, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(
            partition_top_k(queries, [items], ["question_id"], Ranking(2))
        )
    )
    assert hits.sort_by("question_id")["chunk_id"].to_pylist() == [0, 1] * 5000
    assert peak_bytes < 25 * MB
