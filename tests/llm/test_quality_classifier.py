import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askframe.llm import queries
from askframe.llm.byte_network import FILTER_BYTES, ByteNetwork, split_byte_chunks
from askframe.llm.quality_classifier import score_quality, train_quality_network
from tests.helpers import create_df, collect_sorted_rows, read_parquet_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    append_symbols_to_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_random_network():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng, 0.5)
    return ByteNetwork(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in network)
    )


@pytest.mark.parametrize("length", [5, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_sliding_window(length):
    def sliding_windows(symbols):
        return {
            tuple(symbols[start : start + FILTER_BYTES])
            for start in range(len(symbols) - FILTER_BYTES + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    chunks, offsets = split_byte_chunks(pa.array([b"before", text, b"after"]))
    chunk_windows = set().union(
        *(sliding_windows(chunk.tolist()) for chunk in chunks[offsets[1] : offsets[2]])
    )
    assert {window for window in chunk_windows if max(window) < 256} == sliding_windows(
        text
    )


def test_gradients_match_finite_differences():
    texts = pa.array(
        [
            "",
            generate_text(1, 10),
            generate_text(2, 120),
            append_symbols_to_words(generate_text(3, 60)),
        ]
    )
    labels = np.array([0, 1, 1, 0])
    network = make_random_network()
    rng = np.random.default_rng(1)

    def compute_loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_parquet_rows(small_dir, "labels")
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, small_dir).collect()
    }
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.7)
        for row in scores.values()
    )
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if is_held_out(row["doc_id"]) and row["quality"] == quality
        ]
        assert (
            np.mean([scores[doc_id].predicted == quality for doc_id in held_out_ids])
            >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").write_bytes(
        Path(small_dir, "documents.parquet").read_bytes()
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)


def test_scores_are_batch_independent_and_long_texts_are_not_truncated(spark):
    long_text = "an even text. " * 200_000
    texts, network = [
        *EDGE_CASE_TEXTS,
        long_text + "an even text.",
        long_text + "#$%&|<>*#$%&|",
    ], make_random_network()
    docs_df = with_conflicting_columns(documents(spark, texts), "score")
    scored_df = score_quality(docs_df.union(docs_df), network)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    unbatched_scores = [
        network.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert scores == pytest.approx(np.repeat(unbatched_scores, 2), abs=1e-9)
    assert abs(
        unbatched_scores[-1] - unbatched_scores[-2]
    ) > 1e-3 and extra_columns_preserved(scored_df.drop("score"))


def test_scores_default_to_one_half_without_labels(spark):
    network = train_quality_network(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, [None, "text"]), network), "score"
    ) == [(0.5,), (0.5,)]
    assert score_quality(documents(spark, []), network).collect() == []
