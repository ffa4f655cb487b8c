"""Tests for the persisted index and the models stored alongside it."""

import numpy as np
import pyarrow as pa
import pytest
from askframe.models.embedders import HashingEmbedder
from askframe.operators.embedding import Index
from askframe.operators.routing import train_routes, route_questions
from askframe.operators.search import knn_join, search
from askframe.plans.index import (
    EmbedderMismatchError,
    SyncReport,
    build_index,
    embed_missing,
    open_index,
    sync_index,
)
from askframe.sources.tables import Table
from tests.doubles import CallLog, RecordingEmbedder
from tests.helpers import (
    create_chunks_df,
    create_df,
    collect_sorted_rows,
    stopping_before_commit,
)

INDEX_ENTRY_COLUMNS = (
    "chunk_id",
    "path",
    "chunked_text",
    "embedding",
    "norm",
    "model_id",
)


def test_build_index_skips_committed_index_and_ignores_partial_write(spark, workspace):
    table = workspace.table("index")
    with stopping_before_commit(table):
        build_index(table, create_chunks_df(spark, {"a": ["half"]}))
    assert build_index(
        table, create_chunks_df(spark, {"b": ["shared"], "a": ["shared", "shared"]})
    )
    assert not build_index(table, create_chunks_df(spark, {"c": ["other"]}))
    assert collect_sorted_rows(table.read(), "path", "chunked_text", "model_id") == [
        ("a", "shared", "hashed-words-256")
    ]


def test_rejects_index_built_with_different_embedder(spark, workspace):
    table = workspace.table("index")
    chunks_df = create_chunks_df(spark, {"a": ["red apples", "green pears"]})
    build_index(table, chunks_df, HashingEmbedder(32))
    with pytest.raises(EmbedderMismatchError, match="hashed-words-32"):
        open_index(table)
    with pytest.raises(EmbedderMismatchError):
        sync_index(table, chunks_df)
    with pytest.raises(
        Exception, match="made by hashed-words-32, not by hashed-words-256"
    ):
        search(Index(table.read(), HashingEmbedder()), "apples").collect()
    hits = search(open_index(table, HashingEmbedder(32)), "Green pears?").collect()
    assert [(hit.rank, hit.chunked_text) for hit in hits] == [
        (1, "green pears"),
        (2, "red apples"),
    ]


def test_sync_embeds_only_new_text_and_matches_full_rebuild(
    spark, either_plan, workspace, tmp_path
):
    log = CallLog(tmp_path)
    table = workspace.table("index")
    old_df = create_chunks_df(spark, {"a": ["moves", "goes"], "b": ["moves", "stays"]})
    new_df = create_chunks_df(spark, {"b": ["moves", "stays", "comes"], "c": ["comes"]})
    build_index(table, old_df)
    with stopping_before_commit(table):
        sync_index(table, new_df)
    assert collect_sorted_rows(
        table.read(), *INDEX_ENTRY_COLUMNS
    ) == collect_sorted_rows(Index.over(old_df).entries, *INDEX_ENTRY_COLUMNS)

    assert sync_index(table, new_df, RecordingEmbedder(log)) == SyncReport(
        inserted=1, updated=1, deleted=1
    )
    assert log.news() == ["comes"]
    assert collect_sorted_rows(
        table.read(), *INDEX_ENTRY_COLUMNS
    ) == collect_sorted_rows(Index.over(new_df).entries, *INDEX_ENTRY_COLUMNS)
    assert sync_index(table, new_df, RecordingEmbedder(log)) == SyncReport(0, 0, 0)
    assert log.news() == [] and table.version() == 2


def test_embed_missing_resumes_and_retries_only_missing_chunks(
    spark, workspace, tmp_path
):
    log = CallLog(tmp_path)
    table = workspace.table("index")
    errors_table = workspace.table("embedding_errors")
    texts = [f"text {i}" for i in range(24)]
    chunks_df = create_chunks_df(spark, {"a": texts, "copy": texts})
    with stopping_before_commit(table, after=2):
        embed_missing(
            table, chunks_df, RecordingEmbedder(log), errors_table, chunks_per_save=8
        )
    saved_texts = {
        text for (text,) in collect_sorted_rows(table.read(), "chunked_text")
    }
    pending_texts = sorted(set(texts) - saved_texts)
    assert saved_texts and pending_texts and log.news()

    assert (
        embed_missing(
            table,
            chunks_df,
            RecordingEmbedder(log, poison=pending_texts[0], texts_per_call=1),
            errors_table,
        )
        == 1
    )
    assert sorted(log.news()) == [pending_texts[0], *pending_texts]
    assert collect_sorted_rows(errors_table.read(), "error") == [
        ("the made-up service is down",)
    ]
    assert embed_missing(table, chunks_df, RecordingEmbedder(log), errors_table) == 0
    assert log.news() == pending_texts[:1] and errors_table.read().isEmpty()
    assert collect_sorted_rows(
        table.read(), *INDEX_ENTRY_COLUMNS
    ) == collect_sorted_rows(Index.over(chunks_df).entries, *INDEX_ENTRY_COLUMNS)


def compute_recall(hits_df, questions_df, chunks_df):
    exact_pairs = collect_sorted_rows(
        knn_join(questions_df, chunks_df), "question_id", "chunk_id"
    )
    retrieved_pairs = collect_sorted_rows(hits_df, "question_id", "chunk_id")
    assert len(set(retrieved_pairs)) == len(exact_pairs)
    return len(set(retrieved_pairs) & set(exact_pairs)) / len(exact_pairs)


def test_routing_uses_votes_for_exact_matches_and_nearest_folder_otherwise(spark):
    chunks_df = create_df(
        spark,
        [("east/a", [1.0, 0.0]), ("north/b", [0.0, 1.0])],
        "path string, embedding array<float>",
    )
    votes = [
        (folder, [1.0, 0.25])
        for folder in ("north", "north", "east", *["nowhere", None] * 3)
    ]
    routes = train_routes(
        chunks_df, create_df(spark, votes, "folder string, embedding array<float>"), 2
    )
    questions_df = create_df(
        spark,
        [(1, [1.0, 0.25]), (2, [1.0, 0.24])],
        "question_id bigint, embedding array<float>",
    )
    assert collect_sorted_rows(route_questions(questions_df, routes)) == [
        (1, "north"),
        (2, "east"),
    ]
