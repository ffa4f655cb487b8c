"""Tests for folder ingestion and incremental updates to the file and chunk tables."""

import pytest

from askframe.operators.changes import diff_chunk_snapshots
from askframe.operators.chunking import Splitter
from askframe.operators.parsing import TEXT_EXTRACTORS, python_extractor
from askframe.plans.upkeep import (
    TrackedCorpus,
    merge_chunk_feed,
    merge_file_events,
    seed_chunk_table,
)
from askframe.sources.tables import Table
from tests.doubles import CallLog, make_logging_reader
from tests.helpers import (
    timestamp_at,
    make_chunk_change_row,
    create_chunks_df,
    create_df,
    md5,
    collect_sorted_rows,
    stopping_before_commit,
)


def test_refresh_processes_only_changed_files(spark, tmp_path):
    def create_files_df(contents):
        return create_df(spark, list(contents.items()), "path string, content binary")

    log = CallLog(tmp_path)
    table = Table(spark, str(tmp_path / "chunks"), ["path"])
    corpus = TrackedCorpus(
        table, Splitter(4, 0), {".txt": python_extractor(make_logging_reader(log))}
    )
    unchanged_files = {"same.txt": b"aa", "blank.txt": b" ", "bad.txt": b"\xfe"}
    corpus.refresh(
        create_files_df(
            unchanged_files
            | {"short.txt": b"bb cc dd", "gone.txt": b"ee", "spoilt.txt": b"ff"}
        )
    )
    updated_df = create_files_df(
        unchanged_files | {"short.txt": b"bb", "spoilt.txt": b"\xff", "new.txt": b"gg"}
    )
    with stopping_before_commit(table):
        corpus.refresh(updated_df)
    log.news()

    corpus.refresh(updated_df)
    assert sorted(log.news()) == ["bb", "gg", "\xff"]
    chunks = collect_sorted_rows(corpus.chunks(), "path", "chunked_text", "revision")
    assert chunks == [
        ("new.txt", "gg", 2),
        ("same.txt", "aa", 1),
        ("short.txt", "bb", 2),
    ]
    assert collect_sorted_rows(corpus.failures(), "path", "revision") == [
        ("bad.txt", 1),
        ("spoilt.txt", 2),
    ]
    corpus.refresh(updated_df)
    assert log.news() == [] and table.version() == 2


def test_late_file_events_do_not_overwrite_updates_or_restore_deleted_files(
    spark, workspace
):
    def create_events_df(*rows):
        event_rows = [
            (event_id, path, event_type, timestamp_at(minute), timestamp_at(0), content)
            for event_id, path, event_type, minute, content in rows
        ]
        return create_df(spark, event_rows, "file_events")

    table = workspace.table("raw_files")
    table.replace(
        create_df(
            spark, [(path, timestamp_at(99), 3, b"old") for path in "abc"], "raw_files"
        )
    )
    newer_df = create_events_df((1, "a", "put", 5, b"new"), (2, "b", "delete", 5, None))
    late_df = create_events_df(
        (3, "a", "put", 4, b"late"),
        (4, "b", "put", 4, b"late"),
        (5, "d", "put", 1, b"added"),
    )
    for batch_df in (newer_df, late_df, newer_df):
        merge_file_events(table, batch_df)
    expected = [
        ("a", b"new", "updated"),
        ("c", b"old", None),
        ("d", b"added", "inserted"),
    ]
    assert collect_sorted_rows(table.read(), "path", "content", "origin") == expected


def test_delete_supersedes_late_changes_after_subsequent_merges(spark, workspace):
    table = workspace.table("chunks")
    seed_chunk_table(table, create_chunks_df(spark, {"a": ["one", "two"]}))
    deletes = [
        make_chunk_change_row("a", 0, "one", "delete", 5),
        make_chunk_change_row("a", 1, "two", "delete", 5),
    ]
    merge_chunk_feed(table, create_df(spark, deletes, "chunk_feed"))
    merge_chunk_feed(table, create_df(spark, [], "chunk_feed"))
    inserts = [
        make_chunk_change_row("a", 0, "late", "insert", 4),
        make_chunk_change_row("a", 1, "new", "insert", 5),
    ]
    merge_chunk_feed(table, create_df(spark, inserts, "chunk_feed"))
    assert collect_sorted_rows(
        table.read(), "chunk_pos", "chunked_text", "commit_version"
    ) == [(1, "new", 5)]
