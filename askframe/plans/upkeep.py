"""Incremental maintenance of file and chunk tables, with cost proportional to the changes rather than table size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.status import succeeded
from askframe.operators.changes import (
    PREVIOUS,
    get_latest_chunk_changes,
    get_latest_file_events,
    filter_newer_changes,
)
from askframe.operators.chunking import (
    CHUNK_KEY,
    CHUNKER_STATUS,
    Splitter,
    explode_chunks,
)
from askframe.operators.joins import MaterializedFrame
from askframe.operators.parsing import Extractor, extract_pages, filter_source_files
from askframe.sources.tables import DELETED_COLUMN, SEQUENCE_COLUMN, Table


def merge_file_events(raw_files: Table, events: DataFrame) -> None:
    """Merge upload and delete events into the raw file table. Stale, duplicate and replayed events are ignored.

    Each uploaded row records its `origin`: `updated` if it replaced a stored file, otherwise `inserted`.
    """
    stored = raw_files.read_with_removals(near=events)
    changes = filter_newer_changes(
        get_latest_file_events(events), stored, ["path"], previous=["path"]
    )
    origin = F.when(F.col(PREVIOUS).isNull(), "inserted").otherwise("updated")
    raw_files.merge(changes.withColumn("origin", origin).drop(PREVIOUS, "event_id"))


def seed_chunk_table(table: Table, chunks: DataFrame) -> None:
    """Save a snapshot as version 0 of a table that a change feed will be merged into."""
    table.replace(
        chunks.dropDuplicates(list(CHUNK_KEY)).withColumn(
            "commit_version", F.lit(0).cast("bigint")
        )
    )


def merge_chunk_feed(chunks: Table, feed: DataFrame) -> None:
    """Merge a row-level change feed into the chunk table. Stale, duplicate and replayed changes are ignored."""
    chunks.merge(
        filter_newer_changes(
            get_latest_chunk_changes(feed),
            chunks.read_with_removals(near=feed),
            CHUNK_KEY,
        )
    )


@dataclass(frozen=True)
class TrackedCorpus:
    """A chunk table, keyed by `path`, that tracks which version of each file its rows were derived from.

    A file without chunks keeps one status row with a null `chunk_pos`. Chunks, failures and processing state are
    therefore committed atomically, so an interrupted run cannot leave them inconsistent.
    """

    table: Table
    splitter: Splitter
    formats: Mapping[str, Extractor]

    def chunks(self) -> DataFrame:
        """Return the chunk rows. `revision` is the table version in which they were created."""
        return (
            self.table.read()
            .filter(F.col("chunk_pos").isNotNull())
            .drop("status", "digest")
        )

    def failures(self) -> DataFrame:
        """Return the files whose current content failed parsing or splitting, with the reason in `status`."""
        return (
            self.table.read()
            .filter(~succeeded("status"))
            .select("path", "status", "revision")
        )

    def refresh(self, files: DataFrame) -> None:
        """Sync the table with the given files, parsing and splitting only those with new or changed content."""
        files = filter_source_files(files, self.formats).select(
            "path", "content", _digest().alias("digest")
        )
        if not self.table.exists():
            self.table.replace(self._chunk_rows(files))
            return

        stored_digests = _select_first_row_per_file(self.table.read()).select(
            "path", F.col("digest").alias("known")
        )
        joined = files.select("path", "digest").join(stored_digests, "path", "full")
        changed_paths = MaterializedFrame(
            joined.filter(~F.col("digest").eqNullSafe(F.col("known"))).select("path")
        )
        if changed_paths.count:
            changed_files = files.join(changed_paths.join_side(), "path", "left_semi")
            self.table.merge(
                self._chunk_rows(changed_files), removed=changed_paths.rows
            )

    def apply_events(self, events: DataFrame) -> None:
        """Apply the upload and delete events that are newer than each file's stored state."""
        changes = get_latest_file_events(filter_source_files(events, self.formats))
        if self.table.exists():
            changes = filter_newer_changes(
                changes,
                _select_first_row_per_file(self.table.read_with_removals(near=events)),
                ["path"],
            )
        content = F.when(~F.col(DELETED_COLUMN), F.col("content")).alias("content")
        files = changes.select(
            "path",
            "event_id",
            content,
            _digest().alias("digest"),
            DELETED_COLUMN,
            SEQUENCE_COLUMN,
        )
        self.table.merge(self._chunk_rows(files))

    def _chunk_rows(self, files: DataFrame) -> DataFrame:
        chunked = extract_pages(files, self.formats).withColumn(
            "chunked", self.splitter.split_pages("pages")
        )
        status = F.when(succeeded("parser_status"), F.col(CHUNKER_STATUS)).otherwise(
            F.col("parser_status")
        )
        with_metadata = chunked.withColumns(
            {"status": status, "revision": F.lit(self.table.version() + 1)}
        )
        return explode_chunks(
            with_metadata.drop("pages", "parser_status"), keep_chunkless=True
        )


def _digest() -> Column:
    return F.coalesce(F.sha2("content", 256), F.lit("unreadable"))


def _select_first_row_per_file(df: DataFrame) -> DataFrame:
    return df.filter(F.col("chunk_pos").isNull() | (F.col("chunk_pos") == 0))
