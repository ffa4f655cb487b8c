"""Streaming jobs for the document library: chunk uploaded files and apply chunk changes to the index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askframe.models.embedders import DEFAULT_EMBEDDER, Embedder
from askframe.operators.changes import (
    PREVIOUS,
    diff_chunk_snapshots,
    get_latest_chunk_changes,
    filter_newer_changes,
)
from askframe.operators.chunking import CHUNK_KEY
from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.plans.index import apply_index_changes, build_index
from askframe.plans.upkeep import TrackedCorpus, seed_chunk_table
from askframe.sources.tables import DELETED_COLUMN, Table
from askframe.streaming.runs import run_micro_batches


def ingest_file_events(
    events: DataFrame,
    corpus: TrackedCorpus,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse and chunk files as they are uploaded, using the latest event per path regardless of arrival order."""
    return run_micro_batches(events, corpus.apply_events, checkpoint, interval)


@dataclass(frozen=True)
class IndexFeedConsumer:
    """Keeps a persisted `index` in sync with the chunk table's change feed.

    The `places` table stores the chunk ID and last applied change for each `path, chunk_pos`, without the text. It is
    used to detect out-of-order changes and to keep a chunk ID indexed while any position still references it.
    """

    index: Table
    places: Table
    embedder: Embedder = DEFAULT_EMBEDDER

    def start_from(self, chunks: DataFrame) -> None:
        """Bootstrap the index from the feed's initial snapshot, unless it is already initialized."""
        build_index(self.index, chunks, self.embedder)
        if not self.places.exists():
            seed_chunk_table(self.places, chunks.select(*CHUNK_KEY, "chunk_id"))

    def refresh(
        self, feed: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Apply the changes that arrived in the `feed` stream since the last run."""
        return run_micro_batches(feed, self.apply, checkpoint, interval)

    def apply(self, feed: DataFrame) -> None:
        """Apply one batch of changes.

        The index is committed before `places`. If the job stops between the two commits, the replayed changes still
        count as new, but the index already reflects them, so nothing is embedded twice.
        """
        newer_changes = filter_newer_changes(
            get_latest_chunk_changes(feed),
            self.places.read_with_removals(),
            CHUNK_KEY,
            ["chunk_id"],
        )
        batch = MaterializedFrame(
            newer_changes.withColumn(PREVIOUS, F.col(PREVIOUS)["chunk_id"]),
            [*CHUNK_KEY, "chunk_id", PREVIOUS],
        )
        if not batch.count:
            return
        changes = batch.rows
        upserts = changes.filter(~F.col(DELETED_COLUMN))
        new_and_previous_ids = F.explode(F.array_compact(F.array("chunk_id", PREVIOUS)))
        affected_ids = batch.join_side(
            changes.select(new_and_previous_ids.alias("chunk_id")).distinct()
        )

        unchanged = self.places.read().join(
            batch.join_side(changes.select(*CHUNK_KEY)), list(CHUNK_KEY), "left_anti"
        )
        remaining_references = skew_join(
            unchanged.select("chunk_id", "path"), affected_ids, "chunk_id", "left_semi"
        )
        indexed_chunks = self.index.read().join(affected_ids, "chunk_id", "left_semi")
        index_diff = diff_chunk_snapshots(
            indexed_chunks,
            remaining_references.unionByName(upserts.select("chunk_id", "path")),
        )

        apply_index_changes(self.index, index_diff, upserts, self.embedder)
        self.places.merge(changes.drop("chunked_text", PREVIOUS))
