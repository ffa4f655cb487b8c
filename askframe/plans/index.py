"""The persisted vector index: one entry per `chunk_id`, all from the embedder recorded in the table properties.

An entry's `embedded_in` is the table version for which its vector was computed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.models.embedders import DEFAULT_EMBEDDER, Embedder
from askframe.operators.changes import diff_chunk_snapshots
from askframe.operators.chunking import deduplicate_chunks
from askframe.operators.embedding import Index, build_index_entries
from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.runtime import iter_slices, materialize_with_metrics
from askframe.sources.tables import Table

log = logging.getLogger(__name__)


class EmbedderMismatchError(ValueError):
    """The index was built with a different embedder, so its vectors are not comparable with new ones."""


@dataclass(frozen=True)
class SyncReport:
    """Counts of the entries that a sync inserted, updated with a new path, and deleted."""

    inserted: int
    updated: int
    deleted: int


def build_index(
    table: Table, chunks: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> bool:
    """Embed the deduplicated chunks into a new index. Return False without writing if a complete index exists."""
    if table.exists():
        log.info("the index at %s exists already", table.location)
        return False
    table.replace(
        _build_new_entries(table, deduplicate_chunks(chunks), embedder),
        {"model_id": embedder.model_id},
    )
    return True


def open_index(table: Table, embedder: Embedder = DEFAULT_EMBEDDER) -> Index:
    """Load the index for searching. Raise `EmbedderMismatchError` if it was built with a different embedder."""
    version = table.version()
    entries = table.read()
    model_id = table.properties().get("model_id")
    if model_id != embedder.model_id:
        raise EmbedderMismatchError(
            f"the index at {table.location} was made by {model_id}, not by {embedder.model_id}"
        )
    return Index(entries, embedder, version)


def sync_index(
    table: Table, chunks: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> SyncReport:
    """Sync the index with the chunk table. Only ids and paths are compared, and only new ids are embedded.

    `chunks` is read twice, once for its ids and once for the new texts, so it should be cheap to read.
    """
    return apply_index_changes(
        table,
        diff_chunk_snapshots(open_index(table, embedder).entries, chunks),
        chunks,
        embedder,
    )


def apply_index_changes(
    table: Table, changes: DataFrame, chunks: DataFrame, embedder: Embedder
) -> SyncReport:
    """Atomically merge `diff_chunk_snapshots` output into the index. `chunks` must contain the inserted ids' texts."""
    entries = open_index(table, embedder).entries
    change_types = {"inserted": "insert", "updated": "update", "deleted": "delete"}
    filters = {
        name: F.col("change_type") == change_type
        for name, change_type in change_types.items()
    }
    diff = MaterializedFrame(
        changes.drop("old_path"),
        **{name: F.count_if(cond) for name, cond in filters.items()},
    )
    if diff.count:
        inserted, updated, deleted = (
            diff.rows.filter(cond).select("chunk_id", F.col("new_path").alias("path"))
            for cond in filters.values()
        )
        new_chunks = skew_join(
            chunks.select("chunk_id", "chunked_text"),
            diff.join_side(inserted),
            "chunk_id",
        )
        upserts = _build_new_entries(table, deduplicate_chunks(new_chunks), embedder)
        if diff.totals["updated"]:
            upserts = upserts.unionByName(
                entries.drop("path").join(diff.join_side(updated), "chunk_id")
            )
        table.merge(upserts, removed=deleted)
    report = SyncReport(**diff.totals)
    log.info("synced the index at %s: %s", table.location, report)
    return report


def embed_missing(
    table: Table,
    chunks: DataFrame,
    embedder: Embedder,
    error_table: Table,
    parallelism: int | None = None,
    chunks_per_save: int = 2_000_000,
) -> int:
    """Backfill chunks missing from the index using an expensive embedder, and return the number that failed.

    Vectors are saved after every batch, so an interrupted run loses at most one batch of paid calls. Chunks that still
    fail after retries are written to `error_table` with their message, stay unindexed, and are retried on the next run.
    """
    pending = deduplicate_chunks(chunks)
    if table.exists():
        pending = pending.join(
            open_index(table, embedder).entries.select("chunk_id"),
            "chunk_id",
            "left_anti",
        )
    else:
        build_index(table, chunks.limit(0), embedder)
    error_table.replace(
        pending.select("chunk_id", "path", F.lit("").alias("error")).limit(0)
    )

    num_failed = 0
    for batch in iter_slices(pending, "chunk_id", chunks_per_save):
        batch = batch.repartition(
            parallelism or table.spark.sparkContext.defaultParallelism
        )
        entries, metrics = materialize_with_metrics(
            _build_new_entries(table, batch, embedder, True), failed=F.count("error")
        )
        table.append(entries.filter(F.col("error").isNull()).drop("error"))
        if metrics["failed"]:
            error_table.append(
                entries.filter(F.col("error").isNotNull()).select(
                    "chunk_id", "path", "error"
                )
            )
        num_failed += metrics["failed"]
    log.log(
        logging.WARNING if num_failed else logging.INFO,
        "%d chunks could not be embedded",
        num_failed,
    )
    return num_failed


def _build_new_entries(
    table: Table, chunks: DataFrame, embedder: Embedder, keep_failures: bool = False
) -> DataFrame:
    return build_index_entries(chunks, embedder, keep_failures).withColumn(
        "embedded_in", F.lit(table.version() + 1)
    )
