"""Change data capture for files and chunks: deduplicate changes, apply them to tables, and derive history.

Logs may contain duplicates and arrive out of order. The *latest* change for a key is the one with the highest
`SEQUENCE_COLUMN`. It carries that sequence and a `DELETED_COLUMN` tombstone flag, ready for `Table.merge`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askframe.operators.aggregates import get_latest_records, with_running_total
from askframe.operators.chunking import CHUNK_KEY
from askframe.runtime import materialize
from askframe.sources.tables import DELETED_COLUMN, SEQUENCE_COLUMN

PREVIOUS = "_previous"

# Change types to apply, lowest precedence first: a rewrite deletes and inserts a row within one commit.
_CHANGE_TYPES = ["delete", "insert", "update_postimage"]


def split_by_arrival_time(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a log into equal `received_at` intervals, so a backfill can commit after each batch."""
    arrival = F.col("received_at")
    first, last = (
        seconds or 0
        for seconds in log.agg(
            *map(F.unix_seconds, (F.min(arrival), F.max(arrival)))
        ).first()
    )
    bounds = [
        F.timestamp_seconds(F.lit(first + (last + 1 - first) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        log.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(bounds)
    ]


def get_latest_file_events(events: DataFrame) -> DataFrame:
    """Return the latest `put` or `delete` event per path, ordered by `event_time`, then `event_id`."""
    changes = events.filter(F.col("event_type").isin("put", "delete")).select(
        "path",
        "event_id",
        F.col("event_time").alias("modification_time"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
        (F.col("event_type") == "delete").alias(DELETED_COLUMN),
        F.struct("event_time", "event_id").alias(SEQUENCE_COLUMN),
    )
    return get_latest_records(changes, ["path"], SEQUENCE_COLUMN)


def _with_sequence(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    precedence = F.array_position(F.lit(_CHANGE_TYPES), F.col("change_type"))
    return feed.filter(F.col("change_type").isin(_CHANGE_TYPES)).select(
        *CHUNK_KEY,
        *columns,
        "commit_version",
        (F.col("change_type") == "delete").alias(DELETED_COLUMN),
        F.struct("commit_version", precedence.alias("strength")).alias(SEQUENCE_COLUMN),
    )


def get_latest_chunk_changes(
    feed: DataFrame, columns: Sequence[str] = ("chunked_text", "chunk_id")
) -> DataFrame:
    """Return the latest change per chunk key with the given `columns`, by `commit_version`, then type precedence."""
    return get_latest_records(_with_sequence(feed, columns), CHUNK_KEY, SEQUENCE_COLUMN)


def filter_newer_changes(
    changes: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Filter the latest changes to those newer than the `target` row or tombstone, dropping late and replayed ones.

    A row without a sequence is treated as older than any change. The `previous` columns of a replaced row are added
    as a struct.
    """
    key = list(key)
    defaults = {
        DELETED_COLUMN: F.lit(False),
        SEQUENCE_COLUMN: F.lit(None).cast(changes.schema[SEQUENCE_COLUMN].dataType),
    }
    target = target.withColumns(
        {name: value for name, value in defaults.items() if name not in target.columns}
    )
    preimage = (
        [
            F.when(~F.col(DELETED_COLUMN).eqNullSafe(True), F.struct(*previous)).alias(
                PREVIOUS
            )
        ]
        if previous
        else []
    )
    existing = target.select(
        *key, F.col(SEQUENCE_COLUMN).alias("_rival"), *preimage
    ).join(changes.select(key), key, "left_semi")
    is_newer = F.col("_rival").isNull() | (F.col(SEQUENCE_COLUMN) > F.col("_rival"))
    return changes.join(existing, key, "left").filter(is_newer).drop("_rival")


def _merge_changes(target: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    changes = materialize(changes)
    unchanged = target.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(
        changes.filter(~F.col(DELETED_COLUMN)).select(target.columns)
    )


def apply_file_events(files: DataFrame, events: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the file table, preserving its columns."""
    return _merge_changes(files, get_latest_file_events(events), ["path"])


def apply_change_feed(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to the chunk table, preserving its columns. Unchanged keys are not deduplicated."""
    return _merge_changes(
        chunks,
        get_latest_chunk_changes(feed, chunks.drop(*CHUNK_KEY).columns),
        list(CHUNK_KEY),
    )


def diff_chunk_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the index keys that differ between two snapshots as `chunk_id, change_type, old_path, new_path`.

    The type is `insert`, `delete`, or `update` when only the id's smallest path changed.
    """
    combined = old.select("chunk_id", F.col("path").alias("old_path")).unionByName(
        new.select("chunk_id", F.col("path").alias("new_path")),
        allowMissingColumns=True,
    )
    paths = combined.groupBy("chunk_id").agg(
        F.min("old_path").alias("old_path"), F.min("new_path").alias("new_path")
    )
    old_path = F.col("old_path")
    new_path = F.col("new_path")
    change_type = (
        F.when(old_path.isNull(), "insert")
        .when(new_path.isNull(), "delete")
        .otherwise("update")
    )
    changed = paths.filter(~old_path.eqNullSafe(new_path))
    return changed.select(
        "chunk_id", change_type.alias("change_type"), "old_path", "new_path"
    )


def chunk_lifetimes(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per contiguous version range in which a chunk key has the same `chunk_id`.

    `chunks` is the snapshot at version 0. `from_version` is inclusive; `to_version` is exclusive, or null if current.
    """
    active_id = F.when(~F.col(DELETED_COLUMN), F.col("chunk_id")).alias("chunk_id")
    states = chunks.select(
        *CHUNK_KEY,
        "chunk_id",
        F.lit(0).cast("bigint").alias("commit_version"),
        F.lit(0),
    ).union(
        _with_sequence(feed, ["chunk_id"]).select(
            *CHUNK_KEY, active_id, "commit_version", f"{SEQUENCE_COLUMN}.strength"
        )
    )
    states = states.toDF(*CHUNK_KEY, "chunk_id", "from_version", "strength")
    # Deduplicate to at most one row per chunk key and commit.
    states = get_latest_records(states, [*CHUNK_KEY, "from_version"], "strength")

    history_window = Window.partitionBy(*CHUNK_KEY).orderBy("from_version")
    return (
        states.withColumn("before", F.lag("chunk_id").over(history_window))
        .filter(~F.col("before").eqNullSafe(F.col("chunk_id")))
        .withColumn("to_version", F.lead("from_version").over(history_window))
        .filter(F.col("chunk_id").isNotNull())
        .select(*CHUNK_KEY, "from_version", "to_version", "chunk_id")
    )


def index_churn(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute distinct `feed_rows`, `ids_added`, `ids_removed` and the resulting `index_size` per `commit_version`.

    An id stays in the index while any chunk key references it, so renames and no-op rewrites cause no churn.
    """
    boundaries = F.array(
        F.struct(F.col("from_version").alias("commit_version"), F.lit(1).alias("step")),
        F.struct(F.col("to_version").alias("commit_version"), F.lit(-1).alias("step")),
    )
    deltas = (
        chunk_lifetimes(chunks, feed)
        .select("chunk_id", F.inline(boundaries))
        .filter(F.col("commit_version").isNotNull())
        .groupBy("chunk_id", "commit_version")
        .agg(F.sum("step").alias("step"))
    )
    refcounts = deltas.withColumn(
        "after",
        F.sum("step").over(Window.partitionBy("chunk_id").orderBy("commit_version")),
    )
    is_present = F.col("after") > 0
    was_present = F.col("after") > F.col("step")
    events = refcounts.select(
        "commit_version",
        (is_present & ~was_present).alias("added"),
        (was_present & ~is_present).alias("removed"),
    )
    feed_rows = (
        feed.select("commit_version", "change_type", *CHUNK_KEY)
        .distinct()
        .drop(*CHUNK_KEY)
    )
    commits = (
        events.unionByName(feed_rows, allowMissingColumns=True)
        .groupBy("commit_version")
        .agg(
            F.count("change_type").alias("feed_rows"),
            F.count_if("added").alias("ids_added"),
            F.count_if("removed").alias("ids_removed"),
        )
        .withColumn("growth", F.col("ids_added") - F.col("ids_removed"))
    )
    commit_stats = with_running_total(
        commits, ["commit_version"], "growth", "index_size"
    )
    return commit_stats.filter(F.col("feed_rows") > 0).drop("growth")
