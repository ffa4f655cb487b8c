"""Partition two join sides that are too large to broadcast into tiles that each fit in one scoring task.

Queries search only some item groups. Groups are hashed into bins, both sides of a bin are split into size-bounded
parts, and each query part is paired with each item part. Most bins are one tile; skewed groups produce more parts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.ranking import GROUP, GROUPS
from askframe.operators.joins import MaterializedFrame, estimate_row_bytes, skew_join
from askframe.runtime import get_task_bytes

TILE_KEY = ["task", "bin", "tile"]

_SIDES = ("query", "item")
# Above this many tiles, tasks process multiple tiles sequentially.
_MAX_TASKS = 2**16


class TileLayout(NamedTuple):
    """Both join sides, annotated with each row's `bin` and that bin's `query_parts` and `item_parts`, plus totals.

    `size` is the estimated total size of all tiles in bytes, including replicated rows.
    """

    queries: DataFrame
    items: DataFrame
    bins: int
    tiles: int
    size: int


def to_tiles(
    layout: TileLayout, query_key: Sequence[str], item_key: Sequence[str]
) -> DataFrame:
    """Return rows of `TILE_KEY` and either a `query` or an `item` struct, partitioned for grouping by that key."""
    tiles = _replicate_across_tiles(
        layout.queries, query_key, "query", "item"
    ).unionByName(
        _replicate_across_tiles(layout.items, item_key, "item", "query"),
        allowMissingColumns=True,
    )
    # Assign tiles round-robin. They are few and large, so hash partitioning would skew the task load.
    num_tasks = min(max(layout.tiles, 1), _MAX_TASKS)
    task_id = (F.col("tile") * layout.bins + F.col("bin")) % num_tasks
    return tiles.withColumn("task", task_id.cast("int")).repartitionById(
        num_tasks, "task"
    )


def _replicate_across_tiles(
    df: DataFrame, key: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Hash each row into one part of its own side and replicate it for every part of the other side."""
    own_part = F.pmod(F.xxhash64(*key), f"{side}_parts")
    other_parts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1))
    replicated = df.withColumn(f"{side}_part", own_part).withColumn(
        f"{other_side}_part", other_parts
    )
    tile_id = F.col("query_part") * F.col("item_parts") + F.col("item_part")
    payload = F.struct(*df.drop("bin", "query_parts", "item_parts").columns)
    return replicated.select("bin", tile_id.alias("tile"), payload.alias(side))


def plan_tiles_by_group(
    queries: MaterializedFrame, items: MaterializedFrame, state_bytes: int
) -> TileLayout:
    """Plan the tile layout. `state_bytes` is the task memory needed per query in addition to the query row."""
    spark = items.rows.sparkSession
    max_bytes = get_task_bytes(spark)
    # Target half-full bins so that few overflow into a second part.
    num_bins = max(
        math.ceil(2 * items.size / max_bytes), spark.sparkContext.defaultParallelism
    )

    def hash_to_bin(group: Column) -> Column:
        return F.pmod(
            F.hash(group.cast(items.rows.schema[GROUP].dataType)), F.lit(num_bins)
        )

    binned_items = items.rows.withColumn("bin", hash_to_bin(F.col(GROUP)))
    binned_queries = queries.rows.withColumn(
        "bin", F.explode(F.array_distinct(F.transform(GROUPS, hash_to_bin)))
    )
    query_bytes = F.sum(
        estimate_row_bytes(queries.rows.drop(GROUPS)) + state_bytes
    ).alias("query_bytes")
    item_bytes = F.sum(estimate_row_bytes(items.rows)).alias("item_bytes")
    bin_sizes = (
        binned_queries.groupBy("bin")
        .agg(query_bytes)
        .join(binned_items.groupBy("bin").agg(item_bytes), "bin")
    )
    bin_stats = bin_sizes.withColumns(
        {f"{side}_parts": F.ceil(F.col(f"{side}_bytes") / max_bytes) for side in _SIDES}
    )
    size = F.col("query_bytes") * F.col("item_parts") + F.col("item_bytes") * F.col(
        "query_parts"
    )
    parts = MaterializedFrame(
        bin_stats,
        tiles=F.sum(F.col("query_parts") * F.col("item_parts")),
        size=F.sum(size),
    )
    parts_by_bin = parts.join_side(parts.rows.drop("query_bytes", "item_bytes"))

    binned_queries = binned_queries.withColumn(
        GROUPS, F.filter(GROUPS, lambda g: hash_to_bin(g) == F.col("bin"))
    )
    query_side, item_side = (
        skew_join(side, parts_by_bin, "bin") for side in (binned_queries, binned_items)
    )
    return TileLayout(
        query_side, item_side, num_bins, parts.totals["tiles"], parts.totals["size"]
    )
