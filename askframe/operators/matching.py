"""Top-k similarity join used by all search operators.

Query-item pairs are scored in blocks inside each task and are never materialized as rows. Each task emits at most k
rows per query, and a single window merges the partial results. The strategy depends on the measured query size:

- Small query sets are broadcast, and the items are scanned in place without a shuffle.
- Larger query sets are deduplicated and broadcast one block at a time. The items are packed once and rescanned for
  each block. Blocks are small, so task memory does not grow with either input.
- When queries are restricted to certain item groups, a large batch is partitioned into bounded-size tiles instead.
  Skewed groups get more tiles, and duplicate items are pruned to the first k before any replication. If tiling would
  replicate the queries too many times, the block-wise broadcast is used.

All strategies are exact and return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from askframe.functions.batches import to_contiguous_array, map_batches, map_groups
from askframe.functions.packing import (
    limit_packed_batch_size,
    pack_batches,
    unpack_batches,
)
from askframe.functions.ranking import (
    CLOSENESS,
    GROUP,
    GROUPS,
    Ranking,
    partition_top_k,
)
from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.operators.tiling import TILE_KEY, plan_tiles_by_group, to_tiles
from askframe.runtime import (
    get_broadcast_bytes,
    coalesce_to_cluster_size,
    iter_slices,
    is_plain_scan,
    materialize,
    get_query_block_bytes,
    get_task_bytes,
)
from askframe.sources.tables import Table

_ITEMS_PER_BLOCK = 10_000
_MIN_BLOCK_ROWS = 32
# If the queries search at most this many groups, push an IN filter on the group down to the item scan.
_MAX_NAMED_GROUPS = 48
# Shuffling, sorting and converting one byte of row data costs about as much as rescanning this many packed bytes.
_SHUFFLE_TO_SCAN_COST_RATIO = 16


def find_top_matches(
    queries: DataFrame | MaterializedFrame,
    items: DataFrame,
    ranking: Ranking,
    key: Sequence[str] = ("question_id",),
    gather_groups: bool = False,
) -> DataFrame:
    """Return the top items per query: `key`, 1-based `rank` (unless `ranking.k` is None), item columns and `score`.

    `key` must uniquely identify a query. Both inputs should contain only the columns the ranking uses. To restrict
    a query's candidates, add a `GROUPS` array to the queries and a `GROUP` column to the items. `gather_groups` forces
    tiling even for small query sets, which helps when many small groups are spread across partitions.
    """
    key = list(key)
    query_frame = (
        queries
        if isinstance(queries, MaterializedFrame)
        else MaterializedFrame(queries)
    )
    if query_frame.count == 0:
        matches = items.sparkSession.createDataFrame(
            [], _build_match_schema(query_frame.rows, items, key, ranking)
        ).limit(0)
    elif fits_one_block(query_frame, ranking) and not gather_groups:
        matches = _scan_items(
            _broadcast_queries(query_frame.rows),
            _build_match_schema(query_frame.rows, items, key, ranking),
            items,
            key,
            ranking,
        )
    elif GROUP in items.columns and (
        gather_groups or not _fits_broadcast_limit(query_frame, ranking)
    ):
        candidates = MaterializedFrame(_without_spare_copies(items, ranking))
        tile_plan = plan_tiles_by_group(
            query_frame, candidates, _estimate_top_k_state_bytes(ranking)
        )
        if not gather_groups and _is_block_scan_cheaper(
            query_frame, candidates, ranking, tile_plan.size
        ):
            return _broadcast_search(
                query_frame,
                _range_partition_by_group(candidates, ranking),
                key,
                ranking,
            )
        tiles = to_tiles(tile_plan, key, ranking.order)
        matches = _score_tiles(
            tiles,
            _build_match_schema(query_frame.rows, items, key, ranking),
            key,
            ranking,
        )
    else:
        return _broadcast_search(query_frame, items, key, ranking)
    return _merge_partial_matches(matches, key, ranking)


def fits_one_block(queries: MaterializedFrame, ranking: Ranking) -> bool:
    """Return whether a task can process all queries in a single block."""
    return queries.count <= _estimate_rows_per_block(
        queries, _estimate_top_k_state_bytes(ranking)
    )


def _fits_broadcast_limit(queries: MaterializedFrame, ranking: Ranking) -> bool:
    return queries.size + queries.count * _estimate_top_k_state_bytes(
        ranking
    ) <= get_broadcast_bytes(queries.rows.sparkSession)


def _is_block_scan_cheaper(
    queries: MaterializedFrame,
    items: MaterializedFrame,
    ranking: Ranking,
    tile_bytes: int,
) -> bool:
    """Return whether rescanning the items for each query block is cheaper than replicating rows across tiles."""
    num_blocks = queries.count / max(
        _estimate_rows_per_block(queries, _estimate_top_k_state_bytes(ranking)),
        _MIN_BLOCK_ROWS,
    )
    replicated_bytes = (
        tile_bytes
        - queries.size
        - queries.count * _estimate_top_k_state_bytes(ranking)
        - items.size
    )
    return num_blocks * items.size < _SHUFFLE_TO_SCAN_COST_RATIO * replicated_bytes


def _estimate_rows_per_block(queries: MaterializedFrame, state_bytes: int) -> int:
    row_bytes = queries.size / max(queries.count, 1) + state_bytes
    return int(get_query_block_bytes(queries.rows.sparkSession) / max(row_bytes, 1))


def _build_match_schema(
    queries: DataFrame, items: DataFrame, key: list[str], ranking: Ranking
) -> StructType:
    fields = [queries.schema[name] for name in key] + [
        items.schema[name] for name in ranking.item_columns
    ]
    score_fields = [StructField(name, DoubleType()) for name in ("score", CLOSENESS)]
    return StructType(
        [StructField(field.name, field.dataType) for field in fields] + score_fields
    )


def _merge_partial_matches(
    matches: DataFrame, key: list[str], ranking: Ranking
) -> DataFrame:
    """Merge the per-task results into the global top k for each query."""
    if ranking.k is None:
        return matches.drop(CLOSENESS)
    order = [F.desc(CLOSENESS), *ranking.order]
    if ranking.distinct:
        matches = top_k_per_key(
            matches.repartition(*key), [*key, ranking.order[0]], order, 1
        )
    return top_k_per_key(matches, key, order, ranking.k).select(
        *key, "rank", *ranking.item_columns, "score"
    )


def top_k_per_key(
    df: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows per key with a 1-based `rank`. Spark limits each group to k rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _broadcast_queries(queries: DataFrame) -> Broadcast:
    return queries.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )


def _scan_items(
    queries: Broadcast,
    schema: StructType,
    items: DataFrame,
    key: list[str],
    ranking: Ranking,
) -> DataFrame:
    if GROUP in items.columns:
        groups = pc.unique(pc.list_flatten(queries.value[GROUPS]))
        if len(groups) <= _MAX_NAMED_GROUPS:
            items = items.filter(F.col(GROUP).isin(groups.to_pylist()))
        items = items.sortWithinPartitions(GROUP)
    return map_batches(
        coalesce_to_cluster_size(items),
        lambda batches: partition_top_k(queries.value, batches, key, ranking),
        schema,
    )


def search_query_blocks(
    queries: MaterializedFrame,
    items: DataFrame,
    key: list[str],
    ranking: Ranking,
    scan: Callable[[Broadcast, list[str], StructType], DataFrame],
    state_bytes: int,
) -> DataFrame:
    """Broadcast the distinct queries one block at a time and rank the matches `scan` finds in the packed items.

    `scan` receives the block, its key columns and the output schema (key and item columns, `score` and `CLOSENESS`).
    `state_bytes` is the memory its tasks need per query, excluding the query row itself.
    """
    spark = items.sparkSession
    # The `allowed` predicate may depend on the query key, so include the key in deduplication when it is set.
    scoring_columns = (
        queries.rows.columns if ranking.allowed else queries.rows.drop(*key).columns
    )
    digest_columns = build_digest_columns(scoring_columns)
    hashed_queries = queries.rows.withColumns(digest_columns)
    digest_key = list(digest_columns)
    distinct_queries = hashed_queries.select(
        *digest_key, *scoring_columns
    ).dropDuplicates(digest_key)
    schema = _build_match_schema(distinct_queries, items, digest_key, ranking)
    hits_table = Table.scratch(spark, "hits")
    for block in iter_slices(
        distinct_queries,
        digest_key[0],
        max(_estimate_rows_per_block(queries, state_bytes), _MIN_BLOCK_ROWS),
    ):
        block_bc = _broadcast_queries(block)
        with limit_packed_batch_size(spark):
            hits_table.append(
                _merge_partial_matches(
                    scan(block_bc, digest_key, schema), digest_key, ranking
                )
            )
        block_bc.destroy()
    return skew_join(
        hashed_queries.select(*key, *digest_key),
        hits_table.read().hint("merge"),
        digest_key,
    ).drop(*digest_key)


def _broadcast_search(
    queries: MaterializedFrame, items: DataFrame, key: list[str], ranking: Ranking
) -> DataFrame:
    """Search by broadcasting query blocks. Shuffles replicate no rows, so they scale with the sum of the input sizes."""
    packed_items = pack_batches(
        items.sortWithinPartitions(GROUP) if GROUP in items.columns else items
    )

    def scan(block: Broadcast, digest_key: list[str], schema: StructType) -> DataFrame:
        return map_batches(
            packed_items,
            lambda batches: partition_top_k(
                block.value, unpack_batches(batches), digest_key, ranking
            ),
            schema,
        )

    return search_query_blocks(
        queries, items, key, ranking, scan, _estimate_top_k_state_bytes(ranking)
    )


def _score_tiles(
    tiles: DataFrame, schema: StructType, key: list[str], ranking: Ranking
) -> DataFrame:
    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        queries, items = (
            pa.Table.from_struct_array(to_contiguous_array(tile[side].drop_null()))
            for side in ("query", "item")
        )
        if len(queries):
            yield from partition_top_k(
                queries, items.sort_by(GROUP).to_batches(_ITEMS_PER_BLOCK), key, ranking
            )

    return map_groups(tiles, TILE_KEY, score_tile, schema)


def build_digest_columns(
    columns: Sequence[str], prefix: str = "_digest"
) -> dict[str, Column]:
    """Build a two-column, 128-bit digest to use as a key in place of values that are slow to sort and compare."""
    return {f"{prefix}_{seed}": F.xxhash64(F.lit(seed), *columns) for seed in range(2)}


def _without_spare_copies(items: DataFrame, ranking: Ranking) -> DataFrame:
    """Keep the first k items with the same group and scoring values. Duplicates tie, so the rest cannot make the top k.

    Only digests and IDs are sorted to find each cutoff, since vectors can expand to ten times their stored size.
    """
    if ranking.k is None or ranking.allowed or ranking.distinct:
        return items
    digest_columns = build_digest_columns(items.drop(*ranking.item_columns).columns)
    hashed_items = (items if is_plain_scan(items) else materialize(items)).withColumns(
        digest_columns
    )
    sort_key = F.struct(*ranking.order)
    ranked = top_k_per_key(
        hashed_items.select(*digest_columns, *ranking.order),
        list(digest_columns),
        ranking.order,
        ranking.k + 1,
    )
    cutoff = F.max(F.when(F.col("rank") <= ranking.k, sort_key)).alias("_last")
    digest_stats = ranked.groupBy(*digest_columns).agg(
        cutoff, F.count("*").alias("_copies")
    )
    cutoffs = MaterializedFrame(
        digest_stats.filter(F.col("_copies") > ranking.k).drop("_copies")
    )
    joined = skew_join(hashed_items, cutoffs.join_side(), list(digest_columns), "left")
    return joined.filter(F.col("_last").isNull() | (sort_key <= F.col("_last"))).select(
        items.columns
    )


def _range_partition_by_group(items: MaterializedFrame, ranking: Ranking) -> DataFrame:
    """Range-partition items by group, targeting `get_task_bytes` per partition. A skewed group spans several."""
    spark = items.rows.sparkSession
    num_partitions = max(
        math.ceil(items.size / get_task_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return items.rows.repartitionByRange(num_partitions, GROUP, *ranking.order)


def _estimate_top_k_state_bytes(ranking: Ranking) -> int:
    """Estimate the bytes a task needs for one query's running top-k state."""
    return 64 * (ranking.k or 0)
