"""Batch greedy beam search over a nearest-neighbour graph.

Every graph segment is paired with all queries. A task loads one segment at a time and streams a shard of the queries
through it. Each query keeps a beam of the best nodes visited and expands the best unexpanded ones until none remain.
The task emits only each query's top results, and a window function merges them across segments. Neither the graph nor
the full query table is broadcast or collected.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import (
    broadcast_bounded,
    to_contiguous_array,
    map_batches,
    to_matrix,
)
from askframe.llm.frames import checkpoint, checkpoint_with_metrics, iter_sorted_groups
from askframe.llm.neighbour_graph import (
    NeighbourGraph,
    padded_matrix,
    select_valid_vectors,
)
from askframe.operators.joins import skew_join
from askframe.operators.matching import top_k_per_key
from askframe.runtime import TASKS_PER_CORE

_ENTRY_POINTS = 8
_MIN_QUERIES_PER_TILE = 256
_MAX_QUERIES_PER_TILE = 16_384
_MAX_TASKS = 2**16
# Cost is the negated inner product, so an ascending sort puts the nearest node first.
_RESULT_SCHEMA = "query bigint, node bigint, cost double"

_log = logging.getLogger(__name__)


class GraphSearchResult(NamedTuple):
    """The search `hits`, the `recall` measured against brute force, and the final `beam` width."""

    hits: DataFrame
    recall: float
    beam: int


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 320,
    min_recall: float = 0.92,
    trial_queries: int = 256,
) -> GraphSearchResult:
    """Find each query's approximate top-k neighbours by inner product, as `query_id, rank, vec_id, score`.

    `queries` (`vec_id, embedding`) is filtered with `select_valid_vectors`, and duplicate vectors are searched once.
    A query never matches its own id, and ties go to the smaller id. Scores are exact in double precision.

    Recall is measured against brute force on a sample of `trial_queries` queries. The beam width is doubled until the
    sample reaches `min_recall`, then used for all queries. The beam is divided among the segments, and the search is
    exact when the beam is as wide as the graph.
    """
    valid_queries = checkpoint(select_valid_vectors(queries))
    deduplicated = valid_queries.groupBy("embedding").agg(
        F.min("vec_id").cast("bigint").alias("query")
    )
    unique_queries, query_metrics = checkpoint_with_metrics(
        deduplicated, count=F.count("*")
    )
    # Fetch one extra neighbour, since the results may include the query's own id.
    fetch_k = k + 1
    seeded_queries = checkpoint(_with_entry_points(graph, unique_queries))
    sample, sample_metrics = checkpoint_with_metrics(
        seeded_queries.orderBy(F.xxhash64("query")).limit(trial_queries),
        count=F.count("*"),
    )
    thresholds = checkpoint(_brute_force_thresholds(graph, sample, fetch_k))

    beam = max(beam, fetch_k * graph.segments)
    while True:
        nearest_nodes = checkpoint(
            _find_nearest_nodes(graph, sample, sample_metrics["count"], beam, fetch_k)
        )
        recall = _recall(nearest_nodes, thresholds)
        _log.info("a beam of %d reached a recall of %.3f", beam, recall)
        if recall >= min_recall or beam >= graph.size:
            break
        beam *= 2
    if sample_metrics["count"] < query_metrics["count"]:
        nearest_nodes = checkpoint(
            _find_nearest_nodes(
                graph, seeded_queries, query_metrics["count"], beam, fetch_k
            )
        )

    # Of the ids that share a vector, only the `fetch_k` smallest can appear in any result.
    members = (
        top_k_per_key(graph.members, ["node"], ["vec_id"], fetch_k)
        .drop("rank")
        .hint("merge")
    )
    candidates = skew_join(nearest_nodes, members, "node")
    neighbours = (
        top_k_per_key(candidates, ["query"], ["cost", "vec_id"], fetch_k)
        .drop("rank")
        .hint("merge")
    )
    query_mapping = skew_join(
        valid_queries.withColumnRenamed("vec_id", "query_id"),
        unique_queries.hint("merge"),
        "embedding",
    )
    hits = skew_join(query_mapping.drop("embedding"), neighbours, "query").filter(
        F.col("vec_id") != F.col("query_id")
    )
    ranked = top_k_per_key(hits, ["query_id"], ["cost", "vec_id"], k)
    return GraphSearchResult(
        ranked.select(
            "query_id", "rank", "vec_id", (0.0 - F.col("cost")).alias("score")
        ),
        recall,
        beam,
    )


def _with_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Add each query's entry points: pseudorandom nodes (`draws`) and the node with its vector (`own`, -1 if none)."""
    random_nodes = [
        F.pmod(F.xxhash64("query", F.lit(seed)), F.lit(max(graph.size, 1)))
        for seed in range(_ENTRY_POINTS)
    ]
    joined = queries.join(graph.vectors.hint("merge"), "embedding", "left")
    own_node = F.coalesce("node", F.lit(-1))
    return joined.select(
        "query",
        "embedding",
        own_node.alias("own"),
        F.array(*random_nodes).alias("draws"),
    )


def _find_nearest_nodes(
    graph: NeighbourGraph, queries: DataFrame, num_queries: int, beam: int, k: int
) -> DataFrame:
    """Return `query, node, cost` for the top `k` nodes found for each query across all segments.

    Work is partitioned into tiles, each pairing one graph segment with one query shard.
    """
    num_segments, width = graph.segments, graph.width
    target_shards = math.ceil(
        TASKS_PER_CORE
        * queries.sparkSession.sparkContext.defaultParallelism
        / num_segments
    )
    num_shards = max(
        min(target_shards, num_queries // _MIN_QUERIES_PER_TILE),
        math.ceil(num_queries / _MAX_QUERIES_PER_TILE),
        1,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            groups = iter_sorted_groups(tile, "turn")
            segment = _Segment(pa.Table.from_batches(next(groups)), num_segments, width)
            for query_batch in next(groups, ()):
                yield segment.search(query_batch, math.ceil(beam / num_segments), k)

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    if not graph.size:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    nodes = graph.vectors.join(graph.edges.hint("merge"), "node")
    node_rows = nodes.withColumns(
        {
            "segment": F.col("node") % num_segments,
            "share": explode_range(num_shards),
            "turn": F.lit(0),
        }
    )
    query_shard = F.pmod(F.xxhash64("query"), F.lit(num_shards))
    query_rows = queries.withColumns(
        {"segment": explode_range(num_segments), "share": query_shard, "turn": F.lit(1)}
    )
    tile_id = (F.col("segment") * num_shards + F.col("share")).cast("int")
    combined = (
        node_rows.unionByName(query_rows, allowMissingColumns=True)
        .withColumn("tile", tile_id)
        .drop("segment", "share")
    )
    tiles = combined.repartitionById(min(num_segments * num_shards, _MAX_TASKS), "tile")
    candidates = map_batches(
        tiles.sortWithinPartitions("tile", "turn", "node"),
        search_partition,
        _RESULT_SCHEMA,
    )
    return top_k_per_key(candidates, ["query"], ["cost", "node"], k).drop("rank")


class _Segment:
    """An in-memory graph segment, sorted by node id. Edges are stored as indices into that order."""

    def __init__(self, rows: pa.Table, num_segments: int, width: int):
        self.segments = num_segments
        self.nodes = rows["node"].to_numpy()
        self.vectors = padded_matrix(to_contiguous_array(rows["embedding"]), width)
        neighbours = to_contiguous_array(rows["neighbours"])
        degrees = neighbours.value_lengths().to_numpy()
        # Pad the adjacency lists with self-loops, which never reach an unvisited node.
        self.edges = np.repeat(
            np.arange(len(rows), dtype=np.int32)[:, None], degrees.max(), axis=1
        )
        self.edges[np.arange(degrees.max()) < degrees[:, None]] = (
            neighbours.flatten().to_numpy() // num_segments
        )

    def search(self, queries: pa.RecordBatch, beam: int, k: int) -> pa.RecordBatch:
        own_nodes = queries["own"].to_numpy()
        random_nodes = to_matrix(queries["draws"])
        in_segment = (own_nodes >= 0) & (own_nodes % self.segments == self.nodes[0])
        entry_points = (
            np.column_stack(
                [np.where(in_segment, own_nodes, random_nodes[:, 0]), random_nodes]
            )
            // self.segments
            % len(self.nodes)
        )
        vectors = padded_matrix(queries["embedding"], self.vectors.shape[1])
        indices, costs = zip(
            *(
                self._walk(vector, start, beam, k)
                for vector, start in zip(vectors, entry_points)
            )
        )
        query_ids = np.repeat(queries["query"].to_numpy(), list(map(len, indices)))
        nodes = self.nodes[np.concatenate(indices)]
        return pa.record_batch(
            {"query": query_ids, "node": nodes, "cost": np.concatenate(costs)}
        )

    def _walk(
        self, vector: np.ndarray, candidates: np.ndarray, beam: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, expanding up to half the beam per step, and return the top `k` node indices and costs."""
        is_unvisited = np.ones(len(self.nodes), bool)
        indices = np.zeros(0, np.int64)
        costs = np.zeros(0)
        is_open = np.zeros(0, bool)
        while len(candidates):
            new_indices = np.sort(candidates[is_unvisited[candidates]])
            new_indices = np.concatenate(
                [new_indices[:1], new_indices[1:][new_indices[1:] != new_indices[:-1]]]
            )
            is_unvisited[new_indices] = False
            indices = np.concatenate([indices, new_indices])
            costs = np.concatenate(
                [
                    costs,
                    -np.einsum(
                        "ij,j->i", self.vectors.take(new_indices, axis=0), vector
                    ),
                ]
            )
            is_open = np.concatenate([is_open, np.ones(len(new_indices), bool)])

            cutoff_index = min(beam, len(costs)) - 1
            selected = np.flatnonzero(
                ~(costs > np.partition(costs, cutoff_index)[cutoff_index])
            )
            selected = selected[np.lexsort((indices[selected], costs[selected]))[:beam]]
            indices = indices[selected]
            costs = costs[selected]
            is_open = is_open[selected]
            frontier = np.flatnonzero(is_open)[: math.ceil(beam / 2)]
            is_open[frontier] = False
            candidates = self.edges[indices[frontier]].ravel()
        return indices[:k].copy(), costs[:k].copy()


def _brute_force_thresholds(
    graph: NeighbourGraph, sample: DataFrame, k: int
) -> DataFrame:
    """Return the size (`wanted`) and highest cost (`limit`) of the exact top `k` for each query in a bounded sample."""
    query_table, width = sample.toArrow(), graph.width
    matrix = padded_matrix(to_contiguous_array(query_table["embedding"]), width)
    query_ids = query_table["query"].to_numpy()
    broadcast_matrix = broadcast_bounded(matrix, matrix.nbytes)

    def compute_lowest_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best_costs = np.zeros((len(query_ids), 0))
        for batch in batches:
            best_costs = np.sort(
                np.hstack(
                    [
                        best_costs,
                        -broadcast_matrix.value
                        @ padded_matrix(batch["embedding"], width).T,
                    ]
                )
            )[:, :k]
        yield pa.record_batch(
            {
                "query": np.repeat(query_ids, best_costs.shape[1]),
                "cost": best_costs.ravel(),
            }
        )

    costs = map_batches(
        graph.vectors, compute_lowest_costs, "query bigint, cost double"
    )
    nearest = top_k_per_key(costs, ["query"], ["cost"], k)
    return nearest.groupBy("query").agg(
        F.max("rank").alias("wanted"), F.max("cost").alias("limit")
    )


def _recall(results: DataFrame, thresholds: DataFrame) -> float:
    """Return the fraction of true nearest nodes found, discounting each query's first hit (usually a self-match)."""
    max_cost = F.col("limit") + 1e-12 * F.abs("limit")
    by_query = results.join(F.broadcast(thresholds), "query").groupBy("query", "wanted")
    hit_counts = by_query.agg(F.count_if(F.col("cost") <= max_cost).alias("right"))
    missed, expected = hit_counts.agg(
        F.sum(F.col("wanted") - F.col("right")), F.sum(F.col("wanted") - 1)
    ).first()
    return max(0.0, 1 - missed / expected) if expected else 1.0
