"""Build an approximate nearest-neighbour graph by inner product using NN-descent (Dong et al., WWW 2011).

Every node starts with random links. Each pass joins the nodes to the neighbourhoods they belong to, where a
neighbourhood is one node's forward and reverse neighbours. Members of a neighbourhood are compared pairwise, and each
keeps its best candidates. Neighbourhood size is bounded, so a pass is linear in the number of nodes.

Large graphs are partitioned into segments of bounded size, with no links between segments. The number of passes
therefore does not grow with the table, and a search can traverse a whole segment within one task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.batches import map_batches, rows_to_binary, to_lists
from askframe.llm.frames import (
    checkpoint,
    checkpoint_with_metrics,
    iter_sorted_groups,
    with_exclusive_prefix_sum,
)
from askframe.llm.texts import text_bytes
from askframe.operators.joins import skew_join
from askframe.operators.matching import top_k_per_key

# A link packs a quantized cost (high bits) and a node id (low bits) into one integer, so the best links sort first.
_NODE_BITS = 40
_NODE_MASK = (1 << _NODE_BITS) - 1
_UNSCORED = np.iinfo(np.int64).max & ~_NODE_MASK
_NODES_PER_SHARD = 4096
_NODES_PER_SEGMENT = 65_536
_CANDIDATES_PER_NEIGHBOURHOOD = 6
_NEIGHBOURHOODS_PER_BATCH = 512

_log = logging.getLogger(__name__)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one `vec_id, embedding` per id, dropping null ids and null, all-zero or non-finite vectors.

    Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix, truncating or zero-padding each to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def shard_count(spark: SparkSession, nodes: int) -> int:
    """Return the partition count for a graph, sized by node count to avoid over-partitioning its many passes."""
    return max(
        math.ceil(nodes / _NODES_PER_SHARD), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class NeighbourGraph:
    """Graph tables in shared storage, with one node per distinct vector, numbered from 0 by minimum `vec_id`.

    `vectors` has `node, embedding`, `edges` has `node, neighbours`, and `members` has `node, vec_id` for every id.
    A node's segment is its node id modulo `segments`.
    """

    vectors: DataFrame
    edges: DataFrame
    members: DataFrame
    size: int
    width: int
    segments: int


def build_graph(
    vectors: DataFrame, degree: int = 24, tolerance: float = 0.2, max_passes: int = 16
) -> NeighbourGraph:
    """Build a neighbour graph over all vectors that pass `select_valid_vectors`.

    Shorter vectors are zero-padded, and the graph is empty if there are no valid vectors. Each node searches its
    segment for its `degree` nearest neighbours, until the fraction of links replaced in a pass is at most `tolerance`.
    The final graph also includes the best reverse links and a ring through each segment, so every node is reachable.
    """
    valid_vectors = checkpoint(select_valid_vectors(vectors))
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.lit(1).alias("one")
    )
    indexed = with_exclusive_prefix_sum(
        distinct_vectors, ["vec_id"], "one", "node"
    ).select("node", "embedding")
    nodes, metrics = checkpoint_with_metrics(
        indexed, size=F.count("*"), width=F.max(F.size("embedding"))
    )
    size, width = metrics["size"], metrics["width"]
    num_partitions = shard_count(vectors.sparkSession, size)
    num_segments = max(math.ceil(size / _NODES_PER_SEGMENT), 1)
    nodes = checkpoint(nodes.coalesce(num_partitions))

    state = checkpoint(
        _with_random_links(_quantize(nodes, width), size, num_segments, degree)
    )
    for pass_number in range(1, max_passes + 1):
        candidates = _find_candidate_links(
            _build_neighbourhoods(state, degree, pass_number), degree, num_partitions
        )
        state, metrics = checkpoint_with_metrics(
            _merge_candidate_links(state, candidates, degree).coalesce(num_partitions),
            fresh=F.sum(F.size("fresh")),
        )
        _log.info(
            "descent pass %d replaced %d links of %d nodes",
            pass_number,
            metrics["fresh"],
            size,
        )
        if metrics["fresh"] <= tolerance * size * degree:
            break
    members = skew_join(valid_vectors, nodes.hint("merge"), "embedding").select(
        "node", "vec_id"
    )
    edges = checkpoint(
        _build_search_edges(state, size, num_segments, degree).coalesce(num_partitions)
    )
    return NeighbourGraph(nodes, edges, members, size, width, num_segments)


def _quantize(nodes: DataFrame, width: int) -> DataFrame:
    """Quantize each vector to a `scale` and an int16 `code`, so inner products are identical across neighbourhoods."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = padded_matrix(batch["embedding"], width)
            scales = np.abs(matrix).max(axis=1) / np.iinfo(np.int16).max
            codes = rows_to_binary(
                np.rint(matrix / scales[:, None]).astype(np.int16)
            ).cast(pa.binary())
            yield pa.record_batch(
                {"node": batch["node"], "scale": scales, "code": codes}
            )

    return map_batches(nodes, quantize, "node bigint, scale double, code binary")


def _ring_successor(offset: Column, size: int, num_segments: int) -> Column:
    """Return the next node in the segment's ring, skipping `offset` nodes. Only single-node segments self-loop."""
    segment = F.col("node") % num_segments
    segment_size = F.ceil((size - segment) / num_segments)
    steps = 1 + F.pmod(offset, F.greatest(segment_size - 1, F.lit(1)))
    return (F.col("node") + steps * num_segments) % (segment_size * num_segments)


def _with_random_links(
    nodes: DataFrame, size: int, num_segments: int, degree: int
) -> DataFrame:
    def random_link(link_index: Column) -> Column:
        return (
            _ring_successor(F.xxhash64("node", link_index), size, num_segments)
            + _UNSCORED
        )

    links = F.sort_array(
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(degree)), random_link))
    )
    return nodes.withColumn("links", links).withColumn("fresh", F.col("links"))


def _link_target(link: Column) -> Column:
    return link.bitwiseAND(_NODE_MASK)


def _build_neighbourhoods(state: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return one row per neighbourhood (`circle`) and member, with its quantized vector, worst link and `is_new` flag.

    Links into nodes with a high in-degree are randomly sampled in each pass, which bounds both the members per
    neighbourhood and the neighbourhoods per member.
    """
    links = state.select("node", "fresh", F.explode("links").alias("link")).select(
        "node",
        _link_target(F.col("link")).alias("target"),
        F.array_contains("fresh", F.col("link")).alias("is_new"),
    )
    sampled_links = top_k_per_key(
        links, ["target"], [F.xxhash64("node", "target", F.lit(seed))], 2 * degree
    )
    is_new_bit = F.col("is_new").cast("bigint")
    endpoints = [
        F.struct(
            F.col(member_col).alias("node"),
            (2 * F.col(neighbourhood_col) + is_new_bit).alias("seat"),
        )
        for member_col, neighbourhood_col in (("node", "target"), ("target", "node"))
    ]
    memberships = sampled_links.select(F.inline(F.array(*endpoints))).join(
        state.drop("fresh").hint("shuffle_hash"), "node"
    )
    return memberships.select(
        F.shiftright("seat", 1).alias("circle"),
        (F.col("seat") % 2 == 1).alias("is_new"),
        "node",
        "scale",
        "code",
        F.least(F.get("links", degree - 1), F.lit(_UNSCORED)).alias("worst"),
    )


def _find_candidate_links(
    neighbourhoods: DataFrame, degree: int, num_partitions: int
) -> DataFrame:
    """For each `node`, return the top candidate links (`offers`) that improve on its current worst link."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _neighbourhood_candidates(pa.concat_batches(list(group)))
            for group in iter_sorted_groups(batches, "circle")
        )
        for chunk in batched(results, _NEIGHBOURHOODS_PER_BATCH):
            nodes, counts, links = map(np.concatenate, zip(*chunk))
            yield pa.record_batch(
                {"node": nodes, "offers": to_lists(links, counts)}
            ).filter(counts > 0)

    partitioned = (
        neighbourhoods.repartition("circle")
        .coalesce(num_partitions)
        .sortWithinPartitions("circle")
    )
    candidates = map_batches(
        partitioned, compare_members, "node bigint, offers array<bigint>"
    ).repartition("node")
    top_links = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("offers")))), 1, degree
    )
    return candidates.groupBy("node").agg(top_links.alias("offers"))


def _neighbourhood_candidates(
    members: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members' node ids, the candidate count per member, and the flattened candidate links.

    Pairs in which neither member is new are skipped because they were compared in an earlier pass.
    """
    nodes, scales, worst_links = (
        members[name].to_numpy() for name in ("node", "scale", "worst")
    )
    is_new = members["is_new"].to_numpy(zero_copy_only=False)
    codes = (
        text_bytes(members["code"])[0]
        .view(np.int16)
        .reshape(len(members), -1)
        .astype(np.float64)
    )
    with np.errstate(over="ignore"):
        bits = (
            (-(codes @ codes.T) * np.outer(scales, scales))
            .astype(np.float32)
            .view(np.int32)
        )
    # Flipping the magnitude bits of negative floats makes integer order agree with float order.
    costs = (bits ^ ((bits >> 31) & 0x7FFFFFFF)) >> (_NODE_BITS - 32)
    links = costs.astype(np.int64) << _NODE_BITS | nodes
    links[~(is_new[:, None] | is_new) | (nodes[:, None] == nodes)] = _UNSCORED
    top_links = np.sort(links, axis=1)[:, :_CANDIDATES_PER_NEIGHBOURHOOD]
    is_better = top_links < worst_links[:, None]
    return nodes, is_better.sum(axis=1), top_links[is_better]


def _merge_candidate_links(
    state: DataFrame, offers: DataFrame, degree: int
) -> DataFrame:
    top_links = F.slice(
        F.sort_array(F.array_union("links", F.coalesce("offers", F.array()))), 1, degree
    )
    merged = state.join(offers.hint("merge"), "node", "left").withColumn(
        "better", top_links
    )
    new_links = F.array_except("better", "links").alias("fresh")
    return merged.select(
        "node", "scale", "code", F.col("better").alias("links"), new_links
    )


def _build_search_edges(
    state: DataFrame, size: int, num_segments: int, degree: int
) -> DataFrame:
    links = state.select(
        F.col("node").alias("source"), F.explode("links").alias("link")
    )
    incoming = top_k_per_key(
        links.withColumn("node", _link_target(F.col("link"))),
        ["node"],
        ["link", "source"],
        2 * degree,
    )
    reverse_links = incoming.groupBy("node").agg(
        F.collect_list("source").alias("sources")
    )
    ring = F.array(_ring_successor(F.lit(0), size, num_segments))
    neighbours = F.array_distinct(
        F.concat(
            F.transform("links", _link_target), F.coalesce("sources", F.array()), ring
        )
    )
    return state.join(reverse_links.hint("merge"), "node", "left").select(
        "node", neighbours.alias("neighbours")
    )
