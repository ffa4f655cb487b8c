"""Approximate search with an inverted file (IVF) index (Jégou et al., 2011). Queries only scan their nearest cells.

Items must contain `cell_id` and otherwise only the columns the ranking uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.ranking import GROUP, GROUPS, Ranking
from askframe.functions.vectors import is_nonzero, vector_sum
from askframe.operators.aggregates import single_row_df
from askframe.operators.cells import Cells, CellTree, by_cell, learn_tree
from askframe.operators.chunking import document_chunk_ids
from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.operators.matching import find_top_matches, top_k_per_key
from askframe.operators.search import DEFAULT_HITS
from askframe.runtime import materialize, ensure_parallelism

DEFAULT_RECALL = 0.97
TUNING_SAMPLE_SIZE = 256

_INITIAL_PROBES = 64


class RecallUnreachableError(ValueError):
    """Raised when probing every cell still misses the target recall, e.g. if the items were indexed with other cells."""


def probe_search(
    queries: DataFrame,
    items: DataFrame,
    tree: CellTree,
    num_probes: int,
    ranking: Ranking = Ranking(),
    key: str = "question_id",
) -> DataFrame:
    """Rank the items in each query's `num_probes` nearest cells."""
    return find_top_matches(
        tree.probe(queries, num_probes, key),
        items.withColumnRenamed("cell_id", GROUP),
        ranking,
        [key],
    )


def cell_search(
    queries: DataFrame,
    items: DataFrame,
    target_recall: float = DEFAULT_RECALL,
    ranking: Ranking = Ranking(),
    key: str = "question_id",
    depth: int = 1,
) -> DataFrame:
    """Train a temporary IVF index on the items and search it with enough probes to reach `target_recall`."""
    tree, assigned_items = learn_tree(
        MaterializedFrame(ensure_parallelism(items)), ranking.order[0], depth=depth
    )
    queries = materialize(queries.select(key, "embedding"))
    items = materialize(by_cell(assigned_items))
    return probe_search(
        queries,
        items,
        tree,
        tune_probe_count(target_recall, queries, items, tree, ranking, key),
        ranking,
        key,
    )


def tune_probe_count(
    target_recall: float,
    queries: DataFrame,
    items: DataFrame,
    tree: CellTree,
    ranking: Ranking,
    key: str = "question_id",
) -> int:
    """Return a probe count that reaches `target_recall` on a sample of `TUNING_SAMPLE_SIZE` queries.

    Uses at least k probes, since k cells always hold k items. Raises `RecallUnreachableError` if no count is enough.
    """
    if not 0 < target_recall <= 1:
        raise ValueError(
            f"the recall must be above 0 and at most 1, not {target_recall}"
        )
    sample = MaterializedFrame(
        queries.orderBy(F.xxhash64(key)).limit(TUNING_SAMPLE_SIZE)
    )
    exact_hits = (
        _find_exact_hits(sample, items, ranking, key).select(key, "cell_id").collect()
    )
    num_probes = max(_INITIAL_PROBES, ranking.k)
    was_reduced = False
    while exact_hits:
        probed_cells = dict(
            tree.probe(sample.rows, num_probes, key).select(key, GROUPS).collect()
        )
        cell_ranks = [
            (
                probed_cells[query].index(cell) + 1
                if cell in probed_cells[query]
                else np.inf
            )
            for query, cell in exact_hits
        ]
        required_probes = max(
            np.quantile(cell_ranks, target_recall, method="higher"), ranking.k
        )
        if required_probes > num_probes:
            if max(map(len, probed_cells.values())) < num_probes:
                raise RecallUnreachableError(
                    f"probing all cells finds less than {target_recall} of the exact hits"
                )
            num_probes *= 2
        elif was_reduced or required_probes == num_probes:
            break
        else:
            # In a tree, fewer probes also reach fewer candidate leaf cells, so re-check recall at the reduced count.
            num_probes = int(required_probes)
            was_reduced = True
    return num_probes


def _find_exact_hits(
    queries: DataFrame | MaterializedFrame, items: DataFrame, ranking: Ranking, key: str
) -> DataFrame:
    return find_top_matches(queries, items, replace(ranking, carry=("cell_id",)), [key])


def _compute_required_probes(
    exact_hits: DataFrame, query_cells: DataFrame, key: str
) -> DataFrame:
    """Return the 1-based position of each exact hit's cell in its query's probe list, or null if it is absent.

    An exact hit stays in the top k of any subset containing it, so it is found if and only if its cell is probed.
    """
    cell_rank = F.array_position(GROUPS, F.col("cell_id"))
    return exact_hits.join(query_cells, key).select(
        F.nullifzero(cell_rank).alias("needed")
    )


def compute_recall_curve(
    queries: DataFrame,
    items: DataFrame,
    cells: Cells,
    probe_counts: Sequence[int],
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the `candidate_pairs` scored, exact hits `found` and `recall` for each value of `probes`.

    A single exact search provides the ground truth for all probe counts.
    """
    key = "question_id"
    items = materialize(items)
    counts_by_cell = dict(items.groupBy("cell_id").count().collect())
    cell_sizes = F.lit(
        np.array([counts_by_cell.get(cell, 0) for cell in range(len(cells))], np.int64)
    )
    query_cells = CellTree(cells).probe(queries, max(probe_counts), key)
    probes_column = F.explode(F.lit(list(probe_counts))).alias("probes")

    probed_cells = F.slice(GROUPS, 1, F.col("probes"))
    num_pairs = F.aggregate(
        probed_cells, F.lit(0).cast("bigint"), lambda acc, cell: acc + cell_sizes[cell]
    )
    pair_counts = query_cells.select(GROUPS, probes_column).select(
        "probes", num_pairs.alias("pairs")
    )
    exact_hits = _find_exact_hits(
        queries.select(key, "embedding"), items, Ranking(k), key
    )
    hits = _compute_required_probes(exact_hits, query_cells, key).select(
        "needed", F.lit(True).alias("is_hit"), probes_column
    )

    num_found = F.count_if(F.col("needed") <= F.col("probes"))
    return (
        pair_counts.unionByName(hits, allowMissingColumns=True)
        .unionByName(
            single_row_df(queries.sparkSession).select(probes_column),
            allowMissingColumns=True,
        )
        .groupBy("probes")
        .agg(
            F.sum(F.zeroifnull("pairs")).alias("candidate_pairs"),
            num_found.alias("found"),
            F.try_divide(num_found, F.count("is_hit")).alias("recall"),
        )
    )


def find_related_documents(
    chunks: DataFrame,
    chunk_vectors: DataFrame,
    dimensions: int,
    k: int = DEFAULT_HITS,
    target_recall: float = DEFAULT_RECALL,
    depth: int = 1,
) -> DataFrame:
    """Find each document's approximate k nearest neighbors by the mean embedding of its distinct chunks.

    Returns `path, rank, related_path, score`, excluding self-matches.
    """
    document_chunks = skew_join(
        document_chunk_ids(chunks),
        chunk_vectors.select("chunk_id", "embedding"),
        "chunk_id",
    )
    # Cosine similarity is scale-invariant, so the sum is equivalent to the mean.
    embedding_sums = document_chunks.groupBy("path").agg(
        vector_sum("embedding", dimensions).alias("embedding")
    )
    documents = materialize(embedding_sums.filter(is_nonzero("embedding")))

    candidates = documents.withColumnRenamed("path", "related_path")
    ranking_with_self = Ranking(k + 1, order=("related_path",))
    hits = cell_search(
        documents,
        candidates,
        (target_recall * k + 1) / (k + 1),
        ranking_with_self,
        "path",
        depth,
    )
    return top_k_per_key(
        hits.filter(F.col("path") != F.col("related_path")), ["path"], ["rank"], k
    )
