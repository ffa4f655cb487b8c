"""Exact vector search.

Question vectors are rows of `question_id, embedding` and chunk vectors rows of `chunk_id, embedding`, all from one
model. Hits are ranked from 1 by the score rounded to six decimals, then by id. The returned score is unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import (
    PART_BYTES,
    make_batch_udf,
    positions_in_runs,
    to_lists,
    to_matrix,
)
from askframe.functions.paths import ALL_FOLDERS, folder_of
from askframe.functions.ranking import GROUP, GROUPS, Ranking
from askframe.functions.scoring import get_scorer_class
from askframe.functions.vectors import (
    SCORE_DECIMALS,
    cosine,
    round_scores,
    normalize_rows,
)
from askframe.operators.chunking import document_chunk_ids
from askframe.operators.embedding import Index, embed_text
from askframe.operators.joins import fetch, skew_join
from askframe.operators.matching import find_top_matches, top_k_per_key
from askframe.runtime import materialize, ensure_parallelism
from askframe.sources.inputs import create_questions_df

DEFAULT_HITS = 4


def knn_join(
    question_vectors: DataFrame,
    chunk_vectors: DataFrame,
    k: int = DEFAULT_HITS,
    metric: str = "cosine",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each question's k nearest chunks by `cosine`, `dot` or `l2`, including the chunks' `passthrough_cols`."""
    items = ensure_parallelism(
        chunk_vectors.select("chunk_id", *passthrough_cols, "embedding")
    )
    ranking = Ranking(k, get_scorer_class(metric), carry=tuple(passthrough_cols))
    return find_top_matches(
        question_vectors.select("question_id", "embedding"), items, ranking
    )


def retrieve(
    questions: DataFrame, index: Index, k: int = DEFAULT_HITS, metric: str = "cosine"
) -> DataFrame:
    """Embed each `question` and return its top k index entries as `question_id, rank, chunk_id, score`."""
    return _search_index(embed_questions(questions, index), index, k, metric)


def _search_index(
    vectors: DataFrame, index: Index, k: int, metric: str = "cosine"
) -> DataFrame:
    if index.shortcut and metric == "cosine":
        return index.shortcut(vectors, k)
    return find_top_matches(
        vectors, index.vectors(), Ranking(k, get_scorer_class(metric))
    )


def retrieve_entries(
    questions: DataFrame,
    index: Index,
    columns: Sequence[str],
    k: int = DEFAULT_HITS,
    metric: str = "cosine",
) -> DataFrame:
    """Run an exact `retrieve` that also returns the given entry `columns`, in a single pass over the index.

    The columns are shuffled with every task's local top k, so this is best for short values or few questions.
    """
    ranking = Ranking(k, get_scorer_class(metric), carry=tuple(columns))
    return find_top_matches(
        embed_questions(questions, index), index.vectors(*columns), ranking
    )


def embed_questions(questions: DataFrame, index: Index) -> DataFrame:
    """Embed the questions with the index's embedder, so the vectors are comparable with its entries."""
    texts = ensure_parallelism(questions.select("question_id", "question"))
    return embed_text(texts, "question", index.embedder).select(
        "question_id", "embedding"
    )


def search(
    index: Index, question: str, k: int = DEFAULT_HITS, metric: str = "cosine"
) -> DataFrame:
    """Return the top k entries for one question, in rank order: `rank, chunk_id, path, chunked_text, score`."""
    question_df = create_questions_df(index.entries.sparkSession, [question])
    hits = retrieve_entries(question_df, index, ["path", "chunked_text"], k, metric)
    return hits.drop("question_id").orderBy("rank").limit(k)


def search_above_threshold(
    question_vectors: DataFrame, chunk_vectors: DataFrame, min_score: float
) -> DataFrame:
    """Return all pairs whose rounded cosine similarity is at least `min_score`: `question_id, chunk_id, score`."""
    items = ensure_parallelism(chunk_vectors.select("chunk_id", "embedding"))
    return find_top_matches(
        question_vectors.select("question_id", "embedding"),
        items,
        Ranking(None, min_score=min_score),
    )


def search_within_folder(
    question_vectors: DataFrame,
    chunk_vectors: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Like `knn_join`, but restricted to chunks in the question's `folder`. A null folder searches all of `chunks`.

    The filter is applied before ranking, so a small folder still yields k hits.
    """
    scopes = F.explode(F.array(folder_of("path"), F.lit(ALL_FOLDERS)))
    memberships = chunks.select("chunk_id", scopes.alias(GROUP)).distinct()
    items = skew_join(
        memberships, chunk_vectors.select("chunk_id", "embedding"), "chunk_id"
    )
    queries = question_vectors.filter(~F.col("folder").eqNullSafe(ALL_FOLDERS)).select(
        "question_id",
        "embedding",
        F.array(F.coalesce("folder", F.lit(ALL_FOLDERS))).alias(GROUPS),
    )
    return find_top_matches(queries, ensure_parallelism(items), Ranking(k))


def top_documents(
    question_vectors: DataFrame,
    chunk_vectors: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return each question's top k documents by best chunk score: `question_id, rank, path, chunk_id, score`.

    Documents that share a chunk tie on its score, and ties are broken by ascending path. Only the first k paths per
    chunk are therefore needed as candidates, however many documents contain it.
    """
    chunk_paths = top_k_per_key(
        document_chunk_ids(chunks), ["chunk_id"], ["path"], k
    ).drop("rank")
    items = chunk_paths.join(chunk_vectors.select("chunk_id", "embedding"), "chunk_id")
    ranking = Ranking(k, order=("path", "chunk_id"), distinct=True)
    return find_top_matches(
        question_vectors.select("question_id", "embedding"),
        ensure_parallelism(items),
        ranking,
    )


def rank_by_score(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top k pairs per question by rounded score, then chunk id: `question_id, rank, chunk_id, score`."""
    order = [F.round("score", SCORE_DECIMALS).desc(), "chunk_id"]
    return top_k_per_key(pairs, ["question_id"], order, k).select(
        "question_id", "rank", "chunk_id", "score"
    )


def rescore(
    candidates: DataFrame,
    question_vectors: DataFrame,
    chunk_vectors: DataFrame,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Rerank each question's shortlisted candidates by the exact cosine similarity of the full vectors."""
    chunk_embeddings = ensure_parallelism(
        chunk_vectors.select("chunk_id", F.col("embedding").alias("offered"))
    )
    pairs = fetch(
        candidates.select("question_id", "chunk_id"), chunk_embeddings, "chunk_id"
    )
    pairs = pairs.join(
        question_vectors.select("question_id", "embedding").hint("merge"), "question_id"
    )
    return rank_by_score(pairs.withColumn("score", cosine("embedding", "offered")), k)


def update_hits(
    answers: DataFrame, index: Index, new_entries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Incrementally update each question's previous top k (`sources`) after index inserts (`new_entries`) and deletes.

    If all of a question's sources still exist, only a new entry can displace one. A full index search is therefore
    needed only for questions with a deleted source.
    """
    vectors = materialize(embed_questions(answers, index))
    old_hits = answers.select("question_id", F.explode("sources").alias("chunk_id"))
    deleted_hits = materialize(
        skew_join(old_hits, index.entries.select("chunk_id"), "chunk_id", "left_anti")
    )
    affected, unaffected = (
        vectors.join(deleted_hits, "question_id", how)
        for how in ("left_semi", "left_anti")
    )

    candidates = rescore(old_hits, unaffected, index.entries, k).unionByName(
        knn_join(unaffected, new_entries, k)
    )
    reranked = rank_by_score(
        candidates.repartition("question_id").dropDuplicates(
            ["question_id", "chunk_id"]
        ),
        k,
    )
    return reranked.unionByName(_search_index(affected, index, k))


def fuse_rankings(
    first: DataFrame, *others: DataFrame, k: int = DEFAULT_HITS, rank_constant: int = 60
) -> DataFrame:
    """Apply reciprocal rank fusion (Cormack et al., 2009), summing `1 / (rank_constant + rank)` across rankings."""
    hits = first.select("question_id", "chunk_id", "rank")
    for other in others:
        hits = hits.unionByName(other.select(*hits.columns))
    grouped_hits = hits.repartition("question_id").groupBy("question_id", "chunk_id")
    return rank_by_score(
        grouped_hits.agg(F.sum(1.0 / (rank_constant + F.col("rank"))).alias("score")), k
    )


def diversify(
    hits: DataFrame,
    chunk_vectors: DataFrame,
    k: int = DEFAULT_HITS,
    mmr_lambda: float = 0.5,
) -> DataFrame:
    """Select k of each question's shortlisted hits by maximal marginal relevance (Carbonell and Goldstein, 1998).

    The top hit is selected first. Each later selection maximizes `mmr_lambda * score - (1 - mmr_lambda) * similarity`,
    where `similarity` is the candidate's maximum cosine similarity to an already selected hit.
    """
    candidates = fetch(hits, chunk_vectors.select("chunk_id", "embedding"), "chunk_id")
    sorted_by_id = F.sort_array(
        F.collect_list(F.struct("chunk_id", "rank", "score", "embedding"))
    )
    grouped = candidates.groupBy("question_id").agg(sorted_by_id.alias("candidates"))
    mmr_udf = make_batch_udf(
        lambda: lambda *columns: _select_mmr_indices(*columns, k, mmr_lambda),
        "array<int>",
        PART_BYTES,
    )
    with_indices = grouped.withColumn(
        "picks", mmr_udf("candidates.rank", "candidates.score", "candidates.embedding")
    )
    selected = with_indices.select(
        "question_id",
        F.posexplode(F.transform("picks", lambda i: F.col("candidates")[i])),
    )
    return selected.select(
        "question_id", (F.col("pos") + 1).alias("rank"), "col.chunk_id", "col.score"
    )


def _select_mmr_indices(
    ranks: pa.Array, scores: pa.Array, vectors: pa.Array, k: int, mmr_lambda: float
) -> pa.Array:
    """Return the selected indices into each row's candidates. Vectorized across rows, padded to the longest list."""
    row_indices = ranks.value_parent_indices().to_numpy()
    positions = positions_in_runs(row_indices)
    lengths = ranks.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    unit_vectors = normalize_rows(to_matrix(vectors.flatten()))
    weighted_scores = mmr_lambda * scores.flatten().to_numpy()
    max_sim = np.full(len(row_indices), -np.inf)

    mmr_scores = np.full((len(lengths), lengths.max()), -np.inf)
    mmr_scores[row_indices, positions] = -ranks.flatten().to_numpy()
    selected = []
    for _ in range(k):
        selected.append(mmr_scores.argmax(axis=1))
        flat_indices = offsets + selected[-1]
        weighted_scores[flat_indices] = -np.inf
        max_sim = np.maximum(
            max_sim,
            np.einsum(
                "ij,ij->i", unit_vectors, unit_vectors[flat_indices[row_indices]]
            ),
        )
        mmr_scores[row_indices, positions] = round_scores(
            weighted_scores - (1 - mmr_lambda) * max_sim
        )
    valid_mask = np.arange(k) < lengths[:, None]
    return to_lists(
        np.column_stack(selected)[valid_mask].astype(np.int32), valid_mask.sum(axis=1)
    )
