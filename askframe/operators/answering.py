"""Question answering over DataFrames: retrieve chunks, collect passages, and generate answers with citations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.prompts import ANSWER_TEMPLATE, format_context, fill_template
from askframe.functions.quoting import extractive_answer
from askframe.functions.ranking import Ranking
from askframe.functions.status import NO_CONTEXT, SUCCESS
from askframe.functions.text import wording
from askframe.models.chat import MAX_REPLY_TOKENS, ChatModel
from askframe.models.embedders import DEFAULT_EMBEDDER, Embedder
from askframe.operators.chunking import Splitter, chunk_texts, deduplicate_chunks
from askframe.operators.contexts import with_passages
from askframe.operators.embedding import Index, build_index_entries
from askframe.operators.generation import generate
from askframe.operators.joins import fetch, skew_join
from askframe.operators.matching import find_top_matches, build_digest_columns
from askframe.operators.search import DEFAULT_HITS, retrieve
from askframe.runtime import materialize, ensure_parallelism
from askframe.sources.inputs import create_questions_df


def answer_from_passages(
    rows: DataFrame,
    model: ChatModel | None = None,
    parallelism: int | None = None,
    template: str = ANSWER_TEMPLATE,
    max_tokens: int = MAX_REPLY_TOKENS,
    show: Sequence[str] = (),
) -> DataFrame:
    """Answer each `question`, replacing its `passages` with `answer`, `sources` and `status` columns.

    Without a model, the answer quotes the best-matching sentence. Rows without passages get `NO_CONTEXT` and skip the
    model call. `show` selects optional output columns: `prompt` and `top_path`, the path of the top-ranked passage.
    """
    passthrough_columns = rows.drop("passages").columns
    rows = rows.withColumns(
        {
            "sources": F.col("passages.chunk_id"),
            "top_path": F.get("passages", 0)["path"],
        }
    )
    has_context = F.size("sources") > 0
    rows = rows.withColumn(
        "prompt",
        F.when(
            has_context, fill_template(template, format_context("passages"), "question")
        ),
    )
    if model is None:
        rows = rows.repartition(parallelism) if parallelism else rows
        rows = rows.withColumns(
            {
                "reply": extractive_answer("question", "passages"),
                "status": F.lit(SUCCESS),
            }
        )
    else:
        rows = generate(
            rows.drop("passages"), model, "prompt", max_tokens, parallelism, has_context
        )
    status = F.when(has_context, F.col("status")).otherwise(NO_CONTEXT)
    return rows.select(
        *passthrough_columns,
        *show,
        F.col("reply").alias("answer"),
        "sources",
        status.alias("status"),
    )


def answer_questions(
    questions: DataFrame,
    index: Index,
    model: ChatModel | None = None,
    parallelism: int | None = None,
    k: int = DEFAULT_HITS,
    **options: Any,
) -> DataFrame:
    """Add an `answer` with citations, its `sources` and a `status` to every row with a `question`.

    Each question is answered from its top k chunks. `options` are passed to `answer_from_passages`.
    """
    return answer_from_passages(
        with_top_passages(questions, index, k), model, parallelism, **options
    )


def with_top_passages(
    questions: DataFrame, index: Index, k: int = DEFAULT_HITS
) -> DataFrame:
    """Add the top k chunks for each `question` as `passages`.

    `question_id` must be unique and non-null. If the column is absent, each distinct question text is searched once.
    """
    if "question_id" in questions.columns:
        return with_hit_passages(questions, retrieve(questions, index, k), index)
    keyed = questions.withColumn(
        "question_id", F.sha2(F.coalesce("question", F.lit("")), 256)
    )
    results = with_top_passages(
        materialize(keyed.dropDuplicates(["question_id"])), index, k
    )
    return skew_join(
        keyed, results.select("question_id", "passages").hint("merge"), "question_id"
    ).drop("question_id")


def with_hit_passages(questions: DataFrame, hits: DataFrame, index: Index) -> DataFrame:
    """Add the hits from any search as `passages`, fetching text for those chunks only."""
    return with_passages(
        questions,
        fetch(
            hits, index.entries.select("chunk_id", "path", "chunked_text"), "chunk_id"
        ),
    )


def answer_list(
    questions: Sequence[str],
    index: Index,
    model: ChatModel | None = None,
    **options: Any,
) -> DataFrame:
    """Run `answer_questions` on a list of strings, using each list position as the `question_id`."""
    return answer_questions(
        create_questions_df(index.entries.sparkSession, questions),
        index,
        model,
        **options,
    )


def answer_question(
    question: str, index: Index, model: ChatModel | None = None, **options: Any
) -> DataFrame:
    """Run the full pipeline for one question and return a single row that includes the `prompt`."""
    return answer_list([question], index, model, show=["prompt"], **options).drop(
        "question_id"
    )


def answer_from_texts(
    questions: DataFrame,
    documents: DataFrame,
    splitter: Splitter = Splitter(),
    embedder: Embedder = DEFAULT_EMBEDDER,
    **options: Any,
) -> DataFrame:
    """Run `answer_questions` directly against `path, text` rows, without source files or a saved index."""
    chunks = materialize(
        deduplicate_chunks(
            chunk_texts(documents.select("path", "text"), splitter, "text")
        )
    )
    return answer_questions(
        questions, Index(build_index_entries(chunks, embedder), embedder), **options
    )


def answer_deduplicated_questions(
    questions: DataFrame, index: Index, **options: Any
) -> DataFrame:
    """Run `answer_questions` with one retrieval and one model call per distinct sequence of words.

    Also adds `answered_as`, the smallest `question_id` in each group of duplicates, and the `group_size`.
    """
    keyed = questions.withColumn("_wording", F.sha2(wording("question"), 256))
    groups = keyed.groupBy("_wording").agg(
        F.min("question_id").alias("question_id"),
        F.min_by("question", "question_id").alias("question"),
        F.count("*").alias("group_size"),
    )
    answers = answer_questions(materialize(groups), index, **options)
    group_answers = (
        answers.withColumnRenamed("question_id", "answered_as")
        .drop("question")
        .hint("merge")
    )
    return skew_join(keyed, group_answers, "_wording").drop("_wording")


def find_reusable_answers(
    questions: DataFrame, answers: DataFrame, min_score: float
) -> DataFrame:
    """Match each question to its donor: the most similar other question already answered when it was asked.

    `questions` has `question_id, asked_at, embedding`, and `answers` has `question_id, answered_at`. Returns
    `question_id, donor_id, score` for matches whose rounded cosine similarity is at least `min_score`.

    Identical vectors are searched once, as of their latest `asked_at`. That match is the best for every question in
    the group that is eligible to use it, so only questions asked before it was answered, and the donor itself, need
    a separate search.
    """
    questions = questions.select("question_id", "asked_at", "embedding")
    first_answers = answers.groupBy("question_id").agg(
        F.min("answered_at").alias("answered_at")
    )
    donors = _drop_dominated_duplicates(
        questions.join(first_answers, "question_id")
    ).select(
        F.col("question_id").alias("donor_id"),
        F.unix_micros("answered_at").alias("ready"),
        "embedding",
    )
    donors = materialize(donors)
    digest = build_digest_columns(["embedding"], "vector")
    key = list(digest)
    queries = questions.select(
        "question_id", F.unix_micros("asked_at").alias("time"), "embedding"
    ).withColumns(digest)
    latest = queries.groupBy(key).agg(
        F.max("time").alias("time"), F.first("embedding").alias("embedding")
    )
    ranking = Ranking(
        1,
        order=("donor_id",),
        carry=("ready",),
        min_score=min_score,
        allowed=_answered_before_asked,
    )
    matches = materialize(
        skew_join(
            queries, find_top_matches(latest, donors, ranking, key).hint("merge"), key
        )
    )

    is_eligible = (F.col("ready") < F.col("time")) & (
        F.col("donor_id") != F.col("question_id")
    )
    unmatched = matches.filter(~is_eligible).select("question_id", "time", "embedding")
    fallback_matches = find_top_matches(
        unmatched, donors, replace(ranking, allowed=_other_answered_before_asked)
    )
    columns = ["question_id", "donor_id", "score"]
    return (
        matches.filter(is_eligible)
        .select(columns)
        .union(fallback_matches.select(columns))
    )


def _drop_dominated_duplicates(donors: DataFrame) -> DataFrame:
    """Drop donors that always lose the tie-break to an identical vector answered at the same time or earlier.

    This reduces a frequently repeated question to a few donors. A donor with `answered_at` before `asked_at` never
    eliminates others, since it may need one of them as its own match.
    """
    donors = materialize(
        ensure_parallelism(donors).withColumn("vector_hash", F.xxhash64("embedding"))
    )
    earliest = (
        donors.filter(F.col("answered_at") >= F.col("asked_at"))
        .groupBy("vector_hash")
        .agg(
            F.min(F.struct("answered_at", "question_id", "embedding")).alias("earliest")
        )
    )
    is_dominated = (
        (F.col("earliest.question_id") < F.col("question_id"))
        & (F.col("earliest.answered_at") <= F.col("answered_at"))
        & (F.col("earliest.embedding") == F.col("embedding"))
    )
    return skew_join(donors, earliest, "vector_hash", "left").filter(
        ~is_dominated.eqNullSafe(True)
    )


def _answered_before_asked(askers: pa.Table, donors: pa.Table) -> np.ndarray:
    return donors["ready"].to_numpy() < askers["time"].to_numpy()[:, None]


def _other_answered_before_asked(askers: pa.Table, donors: pa.Table) -> np.ndarray:
    is_other = (
        donors["donor_id"].to_numpy() != askers["question_id"].to_numpy()[:, None]
    )
    return is_other & _answered_before_asked(askers, donors)
