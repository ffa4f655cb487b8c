"""Build prompt context from each question's search hits.

Hits are rows of `question_id, rank, chunk_id`, a small number per question, with additional chunk columns as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askframe.functions.prompts import ANSWER_TEMPLATE, format_context, fill_template
from askframe.functions.tokens import Vocabulary, token_count
from askframe.operators.aggregates import get_latest_records
from askframe.operators.joins import fetch


def get_logged_hits(replies: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `context_ids` of each question's latest call as hits, joined to `entries`.

    Null and unknown ids are skipped, and duplicate ids keep their first position.
    """
    calls = replies.select("question_id", "requested_at", "reply_id", "context_ids")
    latest = get_latest_records(
        calls, ["question_id"], F.struct("requested_at", "reply_id")
    )
    exploded = latest.select(
        "question_id",
        F.posexplode(F.array_distinct("context_ids")).alias("place", "chunk_id"),
    )
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy("place"))
    return fetch(exploded, entries, "chunk_id").withColumn("rank", rank).drop("place")


def collect_ranked_passages(condition: Column | None = None) -> Column:
    """Return an aggregate expression that collects a small group of hits into `passages`, ordered by rank."""
    passage = F.struct("rank", "chunk_id", "path", "chunked_text")
    if condition is not None:
        passage = F.when(condition, passage)
    return F.sort_array(F.collect_list(passage)).alias("passages")


def collect_ranked_sources(hits: DataFrame) -> DataFrame:
    """Collect the chunk ids for each `question_id` in `hits` into `sources`, ordered by rank."""
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "chunk_id")))
    return hits.groupBy("question_id").agg(sorted_hits["chunk_id"].alias("sources"))


def require_question_ids(questions: DataFrame) -> DataFrame:
    """Add a lazily evaluated check that fails the job if any `question_id` is null or duplicated."""
    if "question_id" not in questions.columns:
        raise ValueError(
            "this job keeps answers by question_id, which the questions lack"
        )
    previous_id = F.lag("question_id").over(
        Window.partitionBy("question_id").orderBy("question_id")
    )
    message = F.format_string(
        "every question needs its own question_id, but %s is null or repeated",
        "question_id",
    )
    is_valid = F.when(
        F.col("question_id").isNotNull() & previous_id.isNull(), True
    ).otherwise(F.raise_error(message))
    return (
        questions.withColumn("_is_sound", is_valid)
        .filter("_is_sound")
        .drop("_is_sound")
    )


def with_passages(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add each question's `passages`, or an empty array if it has no hits."""
    # Force a sort-merge join: Spark badly underestimates the size of the collected text and would broadcast it.
    passages = hits.groupBy("question_id").agg(collect_ranked_passages()).hint("merge")
    joined = require_question_ids(questions).join(passages, "question_id", "left")
    return joined.withColumn("passages", F.coalesce("passages", F.array()))


def assemble_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add the `hits` count and a non-null `context`: the hit texts in rank order, with citation labels."""
    columns = {"hits": F.size("passages"), "context": format_context("passages")}
    return with_passages(questions, hits).withColumns(columns).drop("passages")


def render_prompts(rows: DataFrame, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Add a `prompt` by filling in the template's `{context}` and `{question}`. Nulls render as empty strings."""
    return rows.withColumn("prompt", fill_template(template, "context", "question"))


def truncate_to_token_budget(
    questions: DataFrame, hits: DataFrame, vocabulary: Vocabulary, budget: int
) -> DataFrame:
    """Keep each question's hits in rank order while their cumulative token count fits the budget.

    Adds the retained `sources`, their total `tokens` and the number of hits `dropped`. Chunks are never shortened.
    """
    cumulative_tokens = F.sum("cost").over(
        Window.partitionBy("question_id").orderBy("rank")
    )
    token_counts = hits.select(
        "question_id",
        "rank",
        "chunk_id",
        token_count("chunked_text", vocabulary).alias("cost"),
    )
    in_budget = F.col("spent") <= budget
    truncated = (
        token_counts.withColumn("spent", cumulative_tokens)
        .groupBy("question_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(in_budget, F.struct("rank", "chunk_id")))
            )["chunk_id"].alias("sources"),
            F.max(F.when(in_budget, F.col("spent"))).cast("int").alias("tokens"),
            F.count_if(~in_budget).cast("int").alias("dropped"),
        )
    )
    joined = questions.join(truncated.hint("merge"), "question_id", "left")
    return joined.withColumn("sources", F.coalesce("sources", F.array())).fillna(
        0, ["tokens", "dropped"]
    )


def get_first_occurrences(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first occurrence of each `chunk_id` by `path`, then `chunk_pos`, with that row's `extra_columns`."""
    first = F.min(F.struct("path", "chunk_pos", *extra_columns)).alias("first")
    return chunks.groupBy("chunk_id").agg(first).select("chunk_id", "first.*")


def expand_neighbours(hits: DataFrame, chunks: DataFrame, radius: int = 1) -> DataFrame:
    """Expand each hit to include the `radius` chunks before and after it. Hits must have `path` and `chunk_pos`.

    Returns one row per question and chunk key, with its `chunk_id`, the `best_rank` of the hits that cover it, and an
    `is_hit` flag for the original hits.
    """
    offsets = hits.withColumn(
        "step", F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    )
    candidates = offsets.groupBy(
        "question_id", "path", F.try_add("chunk_pos", "step").alias("chunk_pos")
    ).agg(
        F.min("rank").alias("best_rank"), F.bool_or(F.col("step") == 0).alias("is_hit")
    )
    locations = chunks.select("path", "chunk_pos", "chunk_id").distinct()
    expanded = fetch(candidates, locations, ["path", "chunk_pos"])
    return expanded.select(
        "question_id", "path", "chunk_pos", "chunk_id", "best_rank", "is_hit"
    )
