"""Hierarchical summarization of documents of any length, using a tree of small model calls."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.status import SUCCESS, succeeded
from askframe.operators.aggregates import with_running_total
from askframe.operators.chunking import CHUNK_KEY
from askframe.operators.joins import skew_join
from askframe.runtime import materialize, materialize_with_metrics

SUMMARY_INSTRUCTION = (
    "Summarize the following passages of one document in at most three sentences.\n\n"
)


def summarize(
    chunks: DataFrame,
    call_model: Callable[[DataFrame], DataFrame],
    instruction: str = SUMMARY_INSTRUCTION,
    group_size: int = 4,
) -> DataFrame:
    """Return `path, summary, calls, status` per document. `call_model` adds `reply` and `status` to `prompt` rows.

    Each level sends deduplicated groups of consecutive texts to the model, and the replies become the next level's
    input. A document is never collected into a single task. If a call fails, each document that depends on it gets an
    empty summary and that call's status, and makes no further calls.
    """
    if group_size < 2:
        raise ValueError("a group must have at least two texts")
    deduplicated = chunks.dropDuplicates(list(CHUNK_KEY)).withColumn("one", F.lit(1))
    numbered = materialize(with_running_total(deduplicated, CHUNK_KEY, "one", "number"))
    document_ranges = numbered.groupBy("path").agg(
        F.min("number").alias("first"), F.count("*").alias("texts")
    )
    texts = skew_join(numbered, document_ranges.hint("merge"), "path").withColumns(
        {
            "place": F.col("number") - F.col("first"),
            "reply": F.col("chunked_text"),
            "calls": F.lit(0),
        }
    )

    results = []
    while True:
        ordered_texts = F.sort_array(F.collect_list(F.struct("place", "reply")))[
            "reply"
        ]
        num_groups = F.ceil(F.col("texts") / group_size)
        prompts = texts.groupBy(
            "path",
            F.floor(F.col("place") / group_size).alias("place"),
            num_groups.alias("texts"),
            (F.col("calls") + num_groups).alias("calls"),
        ).agg(
            F.concat(F.lit(instruction), F.array_join(ordered_texts, "\n\n")).alias(
                "prompt"
            )
        )
        prompts, metrics = materialize_with_metrics(
            prompts.withColumn("call", F.sha2("prompt", 256)), most=F.max("texts")
        )
        replies = call_model(prompts.select("call", "prompt").distinct()).drop("prompt")
        with_replies = materialize(
            skew_join(prompts.drop("prompt"), replies.hint("merge"), "call")
        )

        failed = (
            with_replies.filter(~succeeded("status"))
            .groupBy("path", "calls")
            .agg(F.min("status").alias("status"))
        )
        done = with_replies.filter(succeeded("status") & (F.col("texts") == 1))
        results.append(
            done.select(
                "path",
                F.col("reply").alias("summary"),
                "calls",
                F.lit(SUCCESS).alias("status"),
            )
        )
        results.append(failed.select("path", F.lit(""), "calls", "status"))
        if metrics["most"] <= 1:
            return reduce(DataFrame.union, results)
        texts = skew_join(
            with_replies.filter(F.col("texts") > 1), failed, "path", "left_anti"
        )
