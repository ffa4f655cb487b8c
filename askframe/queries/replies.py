"""Jobs that process the chat model's call log: answers, citations and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.operators import citations, replies
from askframe.operators.changes import split_by_arrival_time
from askframe.plans.answers import triage_replies, upsert_replies
from askframe.plans.workspace import Workspace
from askframe.queries.indexing import chunk_changes
from askframe.sources.inputs import read_input
from askframe.sources.tables import Table


def _read_logged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = replies.filter_successful_calls(
        read_input(spark, data_dir, "model_replies")
    )
    return calls.withColumnRenamed("context_ids", "sources")


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw responses into answers with a status and token usage, quarantining malformed responses."""
    calls = triage_replies(
        Table.scratch(spark, "unreadable_replies"),
        read_input(spark, data_dir, "model_replies"),
    )
    usage_columns = ("prompt_tokens", "completion_tokens")
    return calls.select(
        "reply_id", "question_id", "status", "answer", "truncated", *usage_columns
    )


def upsert_answers(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert batches of replies, including retries and reruns, into a table with one current answer per question."""
    table = Workspace.scratch(spark).table("answers")
    for batch in split_by_arrival_time(
        read_input(spark, data_dir, "model_replies"), batches
    ):
        upsert_replies(table, batch)
    return table.read().select(
        "question_id", "reply_id", "requested_at", "status", "answer"
    )


def extract_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bracketed citations from each answer and flag whether each refers to a retrieved chunk."""
    answer_citations = citations.extract_citations(
        _read_logged_answers(spark, data_dir)
    )
    return answer_citations.select("reply_id", "citation", "question_id", "supported")


def answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score answer grounding by the word overlap between each claim and the chunks it cites."""
    return citations.score_answer_grounding(
        _read_logged_answers(spark, data_dir), read_input(spark, data_dir, "doc_chunks")
    )


def cited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve citations to their source documents and aggregate citation statistics per document."""
    return citations.summarize_cited_documents(
        _read_logged_answers(spark, data_dir), read_input(spark, data_dir, "doc_chunks")
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current answers with source chunks that have since been edited or deleted."""
    current_answers = replies.deciding_calls(
        replies.filter_successful_calls(read_input(spark, data_dir, "model_replies"))
    )
    deleted_chunks = chunk_changes(spark, data_dir).filter(
        F.col("change_type") == "delete"
    )
    return citations.find_stale_answers(
        current_answers.select("question_id", "reply_id", "answer", "sources"),
        deleted_chunks,
    )


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, token usage and truncated answers by day and model."""
    return replies.aggregate_daily_usage(
        replies.parse_replies(read_input(spark, data_dir, "model_replies"))
    )
