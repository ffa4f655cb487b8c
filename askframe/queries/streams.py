"""Streaming jobs that process all available data in their input tables and return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.operators.chunking import Splitter
from askframe.operators.parsing import TEXT_EXTRACTORS, pdf_extractor
from askframe.plans.index import build_index, open_index
from askframe.plans.upkeep import TrackedCorpus
from askframe.plans.workspace import Workspace
from askframe.runtime import new_scratch_path
from askframe.sources.inputs import read_input, stream_input
from askframe.sources.tables import Table
from askframe.streaming.answers import answer_arriving_questions
from askframe.streaming.library import ingest_file_events
from askframe.streaming.monitoring import ModelHealthMonitor, OverdueQuestionMonitor


def stream_ingest_files(
    spark: SparkSession, data_dir: str, pdf_reader: str = "auto"
) -> DataFrame:
    """Parse and chunk files as they are uploaded, keeping the chunk table in sync with updates and deletes."""
    extractors = {".pdf": pdf_extractor(pdf_reader), **TEXT_EXTRACTORS}
    corpus = TrackedCorpus(
        Table.scratch(spark, "chunks", ["path"]), Splitter(), extractors
    )
    ingest_file_events(
        stream_input(spark, data_dir, "file_events"),
        corpus,
        new_scratch_path(spark, "progress"),
    )
    return corpus.chunks().select("path", "chunk_pos", "chunk_id", "event_id")


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer incoming questions using a saved index and append the answers to a table."""
    workspace = Workspace.scratch(spark)
    index_table = workspace.table("index")
    answers_table = workspace.table("answers")
    build_index(index_table, read_input(spark, data_dir, "doc_chunks"))
    questions = stream_input(spark, data_dir, "questions").select(
        "question_id", "question", "asked_at"
    )
    answer_arriving_questions(
        questions,
        open_index(index_table),
        answers_table,
        new_scratch_path(spark, "progress"),
    )
    return answers_table.read().select(
        "question_id", "asked_at", "answer", "sources", "status"
    )


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the chat model's hourly call volume, throttling, failures and latency."""
    monitor = ModelHealthMonitor(spark, new_scratch_path(spark, "model_health"))
    monitor.watch(
        stream_input(spark, data_dir, "model_replies"),
        new_scratch_path(spark, "progress"),
    )
    return monitor.health.read()


def stream_overdue_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the question stream to the call log and list questions with no successful call within ten minutes."""
    monitor = OverdueQuestionMonitor(
        spark, new_scratch_path(spark, "overdue_questions")
    )
    questions, replies = (
        stream_input(spark, data_dir, table_name)
        for table_name in ("questions", "model_replies")
    )
    monitor.watch(questions, replies, new_scratch_path(spark, "progress"))
    return monitor.overdue.read()
