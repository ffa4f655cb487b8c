"""Jobs that build prompts from the retrieval hits recorded in the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.prompts import ANSWER_TEMPLATE
from askframe.functions.tokens import Vocabulary
from askframe.operators import contexts
from askframe.operators.chunking import deduplicate_chunks
from askframe.operators.generation import schedule_calls
from askframe.sources.inputs import read_input

CONTEXT_TOKENS = 512
TOKENS_PER_MINUTE = 50_000


def _read_hits_with_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    unique_chunks = deduplicate_chunks(read_input(spark, data_dir, "doc_chunks"))
    return contexts.get_logged_hits(
        read_input(spark, data_dir, "model_replies"), unique_chunks
    )


def _read_questions_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return contexts.assemble_context(
        read_input(spark, data_dir, "questions"), _read_hits_with_texts(spark, data_dir)
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context from its retrieved chunks, in rank order and with citation labels."""
    return _read_questions_with_context(spark, data_dir).select(
        "question_id", "question", "hits", "context"
    )


def render_prompts(
    spark: SparkSession, data_dir: str, template: str = ANSWER_TEMPLATE
) -> DataFrame:
    """Render the prompt template with each question and its context."""
    return contexts.render_prompts(
        _read_questions_with_context(spark, data_dir), template
    ).select("question_id", "prompt")


def context_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each question's retrieved chunks to a token budget so the prompt fits the model's context window."""
    questions = read_input(spark, data_dir, "questions").select("question_id")
    return contexts.truncate_to_token_budget(
        questions,
        _read_hits_with_texts(spark, data_dir),
        Vocabulary.named(),
        CONTEXT_TOKENS,
    )


def expand_neighbour_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each retrieved chunk with its adjacent chunks so answers aren't cut off at chunk boundaries."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    hits = contexts.get_logged_hits(
        read_input(spark, data_dir, "model_replies"),
        contexts.get_first_occurrences(chunks),
    )
    matched_hits = hits.join(
        read_input(spark, data_dir, "questions"), "question_id", "left_semi"
    )
    return contexts.expand_neighbours(matched_hits, chunks)


def schedule_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule prompts into one-minute windows according to the model's token rate limit."""
    prompts = contexts.render_prompts(
        _read_questions_with_context(spark, data_dir).filter(F.col("hits") > 0)
    )
    return schedule_calls(prompts, Vocabulary.named(), TOKENS_PER_MINUTE)
