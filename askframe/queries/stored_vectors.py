"""Readers for the embeddings exported from the hosted model, used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.functions.vectors import VectorSpace
from askframe.sources.inputs import read_input

CURRENT_SPACE = VectorSpace(model_id="enc-2", dimensions=64)


def chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid chunk vectors for the current model."""
    return CURRENT_SPACE.usable(read_input(spark, data_dir, "chunk_vectors"))


def question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid question vectors for the current model."""
    return CURRENT_SPACE.usable(read_input(spark, data_dir, "question_vectors"))


def questions_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each question to its `embedding`, dropping questions without a valid vector."""
    vectors = question_vectors(spark, data_dir).select("question_id", "embedding")
    return read_input(spark, data_dir, "questions").join(vectors, "question_id")
