"""Batch and streaming readers for the standard input tables, which always use explicit schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from askframe.sources.storage import escape_glob

_CHUNK_SCHEMA = "path string, chunk_pos int, chunked_text string, chunk_id string"

SCHEMAS = {
    "raw_files": "path string, modification_time timestamp, length bigint, content binary",
    "file_events": (
        "event_id bigint, path string, event_type string, event_time timestamp, received_at timestamp, content binary"
    ),
    "staged_docs": (
        "path string, modification_time timestamp, length bigint, "
        "parsing struct<doc_parsed_contents: map<string, string>, parser_status: string>"
    ),
    "doc_chunks": _CHUNK_SCHEMA,
    "chunk_feed": (
        f"{_CHUNK_SCHEMA}, change_type string, commit_version bigint, commit_timestamp timestamp, received_at timestamp"
    ),
    "chunk_vectors": "chunk_id string, path string, model_id string, embedding array<float>, indexed_at timestamp",
    "questions": "question_id bigint, question string, folder string, asked_at timestamp, received_at timestamp",
    "question_vectors": "question_id bigint, model_id string, embedding array<float>",
    "model_replies": (
        "reply_id bigint, question_id bigint, model_name string, requested_at timestamp, received_at timestamp, "
        "latency_ms int, http_status int, context_ids array<string>, response string"
    ),
    "relevance_labels": "question_id bigint, chunk_id string, relevant int, judged_at timestamp",
    "extraction_fields": "field_name string, question string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

# Limit on the on-disk bytes read per micro-batch when processing a backlog.
BYTES_PER_BATCH = 16 * 1024**3


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def read_questions(spark: SparkSession, source: str) -> DataFrame:
    """Read `question`, and `question_id` if present, from a catalog table, falling back to a Parquet path."""
    is_table = re.fullmatch(r"\w+(\.\w+){0,2}", source) and spark.catalog.tableExists(
        source
    )
    df = spark.table(source) if is_table else spark.read.parquet(escape_glob(source))
    return df.select(
        *(name for name in df.columns if name == "question_id"), "question"
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` as a stream."""
    return read_parquet_stream(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `path` recursively, using the schema of a standard input table."""
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file stream source requires a directory or a glob. A single-alternative glob lets it read one file too.
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def create_questions_df(
    spark: SparkSession, questions: Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame from a list of questions, using the list index as `question_id`."""
    ids = pa.array(range(len(questions)), pa.int64())
    arrow_table = pa.table(
        {"question_id": ids, "question": pa.array(questions, pa.string())}
    )
    return spark.createDataFrame(arrow_table, "question_id bigint, question string")
