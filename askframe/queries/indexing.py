"""Jobs that embed chunks, keep the index in sync and track the chunk table's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.models.embedders import DEFAULT_EMBEDDER, Embedder
from askframe.operators import changes, embedding, profiling
from askframe.operators.chunking import CHUNK_KEY, deduplicate_chunks
from askframe.plans import index, upkeep
from askframe.plans.workspace import Workspace
from askframe.queries.stored_vectors import CURRENT_SPACE
from askframe.sources.inputs import read_input


def embed_text(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed every distinct chunk and every question, using the offline embedder by default."""
    chunks = deduplicate_chunks(read_input(spark, data_dir, "doc_chunks")).select(
        F.lit("chunk").alias("kind"),
        F.col("chunk_id").alias("item_id"),
        F.col("chunked_text").alias("text"),
    )
    questions = read_input(spark, data_dir, "questions").select(
        F.lit("question"), F.col("question_id").cast("string"), "question"
    )
    return embedding.embed_text(chunks.union(questions), "text", embedder).drop("text")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the vector index, with one entry per chunk id."""
    table = Workspace.scratch(spark).table("index")
    index.build_index(table, read_input(spark, data_dir, "doc_chunks"))
    return table.read().select(
        "chunk_id", "path", "chunked_text", "embedding", "norm", "model_id"
    )


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the chunk table, apply its change feed, and sync the index, embedding only the new texts."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    table = Workspace.scratch(spark).table("index")
    index.build_index(table, chunks)
    initial_version = table.version()
    index.sync_index(
        table,
        changes.apply_change_feed(chunks, read_input(spark, data_dir, "chunk_feed")),
    )
    origin = F.when(F.col("embedded_in") > initial_version, "embedded").otherwise(
        "kept"
    )
    return table.read().select("chunk_id", "path", "embedding", origin.alias("origin"))


def apply_chunk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the row-level change feed into a saved copy of the chunk table."""
    table = Workspace.scratch(spark).table("chunks")
    upkeep.seed_chunk_table(table, read_input(spark, data_dir, "doc_chunks"))
    upkeep.merge_chunk_feed(table, read_input(spark, data_dir, "chunk_feed"))
    return table.read()


def chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the chunk table before and after applying its change feed and classify each changed index key."""
    old_snapshot = read_input(spark, data_dir, "doc_chunks").select(
        *CHUNK_KEY, "chunk_id"
    )
    return changes.diff_chunk_snapshots(
        old_snapshot,
        changes.apply_change_feed(
            old_snapshot, read_input(spark, data_dir, "chunk_feed")
        ),
    )


def chunk_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chunk table's version history for point-in-time lookups of document content."""
    return changes.chunk_lifetimes(
        read_input(spark, data_dir, "doc_chunks"),
        read_input(spark, data_dir, "chunk_feed"),
    )


def index_churn_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of texts to embed or remove and the resulting index size for each commit."""
    return changes.index_churn(
        read_input(spark, data_dir, "doc_chunks"),
        read_input(spark, data_dir, "chunk_feed"),
    )


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an exported index with the chunk table and list the entries to embed, delete or repair."""
    chunks, vectors = (
        read_input(spark, data_dir, table) for table in ("doc_chunks", "chunk_vectors")
    )
    return profiling.audit_index(chunks, vectors, CURRENT_SPACE)
