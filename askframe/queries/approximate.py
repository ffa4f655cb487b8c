"""Jobs that build and search approximate nearest neighbor (ANN) indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.operators import probing
from askframe.operators.cells import Cells, CellTree
from askframe.operators.changes import apply_change_feed
from askframe.plans.approximate import CellIndex, CompressedIndex
from askframe.plans.index import build_index, open_index, sync_index
from askframe.plans.workspace import Workspace
from askframe.queries.stored_vectors import (
    CURRENT_SPACE,
    chunk_vectors,
    question_vectors,
)
from askframe.runtime import new_scratch_path, ensure_parallelism
from askframe.sources.inputs import read_input

CELL_COUNT = 64
PROBED_CELLS = 8
PROBE_COUNTS = (1, 2, 4, 8, 16, 32, 64)


def _assign_fixed_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Cells]:
    vectors = chunk_vectors(spark, data_dir).select("chunk_id", "embedding")
    fixed_cells = Cells.around_first(vectors, CELL_COUNT)
    return fixed_cells.assign(ensure_parallelism(vectors)), fixed_cells


def ann_join(
    spark: SparkSession,
    data_dir: str,
    recall: float = probing.DEFAULT_RECALL,
    depth: int = 1,
) -> DataFrame:
    """Train and save an inverted file (IVF) index, then retrieve the approximate top four chunks per question."""
    index = CellIndex.build(
        new_scratch_path(spark, "cell_index"),
        chunk_vectors(spark, data_dir),
        depth=depth,
    )
    return index.search(question_vectors(spark, data_dir), recall=recall)


def cell_probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe only the cells nearest to each question, using fixed centroids for deterministic results."""
    assigned_vectors, fixed_cells = _assign_fixed_cells(spark, data_dir)
    return probing.probe_search(
        question_vectors(spark, data_dir),
        assigned_vectors,
        CellTree(fixed_cells),
        PROBED_CELLS,
    )


def probe_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and candidate pairs at each probe count, to tune the number of cells searched."""
    return probing.compute_recall_curve(
        question_vectors(spark, data_dir),
        *_assign_fixed_cells(spark, data_dir),
        PROBE_COUNTS,
    )


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors into cells and save the index partitioned by cell."""
    vectors = chunk_vectors(spark, data_dir)
    index = CellIndex.build(
        new_scratch_path(spark, "cell_index"),
        vectors,
        top_cells=CELL_COUNT,
        folders=CELL_COUNT,
    )
    return index.tree.top.with_cohesion(index.entries).select(
        "chunk_id", "cell_id", "score"
    )


def sync_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index from the text index, apply the change feed and sync the cells without retraining."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    index_table = Workspace.scratch(spark).table("index")
    location = new_scratch_path(spark, "cell_index")
    build_index(index_table, chunks)
    CellIndex.following(location, open_index(index_table))
    sync_index(
        index_table,
        apply_change_feed(chunks, read_input(spark, data_dir, "chunk_feed")),
    )
    return CellIndex.following(location, open_index(index_table)).entries.select(
        "chunk_id", "cell_id"
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's four approximate nearest neighbors, to suggest as additional sources."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    return probing.find_related_documents(
        chunks, chunk_vectors(spark, data_dir), CURRENT_SPACE.dimensions
    )


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quantizer, save the index vectors as 16-byte codes and return the reconstructed vectors."""
    vectors = chunk_vectors(spark, data_dir)
    index = CompressedIndex.build(
        new_scratch_path(spark, "compressed_index"), vectors, CURRENT_SPACE.dimensions
    )
    return index.restored()


def compressed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index quantized to 16 bytes per chunk, using the full vectors only to rerank the top candidates."""
    vectors = chunk_vectors(spark, data_dir)
    index = CompressedIndex.build(
        new_scratch_path(spark, "compressed_index"), vectors, CURRENT_SPACE.dimensions
    )
    return index.search(question_vectors(spark, data_dir), vectors)
