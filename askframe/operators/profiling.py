"""Profiling and data quality reports for a document library, before and after indexing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import map_batches, slices_by_weight, to_lists
from askframe.functions.paths import ALL_FOLDERS, folder_of
from askframe.functions.status import succeeded
from askframe.functions.text import wording
from askframe.functions.tokens import Vocabulary, token_count
from askframe.functions.vectors import VectorSpace
from askframe.operators.aggregates import single_row_df
from askframe.operators.chunking import (
    CHUNKER_STATUS,
    Splitter,
    split_documents,
    deduplicate_chunks,
)
from askframe.operators.parsing import PARSER_STATUS, with_typed_contents
from askframe.runtime import ensure_parallelism

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
_SWEEP_BATCH_BYTES = 1024**2
_QUANTILE_ACCURACY = 1000
# Pre-merge the per-task frequent-items sketches into this many groups so that no single task merges them all.
_SKETCH_MERGE_GROUPS = 256


def _rollup_by_folder(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by the folder of `path` and add a grand total row, which is present even for empty input."""
    exploded = df.withColumn(
        "folder", F.explode(F.array(folder_of("path"), F.lit(ALL_FOLDERS)))
    )
    total_placeholder = single_row_df(df.sparkSession).select(
        F.lit(ALL_FOLDERS).alias("folder")
    )
    return (
        exploded.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("folder")
        .agg(*aggregates)
    )


def ingestion_report(staged: DataFrame, splitter: Splitter) -> DataFrame:
    """Count `files`, `parse_errors`, `parsed`, `split_errors` and `chunks` per `folder`, with run totals under `/`."""
    is_parsed = succeeded(PARSER_STATUS)
    documents = with_typed_contents(staged, "parsing.doc_parsed_contents").select(
        "path",
        is_parsed.alias("parsed"),
        F.when(is_parsed, F.col("parsed_content")).alias("parsed_content"),
    )
    outcomes = split_documents(documents, splitter).select(
        "path",
        "parsed",
        succeeded(CHUNKER_STATUS).alias("split"),
        F.size("chunked.chunked_text").alias("chunks"),
    )
    return _rollup_by_folder(
        outcomes,
        F.count("path").alias("files"),
        F.count_if(~F.col("parsed")).alias("parse_errors"),
        F.count_if("parsed").alias("parsed"),
        F.count_if(F.col("parsed") & ~F.col("split")).alias("split_errors"),
        F.sum(F.zeroifnull("chunks")).alias("chunks"),
    )


def chunk_size_sweep(
    documents: DataFrame,
    splitters: Sequence[Splitter],
    text_column: str = "parsed_content",
) -> DataFrame:
    """Return total and distinct chunk and character counts, and the maximum chunks per document, for each splitter.

    The input is read once and only chunk digests are shuffled. One worker per task runs all splitters on a few texts
    at a time, so its memory does not grow with the number of splitters or the number of chunks in a batch.
    """
    split_factories = [splitter.opener() for splitter in splitters]
    column_names = [f"texts_{i}" for i in range(len(splitters))]

    def apply_splitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_functions = [factory() for factory in split_factories]
        for batch in batches:
            for span in slices_by_weight(
                pc.binary_length(batch[0]).fill_null(0).to_numpy(), _SWEEP_BATCH_BYTES
            ):
                pages = to_lists(batch[0][span], np.ones(span.stop - span.start, int))
                yield pa.record_batch(
                    [split(pages).field("chunked_text") for split in split_functions],
                    column_names,
                )

    def build_config_struct(splitter: Splitter, *extra_fields: Column) -> Column:
        return F.struct(
            F.lit(splitter.size).alias("chunk_size"),
            F.lit(splitter.overlap).alias("chunk_overlap"),
            *extra_fields,
        )

    config_columns = ["chunk_size", "chunk_overlap"]
    splits = F.array(
        *(
            build_config_struct(splitter, F.col(name).alias("texts"))
            for splitter, name in zip(splitters, column_names)
        )
    )
    chunks = (
        map_batches(
            ensure_parallelism(documents.select(text_column)),
            apply_splitters,
            ", ".join(f"{name} array<string>" for name in column_names),
        )
        .select(splits.alias("splits"))
        .select(F.inline("splits"))
        .withColumn("in_document", F.size("texts"))
        .select(*config_columns, "in_document", F.explode("texts").alias("chunk"))
    )
    distinct_chunks = chunks.groupBy(
        *config_columns, F.unhex(F.sha2("chunk", 256)).alias("digest")
    ).agg(
        F.count("*").alias("copies"),
        F.max(F.length("chunk")).alias("chars"),
        F.max("in_document").alias("in_document"),
    )
    all_configs = single_row_df(documents.sparkSession).select(
        F.inline(F.array(*map(build_config_struct, splitters)))
    )
    return (
        distinct_chunks.unionByName(all_configs, allowMissingColumns=True)
        .groupBy(config_columns)
        .agg(
            F.sum("copies").alias("chunks"),
            F.count("digest").alias("distinct_chunks"),
            F.sum(F.col("copies") * F.col("chars")).alias("total_chars"),
            F.sum("chars").alias("distinct_chars"),
            F.max("in_document").cast("bigint").alias("max_chunks"),
        )
        .fillna(0)
    )


def compute_token_volume(
    chunks: DataFrame, vocabulary: Vocabulary, token_limit: int = Splitter.size
) -> DataFrame:
    """Count the tokens needed to embed the distinct chunks, and the `oversized` chunks, per `folder`."""
    token_counts = deduplicate_chunks(chunks).select(
        folder_of("path").alias("folder"),
        token_count("chunked_text", vocabulary).cast("bigint").alias("count"),
    )
    return token_counts.groupBy("folder").agg(
        F.count("*").alias("chunks"),
        F.sum("count").alias("tokens"),
        F.max("count").alias("max_tokens"),
        F.count_if(F.col("count") > token_limit).alias("oversized"),
    )


def estimate_index_size(chunks: DataFrame) -> DataFrame:
    """Profile rows, documents, distinct chunks and chunk lengths per `folder` and overall, using single-pass sketches."""

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _DISTINCT_SKETCH_BITS))

    quantiles = F.percentile_approx("chars", [0.5, 0.95], _QUANTILE_ACCURACY)
    return _rollup_by_folder(
        chunks.select("path", "chunk_id", F.length("chunked_text").alias("chars")),
        F.count("path").alias("chunk_rows"),
        estimate_distinct_count("path").alias("documents"),
        estimate_distinct_count("chunk_id").alias("distinct_chunks"),
        quantiles[0].alias("median_chars"),
        quantiles[1].alias("p95_chars"),
    )


def find_frequent_questions(
    questions: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return each `wording` covering at least `min_support` of the non-empty wordings, with approximate `times_asked`.

    Nothing below `min_support - tolerance` is reported, and the count error is at most `tolerance` times the number of
    questions. Only fixed-size frequent-items sketches are shuffled, not the questions.
    """
    # A sketch tracking m items has an error of at most 2.7 / m of the rows, so this stays within half the tolerance.
    max_items_tracked = math.ceil(5.4 / tolerance)
    normalized = ensure_parallelism(questions.select("question")).select(
        wording("question").alias("wording")
    )
    sketches = (
        normalized.withColumn(
            "merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
        )
        .filter(F.col("wording") != "")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(wording, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("asked"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant produces no group when the input is empty.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("asked").alias("asked"),
        )
    )
    max_candidates = math.ceil(1 / (min_support - tolerance))
    candidates = sketches.select(
        "asked", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    )
    frequent_items = candidates.filter(
        F.col("count") >= (min_support - tolerance / 2) * F.col("asked")
    )
    return frequent_items.select(
        F.col("item").alias("wording"), F.col("count").alias("times_asked")
    )


def audit_index(chunks: DataFrame, vectors: DataFrame, space: VectorSpace) -> DataFrame:
    """Return each `chunk_id` to embed, delete or repair in an exported index, with its `indexed_path` and `table_path`.

    `problem` is the first match among `missing`, `orphan`, `wrong_model`, `broken_vector` and `wrong_path`.
    """
    defect = F.when(~space.has_model(), "wrong_model").when(
        ~space.has_sound_vector(), "broken_vector"
    )
    combined = chunks.select(
        "chunk_id", "path", F.lit(True).alias("in_table")
    ).unionByName(
        vectors.select(
            "chunk_id", "path", F.lit(True).alias("in_index"), defect.alias("defect")
        ),
        allowMissingColumns=True,
    )
    by_chunk_path = combined.groupBy("chunk_id", "path").agg(
        *(F.max(name).alias(name) for name in combined.columns[2:])
    )
    by_chunk = by_chunk_path.groupBy("chunk_id").agg(
        F.min(F.when(F.col("in_index"), F.col("path"))).alias("indexed_path"),
        F.min(F.when(F.col("in_table"), F.col("path"))).alias("table_path"),
        F.max("defect").alias("defect"),
        F.count_if(F.col("in_index") & F.col("in_table")).alias("agreeing"),
    )
    problem = F.coalesce(
        F.when(F.col("indexed_path").isNull(), "missing").when(
            F.col("table_path").isNull(), "orphan"
        ),
        "defect",
        F.when(F.col("agreeing") == 0, "wrong_path"),
    )
    return by_chunk.select(
        "chunk_id", problem.alias("problem"), "indexed_path", "table_path"
    ).dropna(subset=["problem"])
