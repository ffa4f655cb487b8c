"""Pipeline that builds a source-mixed, tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.llm.defaults import (
    read_quality_labels,
    read_table,
    standard_mix,
    tokenizer_file,
)
from askframe.llm.frames import refresh_char_count
from askframe.llm.jaccard_join import drop_near_duplicates
from askframe.llm.lexicon_encoding import BytePairCodec
from askframe.llm.line_spread import remove_boilerplate_lines
from askframe.llm.quality_rules import filter_by_quality_rules, learn_quality_rules
from askframe.llm.texts import WORD
from askframe.runtime import new_scratch_path, ensure_parallelism
from askframe.sources.storage import escape_glob


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the fixed rules or the decision list learned from the labels."""
    return filter_by_quality_rules(
        ensure_parallelism(docs),
        learn_quality_rules(docs, read_quality_labels(spark, sf_dir)),
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from all but their first document; drop documents with no words."""
    cleaned = remove_boilerplate_lines(docs, keep_first=True, count_as=None)
    return refresh_char_count(cleaned.filter(F.col("text").rlike(WORD)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Repeated documents keep their `doc_id`."""
    return refresh_char_count(standard_mix(docs).apply(docs, epoch_as=None))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and return `doc_id, source, n_tokens, ids`. Null text yields no tokens."""
    codec = BytePairCodec(tokenizer_file("byte_bpe_50k.json"))
    encoded = codec.encode(ensure_parallelism(docs), codec.compile_lexicon(docs))
    return encoded.select(
        "doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
