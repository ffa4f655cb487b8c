"""Jobs that run the training-data operators on Parquet tables with production settings, given `(spark, data_dir)`."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.llm.defaults import (
    read_quality_labels,
    read_table,
    standard_mix,
    tokenizer_file,
)
from askframe.llm.graph_search import search_graph
from askframe.llm.host_reputation import compute_host_reputation, classify_urls
from askframe.llm.jaccard_join import find_similar_groups
from askframe.llm.lexicon_encoding import BytePairCodec
from askframe.llm.line_spread import remove_boilerplate_lines
from askframe.llm.neighbour_graph import build_graph
from askframe.llm.quality_classifier import score_quality, train_quality_network
from askframe.llm.quality_rules import apply_quality_rules, learn_quality_rules
from askframe.llm.texts import lengths_to_offsets, make_sliced_udf
from askframe.llm.token_counts import WordPieceVocabulary, count_word_pieces
from askframe.llm.token_files import TokenFiles, token_ids
from askframe.llm.urls import UrlRule, url_path
from askframe.operators.joins import skew_join
from askframe.runtime import new_scratch_path, ensure_parallelism

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.7


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings in a neighbour graph and find the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).hits


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and a decision list learned from the labels."""
    rules = learn_quality_rules(
        read_table(spark, data_dir, "documents"), read_quality_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(_read_documents(spark, data_dir), rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document."""
    documents = read_table(spark, data_dir, "documents")
    return standard_mix(documents).plan(documents)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(?:\.html?|/)?\z", 1
    ).try_cast("bigint")
    labelled = skew_join(
        pages.select("url", doc_id.alias("doc_id")),
        doc_labels.hint("merge"),
        "doc_id",
        "left",
    )
    return classify_urls(pages, compute_host_reputation(labelled), URL_RULES).drop(
        "url"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word pieces in each document using greedy tokenization with a 32,000-token vocabulary."""
    vocabulary = WordPieceVocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    counts = count_word_pieces(_read_documents(spark, data_dir), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and count each document's matches."""
    return find_similar_groups(_read_documents(spark, data_dir))


def _crc32_of_lists(lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Parquet, then read back each document's position, length and checksum."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    ids = token_ids(
        tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT_ID, by_word=True
    )
    files.write(read_table(spark, data_dir, "documents"), ids)
    return files.positions(
        ids_crc32=make_sliced_udf(lambda: _crc32_of_lists, "bigint")("ids")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return SHA-256 digests of the ids and decoded text."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    codec = BytePairCodec(tokenizer_file("byte_bpe_50k.json"))
    return codec.round_trip(documents, codec.compile_lexicon(documents)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level network trained with 25% of the documents held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    train_labels = read_quality_labels(spark, data_dir).filter(~held_out)
    network = train_quality_network(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = score_quality(_read_documents(spark, data_dir), network)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
