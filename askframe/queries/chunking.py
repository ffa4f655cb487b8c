"""Jobs that split documents into chunks and compute chunk size statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.status import ERROR
from askframe.functions.tokens import MULTILINGUAL_VOCABULARY, Vocabulary, token_count
from askframe.operators import chunking, parsing, profiling
from askframe.operators.chunking import Splitter
from askframe.plans import corpus
from askframe.plans.workspace import Workspace
from askframe.runtime import materialize_with_metrics
from askframe.sources.inputs import read_input

HUGGING_FACE_VOCABULARY = "byte_bpe_50k.json"
SWEPT_SPLITTERS = (Splitter(256, 64), Splitter(512, 128), Splitter(1024, 256))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.select_document_texts(read_input(spark, data_dir, "staged_docs"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed documents into overlapping chunks by token count and save the chunk table."""
    splitter = Splitter(vocabulary=Vocabulary.named())
    workspace = Workspace.scratch(spark)
    corpus.chunk_documents(workspace, _read_document_texts(spark, data_dir), splitter)
    return workspace.table("chunks").read()


def split_by_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed documents by character count at paragraph, line and word boundaries."""
    return chunking.chunk_texts(_read_document_texts(spark, data_dir), Splitter())


def split_by_hf_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed documents using a Hugging Face tokenizer file, as shipped with embedding models."""
    return chunking.chunk_texts(
        _read_document_texts(spark, data_dir),
        Splitter(vocabulary=Vocabulary.named(HUGGING_FACE_VOCABULARY)),
    )


def split_by_multilingual_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed documents using a multilingual vocabulary and count the tokens in each resulting chunk."""
    vocabulary = Vocabulary.named(MULTILINGUAL_VOCABULARY)
    chunks = chunking.chunk_texts(
        _read_document_texts(spark, data_dir), Splitter(vocabulary=vocabulary)
    )
    return chunks.withColumn("tokens", token_count("chunked_text", vocabulary))


def chunk_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parsed documents with no chunks: failed splits and blank texts that would otherwise be silently dropped."""
    parsed = parsing.with_typed_contents(
        parsing.parsed_documents(read_input(spark, data_dir, "staged_docs"))
    )
    docs_without_chunks = chunking.find_documents_without_chunks(parsed).select(
        "path", "length", "reason"
    )
    docs_without_chunks, metrics = materialize_with_metrics(
        docs_without_chunks, errors=F.count_if(F.col("reason") == ERROR)
    )
    corpus.report_failures(metrics["errors"], "split")
    return docs_without_chunks


def chunks_with_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the text files, recording each chunk's offset and page range for page-level citations."""
    text_files = read_input(spark, data_dir, "raw_files").filter(
        parsing.has_supported_extension(parsing.TEXT_EXTRACTORS)
    )
    chunks = chunking.chunk_pages(
        parsing.extract_pages(text_files, parsing.TEXT_EXTRACTORS), Splitter()
    )
    return chunks.select(
        "path", "chunk_pos", "chunk_id", "start_offset", "first_page", "last_page"
    )


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index size and text volume across chunk settings before incurring embedding costs."""
    return profiling.chunk_size_sweep(
        _read_document_texts(spark, data_dir), SWEPT_SPLITTERS
    )


def unique_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks by `chunk_id` and add their occurrence and document counts."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    return chunking.deduplicate_chunks(chunks).join(
        chunking.count_chunk_occurrences(chunks), "chunk_id"
    )


def embedding_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens to embed and the chunks over the size limit in each folder."""
    return profiling.compute_token_volume(
        read_input(spark, data_dir, "doc_chunks"), Vocabulary.named()
    )


def approx_index_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate document counts, distinct chunk counts and chunk lengths per folder, for index sizing."""
    return profiling.estimate_index_size(read_input(spark, data_dir, "doc_chunks"))
