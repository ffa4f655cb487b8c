"""Ingestion jobs for raw files and staged documents: parsing, error reporting and incremental updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.status import ERROR, SUCCESS
from askframe.operators import changes, parsing, profiling
from askframe.operators.chunking import Splitter
from askframe.plans import corpus, upkeep
from askframe.plans.workspace import Workspace
from askframe.sources import files
from askframe.sources.inputs import read_input
from askframe.sources.tables import Table


def _parse_and_report(
    raw_files: DataFrame, formats: Mapping[str, parsing.Extractor]
) -> DataFrame:
    """Parse files of the given formats, save the results, and return the union of successes and failures."""
    workspace = Workspace.scratch(raw_files.sparkSession)
    corpus.parse_files(
        workspace, raw_files.filter(parsing.has_supported_extension(formats)), formats
    )
    parsed_docs = parsing.with_typed_contents(
        workspace.table("parsed_documents").read()
    )
    errors = workspace.table("parse_errors").read()
    return parsed_docs.select(
        "path", F.lit(SUCCESS).alias("status"), "num_pages", "parsed_content"
    ).union(errors.select("path", F.lit(ERROR), F.lit(None), F.lit("")))


def parse_pdf_files(
    spark: SparkSession, data_dir: str, pdf_reader: str = "auto"
) -> DataFrame:
    """Extract text from each raw PDF into the parsed documents table, routing failures to the error table."""
    return _parse_and_report(
        read_input(spark, data_dir, "raw_files"),
        {".pdf": parsing.pdf_extractor(pdf_reader)},
    )


def parse_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse plain-text files into the same schema as PDFs, with a status per file."""
    return _parse_and_report(
        read_input(spark, data_dir, "raw_files"), parsing.TEXT_EXTRACTORS
    )


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that failed to parse, with their error messages, for manual review."""
    errors = parsing.parse_errors(read_input(spark, data_dir, "staged_docs"))
    corpus.report_failures(errors.count(), "parse")
    return errors.select("path", "modification_time", "length", "message")


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the successfully parsed files with their text and page count as typed columns."""
    parsed_docs = parsing.with_typed_contents(
        parsing.parsed_documents(read_input(spark, data_dir, "staged_docs"))
    )
    return Workspace.scratch(spark).table("parsed_documents").replace(parsed_docs)


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a PDF load silently skips, with the reason for each."""
    return files.skipped_files(read_input(spark, data_dir, "raw_files"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files with a checksum in place of their binary content."""
    return files.file_manifest(read_input(spark, data_dir, "raw_files"))


def ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse errors, parsed documents, split errors and chunks, per folder and for the whole run."""
    return profiling.ingestion_report(
        read_input(spark, data_dir, "staged_docs"), Splitter()
    )


def merge_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upload and delete events into the raw files table, avoiding a full reload."""
    table = Workspace.scratch(spark).table("raw_files")
    table.replace(read_input(spark, data_dir, "raw_files"))
    upkeep.merge_file_events(table, read_input(spark, data_dir, "file_events"))
    merged = (
        table.read()
        .withColumn("length", F.octet_length("content").cast("bigint"))
        .fillna("stored", ["origin"])
    )
    return files.file_manifest(merged).select(
        "path", "modification_time", "length", "content_md5", "origin"
    )


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the raw text files, apply the file events, and re-chunk only the files whose content changed."""
    raw_files = read_input(spark, data_dir, "raw_files").select("path", "content")
    tracked_corpus = upkeep.TrackedCorpus(
        Table.scratch(spark, "chunks", ["path"]), Splitter(), parsing.TEXT_EXTRACTORS
    )
    tracked_corpus.refresh(raw_files)
    initial_version = tracked_corpus.table.version()
    tracked_corpus.refresh(
        changes.apply_file_events(raw_files, read_input(spark, data_dir, "file_events"))
    )
    return tracked_corpus.chunks().select(
        "path",
        "chunk_pos",
        "chunk_id",
        (F.col("revision") > initial_version).alias("reworked"),
    )
