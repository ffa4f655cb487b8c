"""Extract text from binary files. An unreadable file produces a row with an error status instead of failing the job."""

from __future__ import annotations

import importlib.util
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import PART_BYTES, make_batch_udf
from askframe.functions.paths import is_hidden
from askframe.functions.pdf import MAX_STREAM_BYTES, read_simple_pdf, read_with_pypdf
from askframe.functions.status import (
    format_error,
    status_message,
    status_from_error,
    succeeded,
)
from askframe.runtime import ensure_parallelism

# Maps a binary column to a struct of `pages` (an array of strings) and `error`. Exactly one of the two is null.
Extractor = Callable[[Column], Column]

PARSER_STATUS = "parsing.parser_status"

_EXTRACTION_SCHEMA = "struct<pages: array<string>, error: string>"
_UNREADABLE_FILE_MESSAGE = "the file could not be read"


def text_extractor(content: Column) -> Column:
    """Decode the content as strict UTF-8 and split it into pages on form feeds."""
    text = content.cast("string")
    error = F.when(content.isNull(), _UNREADABLE_FILE_MESSAGE).when(
        ~F.is_valid_utf8(text), "the file is not valid UTF-8"
    )
    return F.struct(
        F.split(F.try_validate_utf8(text), "\f").alias("pages"), error.alias("error")
    )


def python_extractor(read_pages: Callable[[bytes], list[str]]) -> Extractor:
    """Build an extractor from a function that returns the text of each page or raises on failure."""

    def extract_file(content: bytes | None) -> tuple[list[bytes] | None, str | None]:
        if content is None:
            return None, _UNREADABLE_FILE_MESSAGE
        try:
            return [page.encode(errors="replace") for page in read_pages(content)], None
        except Exception as error:
            return None, format_error(error)

    def extract_batch(contents: pa.Array) -> pa.Array:
        encoded = contents.dictionary_encode(null_encoding="encode")
        result_type = pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        results = pa.array(
            [extract_file(content.as_py()) for content in encoded.dictionary],
            result_type,
        )
        return results.take(encoded.indices)

    return lambda content: make_batch_udf(
        lambda: extract_batch, _EXTRACTION_SCHEMA, PART_BYTES
    )(content)


def pdf_extractor(
    reader: str = "auto", max_stream_bytes: int = MAX_STREAM_BYTES
) -> Extractor:
    """Build a PDF extractor using `pypdf` or the built-in `simple` reader. `auto` selects `pypdf` if it is installed.

    The simple reader rejects files with a content stream larger than `max_stream_bytes` after decompression.
    """
    readers = {
        "simple": partial(read_simple_pdf, max_stream_bytes=max_stream_bytes),
        "pypdf": read_with_pypdf,
    }
    readers["auto"] = readers[
        "pypdf" if importlib.util.find_spec("pypdf") else "simple"
    ]
    if reader not in readers:
        raise ValueError(
            f"the PDF reader must be one of {', '.join(readers)}, not {reader!r}"
        )
    if reader == "pypdf" and importlib.util.find_spec("pypdf") is None:
        raise ImportError(
            "the pypdf reader needs the pypdf package, here and on the executors"
        )
    return python_extractor(readers[reader])


# Extractors keyed by file extension.
PDF_EXTRACTORS: Mapping[str, Extractor] = {".pdf": pdf_extractor()}
TEXT_EXTRACTORS: Mapping[str, Extractor] = {".txt": text_extractor}
ALL_EXTRACTORS: Mapping[str, Extractor] = {**PDF_EXTRACTORS, **TEXT_EXTRACTORS}


def has_supported_extension(formats: Mapping[str, Extractor]) -> Column:
    """Return whether `path` ends with one of the extensions in `formats` (case-sensitive)."""
    is_supported = F.lit(False)
    for extension in formats:
        is_supported |= F.col("path").endswith(extension)
    return is_supported


def filter_source_files(
    files: DataFrame, formats: Mapping[str, Extractor]
) -> DataFrame:
    """Keep files with a supported extension, excluding hidden files and folders."""
    return files.filter(has_supported_extension(formats) & ~is_hidden("path"))


def extract_pages(
    files: DataFrame, formats: Mapping[str, Extractor] = ALL_EXTRACTORS
) -> DataFrame:
    """Replace `content` with `pages` (null on failure) and `parser_status`, selecting the extractor by extension."""
    extracted = F.struct(F.lit(None), F.lit("no extractor for this file ending")).cast(
        _EXTRACTION_SCHEMA
    )
    for extension, extractor in formats.items():
        has_extension = F.col("path").endswith(extension)
        extracted = F.when(
            has_extension, extractor(F.when(has_extension, F.col("content")))
        ).otherwise(extracted)
    return (
        ensure_parallelism(files)
        .withColumn("_extracted", extracted)
        .withColumns(
            {
                "pages": F.col("_extracted.pages"),
                "parser_status": status_from_error(F.col("_extracted.error")),
            }
        )
        .drop("content", "_extracted")
    )


def parse_documents(
    files: DataFrame, formats: Mapping[str, Extractor] = ALL_EXTRACTORS
) -> DataFrame:
    """Replace `content` by the struct `parsing`: a `parser_status` and the map `doc_parsed_contents`.

    The map holds `num_pages` and `parsed_content`, the pages joined by line feeds. Both are empty on failure.
    """
    contents = F.create_map(
        F.lit("num_pages"),
        F.coalesce(F.array_size("pages").cast("string"), F.lit("")),
        F.lit("parsed_content"),
        F.concat_ws("\n", "pages"),
    )
    parsing = F.struct(contents.alias("doc_parsed_contents"), "parser_status")
    return (
        extract_pages(files, formats)
        .withColumn("parsing", parsing)
        .drop("pages", "parser_status")
    )


def parse_errors(staged: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their `parser_status` and its error `message`."""
    error_columns = {
        "parser_status": F.col(PARSER_STATUS),
        "message": status_message(PARSER_STATUS),
    }
    return (
        staged.filter(~succeeded(PARSER_STATUS))
        .withColumns(error_columns)
        .drop("parsing")
    )


def parsed_documents(staged: DataFrame) -> DataFrame:
    """The files that were parsed, with `doc_parsed_contents` lifted out of `parsing`."""
    contents = F.col("parsing.doc_parsed_contents")
    return (
        staged.filter(succeeded(PARSER_STATUS))
        .withColumn("doc_parsed_contents", contents)
        .drop("parsing")
    )


def with_typed_contents(
    documents: DataFrame, contents_column: str = "doc_parsed_contents"
) -> DataFrame:
    """Replace the map with `num_pages` (integer) and `parsed_content` columns, each null if missing or invalid."""
    num_pages = F.try_element_at(contents_column, F.lit("num_pages"))
    typed_columns = {
        "num_pages": F.when(num_pages.rlike(r"\A[0-9]{1,9}\z"), num_pages).cast("int"),
        "parsed_content": F.try_element_at(contents_column, F.lit("parsed_content")),
    }
    return documents.withColumns(typed_columns).drop(contents_column)


def select_document_texts(staged: DataFrame) -> DataFrame:
    """Select `path` and `parsed_content` for the successfully parsed files."""
    return with_typed_contents(parsed_documents(staged)).select(
        "path", "parsed_content"
    )
