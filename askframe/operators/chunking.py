"""Split document text into overlapping chunks. Splitting runs within each partition, without a shuffle."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import PART_BYTES, make_batch_udf
from askframe.functions.splitting import split_text
from askframe.functions.status import (
    ERROR,
    ERROR_PREFIX,
    SUCCESS,
    format_error,
    succeeded,
)
from askframe.functions.text import is_blank
from askframe.functions.tokens import LengthFunction, Vocabulary
from askframe.runtime import ensure_parallelism

CHUNKER_STATUS = "chunked.chunker_status"
CHUNK_KEY = ("path", "chunk_pos")

_LOCATION_COLUMNS = ("start_offset", "first_page", "last_page")


@dataclass(frozen=True)
class Splitter:
    """Splits text at the coarsest separator that fits into chunks of at most `size`, overlapping by at most `overlap`.

    Lengths are measured in tokens if a vocabulary is given, otherwise in characters.
    """

    size: int = 1024
    overlap: int = 256
    vocabulary: Vocabulary | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap must be at least 0 and below the size {self.size}, not {self.overlap}"
            )

    def split(self, text: Column | str) -> Column:
        """Split text into a struct of `chunker_status` and parallel arrays with one element per chunk.

        The arrays are `chunked_text`, `start_offset`, `first_page` and `last_page`. Null text gets an error status.
        """
        return self.split_pages(F.array(text))

    def split_pages(self, pages: Column | str) -> Column:
        """Like `split`, for an array of page texts joined with newlines. Chunks may span pages."""
        location_fields = ", ".join(f"{name}: array<int>" for name in _LOCATION_COLUMNS)
        result_type = f"struct<chunker_status: string, chunked_text: array<string>, {location_fields}>"
        return make_batch_udf(self.opener(), result_type, PART_BYTES)(pages)

    def opener(self) -> Callable[[], Callable[[pa.Array], pa.Array]]:
        """Return a per-task initializer that builds the Arrow batch function used by `split_pages`."""
        size, overlap = self.size, self.overlap
        make_length_fn = self.vocabulary.opener() if self.vocabulary else lambda: len
        array_fields = {
            "chunked_text": pa.list_(pa.string()),
            **dict.fromkeys(_LOCATION_COLUMNS, pa.list_(pa.int32())),
        }
        result_type = pa.struct({"chunker_status": pa.string(), **array_fields})

        def init_task() -> Callable[[pa.Array], pa.Array]:
            length_fn = make_length_fn()
            return lambda batch: pa.array(
                [_split_pages(row.as_py(), size, overlap, length_fn) for row in batch],
                result_type,
            )

        return init_task


def _split_pages(
    pages: list[str | None] | None, size: int, overlap: int, length_fn: LengthFunction
) -> tuple:
    try:
        if pages is None or None in pages:
            raise ValueError("the document has no text")
        chunks = split_text("\n".join(pages), size, overlap, length_fn)
    except Exception as error:
        return ERROR_PREFIX + format_error(error), [], [], [], []
    page_starts = list(accumulate((len(page) + 1 for page in pages), initial=0))
    return (
        SUCCESS,
        [text for _, text in chunks],
        [start for start, _ in chunks],
        [bisect_right(page_starts, start) for start, _ in chunks],
        [bisect_right(page_starts, start + len(text) - 1) for start, text in chunks],
    )


def split_documents(
    documents: DataFrame, splitter: Splitter, text_column: str = "parsed_content"
) -> DataFrame:
    """Replace the text column with `chunked`, the struct returned by `Splitter.split`."""
    return (
        ensure_parallelism(documents)
        .withColumn("chunked", splitter.split(text_column))
        .drop(text_column)
    )


def split_errors(split_df: DataFrame) -> DataFrame:
    """Return the documents that failed to split, with their `chunker_status`."""
    return (
        split_df.filter(~succeeded(CHUNKER_STATUS))
        .withColumn("chunker_status", F.col(CHUNKER_STATUS))
        .drop("chunked")
    )


def explode_chunks(
    split_df: DataFrame, places: bool = False, keep_chunkless: bool = False
) -> DataFrame:
    """Explode to one row per chunk occurrence: zero-based `chunk_pos`, `chunked_text` and `chunk_id` (the text's MD5).

    `places` adds the chunk's offset and page range. `keep_chunkless` keeps each document without chunks as one row
    with null chunk columns.
    """
    passthrough_columns = split_df.drop("chunked").columns
    fields = ["chunked_text", *(_LOCATION_COLUMNS if places else ())]
    explode = F.posexplode_outer if keep_chunkless else F.posexplode
    zipped = F.arrays_zip(*(F.col(f"chunked.{field}").alias(field) for field in fields))
    chunks = split_df.select(
        *passthrough_columns, explode(zipped).alias("chunk_pos", "_chunk")
    )
    return chunks.select(
        *passthrough_columns,
        "chunk_pos",
        "_chunk.*",
        F.md5("_chunk.chunked_text").alias("chunk_id"),
    )


def chunk_texts(
    documents: DataFrame, splitter: Splitter, text_column: str = "parsed_content"
) -> DataFrame:
    """Split and explode in one step. Documents that fail to split or have no text produce no rows."""
    return explode_chunks(split_documents(documents, splitter, text_column))


def chunk_pages(documents: DataFrame, splitter: Splitter) -> DataFrame:
    """Chunk documents that have `pages`, keeping each chunk's offset and page range for citations."""
    return explode_chunks(
        documents.withColumn("chunked", splitter.split_pages("pages")).drop("pages"),
        places=True,
    )


def find_documents_without_chunks(
    documents: DataFrame, text_column: str = "parsed_content"
) -> DataFrame:
    """Return the documents that produce no chunks, with a `reason`: `ERROR` for null text, `NO_TEXT` for blank text.

    Splitting only ever discards whitespace, so this check needs no splitter.
    """
    is_missing = F.col(text_column).isNull()
    reason = F.when(is_missing, ERROR).otherwise("NO_TEXT")
    return (
        documents.filter(is_missing | is_blank(text_column))
        .withColumn("reason", reason)
        .drop(text_column)
    )


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate on the index key, `chunk_id`, keeping the smallest `path` and `chunked_text`."""
    return chunks.groupBy("chunk_id").agg(
        F.min("path").alias("path"), F.min("chunked_text").alias("chunked_text")
    )


def document_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Return the distinct pairs of `path` and `chunk_id`."""
    return chunks.select("path", "chunk_id").distinct()


def count_chunk_occurrences(chunks: DataFrame) -> DataFrame:
    """Count the distinct `occurrences` and `documents` for each `chunk_id`."""
    per_document = chunks.groupBy("chunk_id", "path").agg(
        F.count_distinct("chunk_pos").alias("places")
    )
    return per_document.groupBy("chunk_id").agg(
        F.sum("places").alias("occurrences"), F.count("*").alias("documents")
    )
