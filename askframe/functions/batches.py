"""Arrow UDF wrappers and vectorized Arrow/NumPy conversions that avoid per-row Python objects."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askframe.runtime import ship_package

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maximum size of a vocabulary or trained model that can be broadcast to the executors.
MAX_MODEL_BYTES = 256 * 1024**2
# Batch slice size for operations whose working memory is many times their input size.
PART_BYTES = 1024**2

# Python regex for a run of Unicode letters and numbers.
_WORD = re.compile(r"[^\W_]+")


def make_batch_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    max_slice_bytes: int | None = None,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to an Arrow array.

    `func_factory` runs once per task and returns that function, so clients and vocabularies are not initialized per
    row. The UDF is marked non-deterministic to prevent Spark from re-evaluating it for a filter on its output.
    If `max_slice_bytes` is set, each batch is first split to that size limit with `in_parts`.
    """
    ship_package(SparkSession.active())

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in (
                in_parts(columns, max_slice_bytes) if max_slice_bytes else [columns]
            ):
                yield func(*batch_slice)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        release_freed_memory()

    return F.arrow_udf(apply, return_type).asNondeterministic()


def in_parts(
    columns: Sequence[pa.Array], max_bytes: int = PART_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """Split columns into consecutive row slices of at most `max_bytes`. An oversized row gets its own slice."""
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > max_bytes:
        yield from in_parts([column[:midpoint] for column in columns], max_bytes)
        yield from in_parts([column[midpoint:] for column in columns], max_bytes)
    else:
        yield columns


def map_batches(
    df: DataFrame, func: BatchMapper, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` to each partition's Arrow batches."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_freed_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, group_cols: list[str], func: BatchMapper, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` to each group's Arrow batches."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return df.groupBy(*group_cols).applyInArrow(apply, schema)


def release_freed_memory() -> None:
    """Return memory freed by a finished task to the operating system.

    Spark keeps idle Python workers and reuses them in turn. Each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """Return glibc's `malloc_trim`, which releases free pages from a fragmented heap, or None if unavailable."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def broadcast_bounded(value: object, size_bytes: int) -> Broadcast:
    """Broadcast a model to the executors, raising ValueError if `size_bytes` exceeds `MAX_MODEL_BYTES`."""
    if size_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size_bytes} bytes is over the broadcast limit of {MAX_MODEL_BYTES}"
        )
    return SparkSession.active().sparkContext.broadcast(value)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as one array, avoiding the copy that `combine_chunks` makes even for a single chunk."""
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    vectors = to_contiguous_array(vectors)
    lengths = pc.unique(vectors.value_lengths()).to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"vectors must be present and equally long, but have the lengths {lengths}"
        )
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), lengths[0] if lengths else 0)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return to_lists(matrix.reshape(-1), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a fixed-size binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(row_bytes),
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix))],
    )


def list_fingerprints(lists: pa.ListArray) -> pa.Array:
    """Return a binary fingerprint per list. Within the array, only equal lists share a fingerprint."""
    codes = lists.flatten().dictionary_encode(null_encoding="encode").indices.to_numpy()
    offsets = codes.itemsize * np.concatenate(
        [[0], np.cumsum(lists.value_lengths(), dtype=np.int64)]
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lists),
        [None, pa.py_buffer(offsets), pa.py_buffer(codes)],
    )


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return (
        to_contiguous_array(values)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose weights sum to at most `max_weight`. An oversized row gets its own."""
    cum_weights = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, cum_weights[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


class WordOccurrences(NamedTuple):
    """Word occurrences in a batch, stored as parallel arrays of row indices and `vocabulary` indices."""

    rows: np.ndarray
    words: np.ndarray
    vocabulary: pa.Array

    def only(self, vocab_mask: np.ndarray) -> Self:
        """Filter the occurrences with a boolean mask over the vocabulary."""
        mask = vocab_mask[self.words]
        return self._replace(rows=self.rows[mask], words=self.words[mask])

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(rows, words, counts)` for the distinct (row, word) pairs, sorted by row and then word."""
        pair_keys, counts = np.unique(
            self.rows * len(self.vocabulary) + self.words, return_counts=True
        )
        return *np.divmod(pair_keys, len(self.vocabulary)), counts


def word_occurrences(texts: pa.Array) -> WordOccurrences:
    """Tokenize a batch of texts into the same words as `askframe.functions.text.words`.

    Arrow splits on whitespace first, so the slower Unicode regex runs only once per distinct token.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_tokens = tokens.flatten().dictionary_encode()
    matches = [
        _WORD.findall(token.lower())
        for token in encoded_tokens.dictionary.to_numpy(zero_copy_only=False)
    ]
    token_words = pa.array(matches, pa.list_(pa.string()))
    encoded_words = token_words.flatten().dictionary_encode()
    occurrences = pa.ListArray.from_arrays(
        token_words.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    row_idx = tokens.value_parent_indices().take(occurrences.value_parent_indices())
    return WordOccurrences(
        row_idx.to_numpy(), occurrences.flatten().to_numpy(), encoded_words.dictionary
    )
