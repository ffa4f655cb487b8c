"""Arrow and NumPy text utilities that process batches in slices to bound Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from askframe.functions.batches import slices_by_weight
from askframe.runtime import ship_package

# A word is a sequence of characters other than ASCII whitespace.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

# Intermediate arrays use tens of bytes per input byte, so batches are processed in slices of this size.
SLICE_BYTES = 2 * 1024**2


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replace invalid UTF-8 and convert nulls to empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between adjacent `offsets`, which must cover the entire array."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    if len(non_empty_runs):
        sums[non_empty_runs] = np.add.reduceat(
            values, offsets[non_empty_runs], dtype=np.int64
        )
    return sums


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given consecutive run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slices_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of texts or token id lists with `slices_by_weight`, using byte size as the weight."""
    sizes = (
        pc.multiply(values.value_lengths(), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slices_by_weight(sizes.fill_null(0).to_numpy(), limit)


def make_sliced_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies the function from `transform_factory` to each slice of texts or id lists.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when its result is filtered.
    """
    ship_package(SparkSession.active())

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for values in batches:
            for batch_slice in slices_by_bytes(values):
                yield transform(values[batch_slice])

    return F.arrow_udf(transform_slices, return_type).asNondeterministic()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets_buffer, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data. The inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words in text order. `codes` index into `distinct`; `edges` holds the per-text offsets."""

    codes: np.ndarray
    edges: np.ndarray
    distinct: pa.Array

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for the words of each text."""
        word_lists = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            word_lists.offsets.take(self.edges), word_lists.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words matching `WORD`."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    counts = run_sums(is_word, lengths_to_offsets(tokens.value_lengths().to_numpy()))
    return Words(
        encoded.indices.to_numpy(), lengths_to_offsets(counts), encoded.dictionary
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    space_mask = is_space(data)
    follows_boundary = np.concatenate([[True], space_mask])
    follows_boundary[offsets] = True
    return pa.array(run_sums(follows_boundary[:-1] & ~space_mask, offsets))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return make_sliced_udf(lambda: _count_words, "bigint")(sanitize_text(text))
