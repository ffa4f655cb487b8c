"""Word shingle sets and Jaccard threshold bounds. Each shingle is represented by a 64-bit hash."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from askframe.llm.texts import lengths_to_offsets, run_positions, run_sums, split_words

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

type Sizes = np.ndarray | Column


def _mix64(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


class ShingleSets(NamedTuple):
    """The sorted, distinct `shingles` of each text in one flat array, delimited by the offsets in `edges`."""

    shingles: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of `width`-word shingles from ASCII-lowercased texts.

        A text with fewer than `width` words yields one shingle, and a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        # Zero-pad each text so that short texts fill a window and no shingle spans two texts.
        padded = np.insert(word_hashes, np.repeat(words.edges[1:], width), 0)
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes *= _MIX_MULTIPLIERS[0]
            window_hashes += padded[offset : offset + len(window_hashes)]

        word_counts = np.diff(words.edges)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        text_ids, positions = run_positions(shingle_counts)
        shingles = _mix64(
            window_hashes[words.edges[text_ids] + text_ids * width + positions]
        ).view(np.int64)
        for start, stop in pairwise(lengths_to_offsets(shingle_counts)):
            shingles[start:stop].sort()
        is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
        return cls(
            shingles[is_first],
            lengths_to_offsets(run_sums(is_first, lengths_to_offsets(shingle_counts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return each set's fingerprint as two 64-bit hashes. Equal sets have equal fingerprints."""
        rehashed = _mix64(self.shingles.view(np.uint64)).view(np.int64)
        return {
            "print": run_sums(self.shingles, self.edges),
            "check": run_sums(rehashed, self.edges),
        }


def _ceil_div(dividend: Sizes, divisor: int) -> Sizes:
    adjusted = dividend + (divisor - 1)
    return (
        F.call_function("div", adjusted, F.lit(divisor))
        if isinstance(dividend, Column)
        else adjusted // divisor
    )


class JaccardThreshold(NamedTuple):
    """Minimum Jaccard similarity, `numerator / denominator`, for sets of `width`-word shingles to count as similar."""

    width: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float, width: int) -> Self:
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < ratio <= 1 or width < 1:
            raise ValueError(
                "the similarity must be above 0 and at most 1, and a shingle needs at least one word"
            )
        return cls(width, ratio.numerator, ratio.denominator)

    def is_reached(self, overlap: Sizes, total_size: Sizes) -> Sizes:
        return overlap * self.denominator >= (total_size - overlap) * self.numerator

    def least_overlap(self, size: Sizes) -> Sizes:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return _ceil_div(size * self.numerator, self.denominator)

    def prefix_matches(self, size: Sizes) -> Sizes:
        """Return the minimum number of shared shingles that must fall within the set's prefix."""
        return _ceil_div(self.least_overlap(size), 4)

    def prefix_length(self, size: Sizes) -> Sizes:
        return size - self.least_overlap(size) + self.prefix_matches(size)
