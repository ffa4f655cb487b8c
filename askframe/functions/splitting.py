"""Recursive text splitting into overlapping chunks, with character offsets."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

from askframe.functions.text import WHITE_SPACE
from askframe.functions.tokens import LengthFunction

# Separators in priority order: paragraphs, lines, words, characters.
SEPARATORS = ("\n\n", "\n", " ", "")


def split_text(
    text: str, size: int, overlap: int, length_fn: LengthFunction = len
) -> list[tuple[int, str]]:
    """Split text into `(start offset, chunk)` pairs, trimming whitespace and dropping empty chunks."""
    chunks = []
    for start, end in _split_spans(text, 0, SEPARATORS, size, overlap, length_fn):
        trimmed = text[start:end].lstrip(WHITE_SPACE)
        if trimmed:
            chunks.append((end - len(trimmed), trimmed.rstrip(WHITE_SPACE)))
    return chunks


def _split_spans(
    text: str,
    offset: int,
    separators: tuple[str, ...],
    size: int,
    overlap: int,
    length_fn: LengthFunction,
) -> Iterator[tuple[int, int]]:
    """Yield chunk spans using the first separator present, merging short splits and recursing into long ones."""
    if not separators:
        yield offset, offset + len(text)
        return
    level = next(
        level for level, separator in enumerate(separators) if separator in text
    )
    splits = _split_before(text, separators[level])
    lengths = list(map(length_fn, splits))
    starts = list(accumulate(map(len, splits), initial=offset))
    prefix_sums = list(accumulate(lengths, initial=0))

    run_start = 0
    for run_end in [i for i, length in enumerate(lengths) if length >= size] + [
        len(splits)
    ]:
        for start, end in _windows(prefix_sums, run_start, run_end, size, overlap):
            yield starts[start], starts[end]
        if run_end < len(splits):
            yield from _split_spans(
                splits[run_end],
                starts[run_end],
                separators[level + 1 :],
                size,
                overlap,
                length_fn,
            )
        run_start = run_end + 1


def _split_before(text: str, separator: str) -> list[str]:
    if not separator:
        return list(text)
    head, *tail = text.split(separator)
    return ([head] if head else []) + [separator + part for part in tail]


def _windows(
    prefix_sums: list[int], start: int, run_end: int, size: int, overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield windows over consecutive splits, using binary search on the prefix sums of their lengths.

    Each window includes as many splits as fit in `size`. The next window reuses the longest suffix that fits in
    `overlap` and still leaves room for one more split.
    """
    while start < run_end:
        end = (
            bisect_right(prefix_sums, prefix_sums[start] + size, start, run_end + 1) - 1
        )
        yield start, end
        if end == run_end:
            return
        start = bisect_left(
            prefix_sums,
            max(prefix_sums[end] - overlap, prefix_sums[end + 1] - size),
            start,
            end,
        )
