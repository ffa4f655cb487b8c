"""Brute-force reference implementations, written independently of the library code."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import regex
import tiktoken

from tests.helpers import read_parquet_rows


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def stripped(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def quoted_answer(
    question: str | None, passages: Sequence[tuple[str, str]]
) -> str | None:
    sentences = [
        (stripped(sentence), chunk_id)
        for chunk_id, text in passages
        for sentence in re.split(r"[.!?\n]", text)
    ]
    scored_answers = [
        (len(set(words(text)) & set(words(question))), f"{text} [{chunk_id}]")
        for text, chunk_id in sentences
        if text
    ]
    return max(scored_answers, key=lambda answer: answer[0], default=(0, None))[1]


@cache
def token_counter(vocabulary: str) -> Callable[[str], int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{vocabulary}.tiktoken")
        .read_text()
        .splitlines()
    )
    ranks = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        vocabulary, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return cache(lambda text: len(encoding.encode_ordinary(text)))


def split(
    text: str,
    chunk_size: int = 1024,
    overlap: int = 256,
    length: Callable[[str], int] = len,
) -> list[str]:
    def split_recursively(segment: str, separators: Sequence[str]) -> list[str]:
        while separators[0] not in segment:
            separators = separators[1:]
        boundaries = [
            0,
            *(match.start() for match in re.finditer(separators[0], segment)),
            len(segment),
        ]
        chunks, window = [], []
        for piece in filter(
            None, (segment[start:end] for start, end in zip(boundaries, boundaries[1:]))
        ):
            if length(piece) >= chunk_size:
                chunks += [
                    "".join(window),
                    *(
                        split_recursively(piece, separators[1:])
                        if separators[1:]
                        else [piece]
                    ),
                ]
                window = []
                continue
            if sum(map(length, [*window, piece])) > chunk_size:
                chunks.append("".join(window))
                while sum(map(length, window)) > min(
                    overlap, chunk_size - length(piece)
                ):
                    del window[0]
            window.append(piece)
        return [*chunks, "".join(window)]

    return list(
        filter(None, map(stripped, split_recursively(text, ["\n\n", "\n", " ", ""])))
    )


def pdf_pages(content: bytes | None) -> list[str] | None:
    """Extract page text from a PDF with a flat page tree using its xref table. Return None if the file is corrupt."""
    if (
        not content
        or not content.startswith(b"%PDF")
        or not content.endswith(b"%%EOF\n")
    ):
        return None
    offsets = [
        0,
        *map(
            int, re.findall(rb"(\d{10}) 00000 n", content[content.rindex(b"\nxref") :])
        ),
    ]
    page_ids = re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]
    pages = []
    for page_id in page_ids:
        body = content[
            offsets[
                int(re.search(rb"/Contents (\d+)", content[offsets[int(page_id)] :])[1])
            ] :
        ]
        header, _, rest = body.partition(b"stream\n")
        data = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        data = zlib.decompress(data) if b"Flate" in header else data
        text_operands = re.findall(rb"\[(.*?)\] TJ|(\((?:\\.|[^\\)])*\)) Tj", data)
        lines = [
            b"".join(re.findall(rb"\(((?:\\.|[^\\)])*)\)", b"".join(operand)))
            for operand in text_operands
        ]
        pages.append(re.sub(rb"\\(.)", rb"\1", b"\n".join(lines)).decode("cp1252"))
    return pages


def text_pages(content: bytes | None) -> list[str] | None:
    try:
        return None if content is None else content.decode().split("\f")
    except UnicodeDecodeError:
        return None


def is_visible(path: str) -> bool:
    return not any(segment.startswith(("_", ".")) for segment in path.split("/"))


def load_valid_vectors(data_dir: str, table_name: str) -> tuple[list, np.ndarray]:
    """Return the sorted IDs and corresponding vectors of rows with a valid embedding from the current model."""
    vectors = {}
    for row in read_parquet_rows(data_dir, table_name):
        vector = np.array(row["embedding"] or [], float)
        if (
            row["model_id"] == "enc-2"
            and len(vector) == 64
            and np.isfinite(vector).all()
            and vector.any()
        ):
            vectors[next(iter(row.values()))] = vector
    return sorted(vectors), np.array([vectors[key] for key in sorted(vectors)])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
