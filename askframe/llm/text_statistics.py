"""Exact counts over whole texts, and the derived ratios that quality rules use as features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from askframe.functions.batches import factorize
from askframe.llm.texts import (
    Words,
    is_space,
    run_sums,
    make_sliced_udf,
    split_words,
    text_bytes,
    sanitize_text,
)

# The ASCII characters included in each character-class count.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_sentence_marks": ".!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    *_CHARACTERS,
)


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of the `COUNTS` fields, all 0 for null or empty text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by a word trigram that occurs more than once.
    """
    return make_sliced_udf(
        lambda: _count, ", ".join(f"{name} bigint" for name in COUNTS)
    )(sanitize_text(text))


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive length-normalized statistics from the `text_counts` struct. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "marks_per_word": ratio("n_sentence_marks", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _count(texts: pa.Array) -> pa.StructArray:
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    is_char_start = (data & 0xC0) != 0x80
    counts = {
        "n_words": np.diff(words.edges),
        "word_chars": run_sums(is_char_start & ~is_space(data), offsets),
    }
    for name, characters in _CHARACTERS.items():
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        counts[name] = run_sums(
            np.frombuffer(data.tobytes().translate(lookup_table), np.uint8), offsets
        )
    counts |= _line_counts(texts) | _repeat_counts(words)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _count_distinct_per_text(
    text_ids: np.ndarray, codes: np.ndarray, texts: int
) -> np.ndarray:
    pairs = np.sort(text_ids << 32 | codes)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=texts)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    line_counts = np.bincount(text_ids, minlength=len(texts))
    distinct_counts = _count_distinct_per_text(
        text_ids, factorize(lines.flatten().filter(has_word)), len(texts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _repeat_counts(words: Words) -> dict[str, np.ndarray]:
    codes = words.codes
    vocab_size = len(words.distinct)
    num_texts = len(words.edges) - 1
    text_ids = np.repeat(np.arange(num_texts), np.diff(words.edges))
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # Factorize the leading bigrams first so that trigram keys fit in 64 bits without collisions.
    bigram_ids = factorize(
        pa.array(
            (text_ids[starts] * vocab_size + codes[starts]) * vocab_size
            + codes[starts + 1]
        )
    )
    trigram_ids = factorize(pa.array(bigram_ids * vocab_size + codes[starts + 2]))
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return {
        "n_repeat_words": run_sums(is_covered, words.edges),
        "n_distinct_words": _count_distinct_per_text(text_ids, codes, num_texts),
    }
