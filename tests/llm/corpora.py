"""Small test corpora. All text is synthetic, including the deliberately corrupted samples."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words ",
    " a",
    "Tabs\tand\r\nline ends\n\n\nand   runs  \n of spaces",
    "no break   space,   em 　space, next\x85line and \x1c\x1d\x1e\x1f separators   ",
    "İstanbul ΟΔΟΣ Straße café ́ ﬁn 漢字かな 👩‍💻 \U0001d518\U0010ffff \x00 nul",
    "it's 'll don't I'M 1234567 ½ ²3 -- #*$%&|<> ...",
    "a\n <|endoftext|>b <|endoftext|> <|startoftext|><|endoftext <b>",
    "same line\nsame line\n \n \nsame line \nsame line",
    "la la la la la",
    "a" * 5000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, so that texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ra",
        "su",
        "the",
        "ing",
        "or",
        "é",
        "st",
        "an",
        "vel",
        "dor",
    ]
    separators = [" "] * 12 + [". ", ", ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).strip()


def append_symbols_to_words(text: str) -> str:
    return " ".join(f"{word}###" for word in split_words(text))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with each text's index as its ID and three sources assigned round-robin."""
    return create_df(
        spark,
        [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "extra" whose names collide with the operators' temporary columns or need escaping."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("_work", "_WORK_key", "odd.na`me", "row", *names)
        }
    )


def extra_columns_preserved(df: DataFrame, *names: str) -> bool:
    rows = [row.asDict() for row in df.collect()]
    return all(
        row[name] == "extra"
        for row in rows
        for name in ("_work", "_WORK_key", "odd.na`me", "row", *names)
    )
