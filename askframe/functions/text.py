"""Word tokenization and citation parsing with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Python treats four additional control codes as whitespace.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD = r"[\p{L}\p{N}]+"
_CITATION = r"\[([^\[\]]+)\]"


def words(text: Column | str) -> Column:
    """Lowercase the text and extract its words (maximal runs of Unicode letters and numbers) in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def distinct_words(text: Column | str) -> Column:
    return F.array_distinct(words(text))


def wording(text: Column | str) -> Column:
    """Normalize case, spacing and punctuation by joining the lowercased words with single spaces."""
    return F.concat_ws(" ", words(text))


def count_shared_words(reference_words: Column, text: Column | str) -> Column:
    """Count the distinct words in the `reference_words` array that also occur in the text."""
    return F.size(F.array_intersect(words(text), reference_words))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only Unicode whitespace."""
    return ~F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def citations(text: Column | str) -> Column:
    """Extract the distinct non-empty strings in square brackets. For nested brackets, only the innermost match."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_CITATION), 1))


def strip_citations(text: Column | str) -> Column:
    """Replace each citation with a space."""
    return F.regexp_replace(text, _CITATION, " ")
