"""Column expressions that build a context and a prompt from a question's `passages`.

Passages are an array of structs with `chunk_id`, `path` and `chunked_text`, most relevant first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ANSWER_TEMPLATE = (
    "You help employees with company policies and roles.\n"
    "Give the source of each fact in square brackets.\n"
    "Use line breaks to keep the reply readable.\n"
    "Use only this context:\n"
    "{context}\n"
    "\n"
    "Question: {question}"
)

EXTRACTION_TEMPLATE = (
    "You fill in one field of a record about a single document.\n"
    "Quote the sentence that answers the question, followed by its source in square brackets.\n"
    "If the excerpts do not answer it, reply NOT STATED.\n"
    "Use only these excerpts:\n"
    "{context}\n"
    "\n"
    "Question: {question}"
)

_PLACEHOLDER = re.compile(r"(\{context\}|\{question\})")


def format_context(passages: Column | str) -> Column:
    """Format each passage as `[chunk_id] (path) text` and join them with blank lines."""
    formatted = F.transform(
        passages,
        lambda p: F.concat(
            F.lit("["),
            p["chunk_id"],
            F.lit("] ("),
            p["path"],
            F.lit(") "),
            p["chunked_text"],
        ),
    )
    return F.concat_ws("\n\n", formatted)


def validate_template(template: str) -> None:
    """Raise ValueError if the template is missing the `{context}` or `{question}` placeholder."""
    missing = [
        placeholder
        for placeholder in ("{context}", "{question}")
        if placeholder not in template
    ]
    if missing:
        raise ValueError(f"the prompt template lacks {' and '.join(missing)}")


def fill_template(
    template: str, context: Column | str, question: Column | str
) -> Column:
    """Substitute `{context}` and `{question}` in one pass, so placeholders inside the data are not expanded."""
    validate_template(template)
    values = {"{context}": context, "{question}": question}
    return F.concat_ws(
        "",
        *(
            values[part] if part in values else F.lit(part)
            for part in _PLACEHOLDER.split(template)
        ),
    )
