"""Filter documents by two fixed base rules, and then by a decision list learned from labelled documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.llm.decision_lists import Rule, first_matching_rule, learn_decision_list
from askframe.llm.frames import sample_labelled_documents, temp_column_name
from askframe.llm.text_statistics import COUNTS, text_counts, text_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_log = logging.getLogger(__name__)


def _fails_base_rules(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents like those labelled 0 in `labels` (`doc_id, label`).

    The rules are fitted on the text statistics of at most `max_examples` documents from `sample_labelled_documents`,
    excluding those that already fail the base rules. The list is empty if there are no valid labels.
    """
    counts = F.col("counts")
    sample = sample_labelled_documents(documents, labels, max_examples).select(
        "draw", "label", text_counts().alias("counts")
    )
    features = (
        sample.where(~_fails_base_rules(counts))
        .withColumns(text_ratios(counts))
        .drop("counts")
    )
    examples = features.toArrow().sort_by("draw").drop_columns("draw").to_pandas()
    is_low_quality = examples.pop("label").to_numpy() == 0
    rules = learn_decision_list(examples, is_low_quality, min_precision)
    _log.info(
        "learned from %d documents to reject: %s",
        len(examples),
        "; ".join(map(str, rules)) or "nothing",
    )
    return rules


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `text_counts` fields, `base_failed`, `rejected_by` and `kept` to every row, without a shuffle.

    `base_failed` flags texts with fewer than 50 words (including null and empty texts) or with more than half of their
    words in repeated trigrams. For other rows, `rejected_by` is the first matching rule, and `kept` is true if none
    matches. Texts are never truncated, and duplicate rows are evaluated independently.
    """
    temp_col = temp_column_name(documents)
    counts = F.col(temp_col)
    result_columns = {
        "base_failed": _fails_base_rules(counts),
        "rejected_by": F.when(
            ~_fails_base_rules(counts), first_matching_rule(rules, text_ratios(counts))
        ),
    }
    return (
        documents.withColumn(temp_col, text_counts())
        .withColumns({field: counts[field] for field in COUNTS} | result_columns)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
        .drop(temp_col)
    )


def filter_by_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, preserving the input schema."""
    evaluated = apply_quality_rules(
        documents.select(F.struct("*").alias("row"), "text"), rules
    )
    return evaluated.where("kept").select("row.*")
