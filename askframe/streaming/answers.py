"""Streaming question answering."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askframe.operators.answering import answer_questions
from askframe.operators.embedding import Index
from askframe.runtime import materialize
from askframe.sources.tables import Table
from askframe.streaming.runs import run_micro_batches


def append_new_answers(
    answers: Table, questions: DataFrame, index: Index, **options: Any
) -> None:
    """Append answers for questions not already in the table. `options` are passed to `answer_questions`."""
    new_questions = questions.dropDuplicates(["question_id"])
    if answers.exists():
        # Filter the existing IDs to those in this batch first, so Spark can scan them without a shuffle.
        batch_ids = questions.select("question_id")
        answered_ids = (
            answers.read(near=batch_ids)
            .select("question_id")
            .join(batch_ids, "question_id", "left_semi")
        )
        new_questions = new_questions.join(answered_ids, "question_id", "left_anti")
    answers.append(answer_questions(materialize(new_questions), index, **options))


def answer_arriving_questions(
    questions: DataFrame,
    index: Index,
    answers: Table,
    checkpoint: str,
    interval: str | None = None,
    **options: Any,
) -> StreamingQuery:
    """Write exactly one answer row per `question_id` in the stream, even with duplicate or late-arriving questions."""
    return run_micro_batches(
        questions,
        partial(append_new_answers, answers, index=index, **options),
        checkpoint,
        interval,
    )
