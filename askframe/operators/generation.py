"""Batch inference with a chat model. Failed calls are recorded per row and never fail the job."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import make_batch_udf
from askframe.functions.status import status_from_error
from askframe.functions.tokens import Vocabulary, token_count
from askframe.models.calls import CallResult
from askframe.models.chat import MAX_REPLY_TOKENS, ChatModel
from askframe.operators.aggregates import with_running_total


def generate(
    rows: DataFrame,
    model: ChatModel,
    prompt_column: str = "prompt",
    max_tokens: int = MAX_REPLY_TOKENS,
    parallelism: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Add the model's `reply` to each prompt and a `status`: `SUCCESS`, or `ERROR: <message>` with a null reply.

    At most `parallelism` tasks (by default one per core) call the model concurrently, each subject to its policy. Rows
    that do not match `condition` skip the call and get a null reply. Every action on the result calls the model again,
    so save it before reusing it.
    """

    def init_task() -> Callable[[pa.Array, pa.Array], pa.Array]:
        complete = model.open()

        def generate_reply(prompt: str | None) -> bytes:
            return complete(prompt, max_tokens).encode(errors="replace")

        def generate_batch(prompts: pa.Array, mask: pa.Array) -> pa.Array:
            call_results = iter(
                model.policy.call_each(generate_reply, prompts.filter(mask).to_pylist())
            )
            results = [
                next(call_results) if is_selected else CallResult(None)
                for is_selected in mask.to_pylist()
            ]
            result_type = pa.struct({"reply": pa.string(), "error": pa.string()})
            return pa.array(
                [(result.value, result.error) for result in results], result_type
            )

        return generate_batch

    generate_udf = make_batch_udf(init_task, "struct<reply: string, error: string>")
    return (
        rows.repartition(
            parallelism or rows.sparkSession.sparkContext.defaultParallelism
        )
        .withColumn(
            "_call",
            generate_udf(
                prompt_column, F.lit(True) if condition is None else condition
            ),
        )
        .withColumns(
            {
                "reply": F.col("_call.reply"),
                "status": status_from_error(F.col("_call.error")),
            }
        )
        .drop("_call")
    )


def schedule_calls(
    prompts: DataFrame,
    vocabulary: Vocabulary,
    tokens_per_minute: int,
    max_tokens: int = MAX_REPLY_TOKENS,
) -> DataFrame:
    """Queue prompts by `asked_at` and `question_id`, and assign each a `start_minute` under a token rate limit.

    A call's `tokens` is its prompt's token count plus `max_tokens`; `tokens_before` is the total for all earlier calls.
    """
    call_tokens = token_count("prompt", vocabulary).cast("bigint") + max_tokens
    token_counts = prompts.select(
        "question_id", "asked_at", call_tokens.alias("tokens")
    )
    queue = with_running_total(
        token_counts, ["asked_at", "question_id"], "tokens", "tokens_so_far"
    )
    return queue.select(
        "question_id",
        "tokens",
        (F.col("tokens_so_far") - F.col("tokens")).alias("tokens_before"),
    ).withColumn("start_minute", F.expr(f"tokens_before DIV {tokens_per_minute:d}"))
