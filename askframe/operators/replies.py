"""Parse the chat model call log into answers, statuses and token usage."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import make_batch_udf
from askframe.functions.status import SUCCESS, succeeded
from askframe.operators.aggregates import get_latest_records
from askframe.runtime import ensure_parallelism
from askframe.sources.tables import SEQUENCE_COLUMN

HTTP_ERROR = "HTTP_ERROR"
BAD_REPLY = "BAD_REPLY"

HTTP_OK = 200
HTTP_THROTTLED = 429

_SECONDS_PER_DAY = 86_400


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def normalize_json(text: str | None) -> str | None:
        try:
            return text and json.dumps(json.loads(text, parse_constant=reject_constant))
        except (ValueError, RecursionError):
            return None

    return pa.array(map(normalize_json, texts.to_pylist()), pa.string())


def _with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add the parsed `_body`. Spark rejects duplicate JSON keys, so the few failures are retried with keys deduplicated."""
    parsed = replies.withColumn("_body", _parse_strict_json("response"))
    unparsed_response = F.when(F.col("_body").isNull(), F.col("response"))
    with_retry = parsed.withColumn(
        "_retry",
        make_batch_udf(lambda: _deduplicate_json_keys, "string")(unparsed_response),
    )
    return with_retry.withColumn(
        "_body", F.coalesce("_body", _parse_strict_json("_retry"))
    ).drop("_retry")


def _parse_strict_json(text_column: str) -> Column:
    """Parse the text into a variant with the value at `$[0]`, or null unless the whole text is one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its checksum appended, and the result is accepted only if the second element matches that checksum.
    """
    checksum = F.xxhash64(text_column).cast("string")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text_column, F.lit(',"'), checksum, F.lit('"]'))
    )
    return F.get(
        F.filter(
            F.array(parsed),
            lambda body: F.try_variant_get(body, "$[1]", "string") == checksum,
        ),
        0,
    )


def _get_typed_field(path: str, json_type: str) -> Column:
    """Return the value at `path` in the parsed body, or null unless its type is exactly `json_type` (no coercion)."""
    value = F.try_variant_get("_body", f"$[0].{path}", "variant")
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(json_type))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add `status`, `answer`, `truncated`, `prompt_tokens` and `completion_tokens`, and deduplicate by `reply_id`.

    The status is `HTTP_ERROR` if the call did not return 200, or `BAD_REPLY` if it did but the body has no message.
    For duplicate JSON keys, the last value is used.
    """
    content = _get_typed_field("choices[0].message.content", "STRING")
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    parsed = _with_parsed_body(ensure_parallelism(replies))
    with_answer = parsed.withColumn("answer", F.when(is_http_ok, content))
    has_answer = F.col("answer").isNotNull()
    columns = {
        "status": F.when(has_answer, SUCCESS)
        .when(is_http_ok, BAD_REPLY)
        .otherwise(HTTP_ERROR),
        "truncated": has_answer
        & _get_typed_field("choices[0].finish_reason", "STRING").eqNullSafe("length"),
        "prompt_tokens": _get_typed_field("usage.prompt_tokens", "BIGINT"),
        "completion_tokens": _get_typed_field("usage.completion_tokens", "BIGINT"),
    }
    return with_answer.withColumns(columns).drop("_body").dropDuplicates(["reply_id"])


def filter_successful_calls(replies: DataFrame) -> DataFrame:
    """Parse the replies and keep the calls that returned an answer."""
    return parse_replies(replies.filter(F.col("http_status") == HTTP_OK)).filter(
        succeeded("status")
    )


def answer_sequence(requested_at: Column, reply_id: Column) -> Column:
    """Build the sort key for a question's answers: successes rank above failures, then later requests above earlier."""
    fields = [
        succeeded("status").alias("succeeded"),
        requested_at.alias("requested_at"),
        reply_id.alias("reply_id"),
    ]
    return F.struct(*fields)


def deciding_calls(calls: DataFrame) -> DataFrame:
    """Return each question's latest successful parsed call, falling back to its latest call, with `SEQUENCE_COLUMN`."""
    sources = F.col("context_ids").alias("sources")
    answers = calls.select(
        "question_id", "reply_id", "requested_at", "status", "answer", sources
    )
    sequence = answer_sequence(F.col("requested_at"), F.col("reply_id"))
    return get_latest_records(
        answers.withColumn(SEQUENCE_COLUMN, sequence), ["question_id"], SEQUENCE_COLUMN
    )


def aggregate_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate parsed calls, failures, truncated answers and token usage by model and UTC request date."""
    request_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("requested_at") / _SECONDS_PER_DAY).cast("int")
    )
    return calls.groupBy(request_date.alias("request_date"), "model_name").agg(
        F.count("*").alias("calls"),
        F.count_if(~succeeded("status")).alias("failed_calls"),
        F.count_if("truncated").alias("truncated_calls"),
        F.count_distinct(F.when(succeeded("status"), F.col("question_id"))).alias(
            "answered_questions"
        ),
        F.sum(F.zeroifnull("prompt_tokens")).alias("prompt_tokens"),
        F.sum(F.zeroifnull("completion_tokens")).alias("completion_tokens"),
    )
