"""Streaming monitors for the chat model: hourly health metrics and overdue questions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.operators.replies import HTTP_OK, HTTP_THROTTLED
from askframe.sources.tables import DELETED_COLUMN, Table
from askframe.streaming.runs import run_micro_batches

# Rows can arrive arbitrarily late, so neither stream can evict state. History is stored in tables instead of the state
# store, partitioned by UTC day or question ID range so that each batch reads only the partitions it affects.
_DAY_PARTITION_EXPR = "floor(unix_seconds({}) / 86400)"
_QUESTION_PARTITION_EXPR = "pmod(question_id div {:d}, 4096)"
_CALL_COLUMNS = ("reply_id", "model_name", "requested_at", "http_status", "latency_ms")


def aggregate_hourly_health(replies: DataFrame) -> DataFrame:
    """Aggregate call counts, throttling, failures and latency by `model_name` and UTC `hour_start`."""
    status = F.col("http_status")
    return (
        replies.select(*_CALL_COLUMNS)
        .dropDuplicates(["reply_id"])
        .groupBy("model_name", F.window("requested_at", "1 hour"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status == HTTP_THROTTLED).alias("throttled"),
            F.count_if(status.isNull()).alias("timed_out"),
            F.count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)).alias("other_errors"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "hour_start")
    )


class ModelHealthMonitor:
    """Maintains the `health` table under `location`: `aggregate_hourly_health` over all calls, including late ones."""

    def __init__(self, spark: SparkSession, location: str):
        merge_key = ["model_name", "hour_start"]
        self.health = Table(
            spark,
            f"{location}/health",
            merge_key,
            part=_DAY_PARTITION_EXPR.format("hour_start"),
        )
        self.calls = Table(
            spark, f"{location}/calls", part=_DAY_PARTITION_EXPR.format("requested_at")
        )

    def watch(
        self, replies: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Consume the call log stream, resuming from `checkpoint`."""
        return run_micro_batches(
            replies.select(*_CALL_COLUMNS), self.apply, checkpoint, interval
        )

    def apply(self, calls: DataFrame) -> None:
        """Recompute metrics for the days a batch affects. Calls are deduplicated, so replaying a batch is safe."""
        self.calls.append(calls)
        self.health.merge(aggregate_hourly_health(self.calls.read(near=calls)))


def build_service_events(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Union questions and calls into one narrow event log. Each row has either an `asked_at` or a `reply_id`."""
    calls = replies.select("question_id", "reply_id", "requested_at", "http_status")
    return questions.select("question_id", "asked_at").unionByName(
        calls, allowMissingColumns=True
    )


def evaluate_sla(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Flag each question as `served` if a successful call was made within the deadline.

    `failed_calls` counts all calls within the deadline, so it is only meaningful when `served` is false.
    """
    questions = (
        events.dropna(subset=["asked_at"])
        .groupBy("question_id")
        .agg(F.min("asked_at").alias("asked_at"))
    )
    within_deadline = F.col("requested_at").between(
        F.col("asked_at"), F.col("asked_at") + F.lit(deadline)
    )
    return (
        skew_join(events.drop("asked_at"), questions, "question_id")
        .groupBy("question_id", "asked_at")
        .agg(
            F.count_distinct(F.when(within_deadline, F.col("reply_id"))).alias(
                "failed_calls"
            ),
            (F.count_if(within_deadline & (F.col("http_status") == HTTP_OK)) > 0).alias(
                "served"
            ),
        )
    )


class OverdueQuestionMonitor:
    """Maintains the `overdue` table under `location`: questions with no successful call within the deadline so far.

    Questions and calls can arrive days apart in either order, so no watermark could finalize a question. Instead, both
    are appended to the `events` table, and each batch re-evaluates the questions it affects. A question is listed as
    soon as it arrives and is removed once a successful call made within the deadline is received.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        deadline: timedelta = timedelta(minutes=10),
        ids_per_part: int = 10_000_000,
    ):
        partition_expr = _QUESTION_PARTITION_EXPR.format(ids_per_part)
        self.overdue = Table(
            spark, f"{location}/overdue", ["question_id"], part=partition_expr
        )
        self.events = Table(spark, f"{location}/events", part=partition_expr)
        self.deadline = deadline

    def watch(
        self,
        questions: DataFrame,
        replies: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Consume the question and reply streams, resuming from `checkpoint`."""
        return run_micro_batches(
            build_service_events(questions, replies), self.apply, checkpoint, interval
        )

    def apply(self, events: DataFrame) -> None:
        """Apply one batch from `build_service_events`. Duplicates do not affect the result, so replays are safe."""
        self.events.append(events)
        affected_ids = MaterializedFrame(
            events.select("question_id").distinct()
        ).join_side()
        history = skew_join(
            self.events.read(near=events), affected_ids, "question_id", "left_semi"
        )
        self.overdue.merge(
            evaluate_sla(history, self.deadline).withColumnRenamed(
                "served", DELETED_COLUMN
            )
        )
