"""Trigger configuration and micro-batch execution for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_micro_batches(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `apply_batch`, resuming from `checkpoint`.

    Without an `interval`, process all available data and block until done. With one, such as `"5 minutes"`, return
    the running query. An interrupted batch is replayed on restart, so `apply_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _batch_id: apply_batch(batch_df))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    if not interval:
        query.awaitTermination()
    return query
