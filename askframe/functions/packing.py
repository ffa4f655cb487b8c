"""Store rows as serialized Arrow batches for tables that Python tasks scan repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from askframe.functions.batches import map_batches
from askframe.runtime import materialize
from askframe.session import default_setting


def pack_batches(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Materialize each converted batch as one binary value, so scans copy bytes instead of converting every element.

    The batches are repartitioned evenly to one partition per core, since every scan task emits its own top-k results.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(convert, filter(len, batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {"batch": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
            )

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        map_batches(df, serialize, "batch binary").repartition(num_partitions)
    )


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of `pack_batches` inside a task."""
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def limit_packed_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches by byte size, since Spark's row limit counts each packed batch as a single row."""
    return default_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")
