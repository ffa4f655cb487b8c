"""Aggregations with no Spark built-in: latest record per key, running totals and element-wise array sums."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from askframe.functions.batches import from_matrix, map_batches, map_groups, to_matrix
from askframe.runtime import coalesce_to_cluster_size, materialize

_VALUES_PER_BLOCK = 4096


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns. Reports use it to emit fixed groups even when there is no data."""
    return spark.range(0, 1, 1, 1).select()


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], sequence_col: Column | str
) -> DataFrame:
    """Return the row with the highest `sequence_col` for each key. Hot keys are pre-aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*value_cols), sequence_col).alias("_newest"))
        .select(*key_cols, "_newest.*")
    )


def with_running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of the integer `value_col` per `within` group. `order_cols` must define a unique ordering.

    Rows are range-partitioned and summed within each partition, so large groups are spread across tasks and no join
    on the group key is needed. Only one row of subtotals per partition is collected to the driver.
    """
    partition_col = f"{output_col}_range"
    sort_cols = [*within, *order_cols]
    partitioned_df = materialize(
        materialize(df)
        .repartitionByRange(*sort_cols)
        .withColumn(partition_col, F.spark_partition_id())
    )
    group_key = F.struct(*within) if within else F.lit(True)
    offsets = _compute_partition_offsets(
        partitioned_df.select(partition_col, group_key, value_col).toDF(
            "range", "group", "amount"
        )
    )

    def make_running_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    is_first_group = (
        group_key
        == F.first(group_key).over(make_running_window([partition_col], sort_cols))
        if within
        else group_key
    )
    offset = F.when(is_first_group, F.lit(offsets)[F.col(partition_col)]).otherwise(0)
    total = offset + F.sum(value_col).over(
        make_running_window([partition_col, *within], order_cols)
    )
    return (
        partitioned_df.repartitionById(len(offsets), partition_col)
        .withColumn(output_col, total)
        .drop(partition_col)
    )


def _compute_partition_offsets(df: DataFrame) -> np.ndarray:
    """For each sorted `range` partition, return the total `amount` of its first `group` in preceding partitions."""
    subtotals_df = df.groupBy("range", "group").agg(
        F.zeroifnull(F.sum("amount")).alias("amount")
    )
    boundaries = (
        subtotals_df.groupBy("range")
        .agg(F.min("group"), F.max(F.struct("group", "amount")))
        .collect()
    )
    offsets = np.zeros(max((row.range for row in boundaries), default=0) + 1, np.int64)
    current_group, total = None, 0
    for partition_id, first_group, (last_group, subtotal) in sorted(boundaries):
        offsets[partition_id] = total if first_group == current_group else 0
        current_group, total = last_group, subtotal + (
            total if last_group == current_group else 0
        )
    return offsets


def sum_arrays(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the fixed-`shape` arrays that `statistic` returns per batch, as in one pass of a distributed training job.

    Each task sums its own batches. These partial sums are split into blocks and merged in parallel, so the driver
    collects only one array of that shape regardless of the number of tasks.
    """
    num_values = math.prod(shape)
    block_size = min(num_values, _VALUES_PER_BLOCK)
    num_blocks = math.ceil(num_values / block_size)
    schema = "slab int, sums array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_blocks * block_size)
        for batch in filter(len, batches):
            total[:num_values] += statistic(batch).reshape(-1)
        total = total.reshape(num_blocks, block_size)
        nonzero_blocks = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {"slab": nonzero_blocks, "sums": from_matrix(total[nonzero_blocks])}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, block_size))
        for batch in batches:
            total += to_matrix(batch["sums"]).sum(axis=0)
        yield pa.record_batch({"slab": batch["slab"][:1], "sums": from_matrix(total)})

    partial_sums_df = map_batches(
        coalesce_to_cluster_size(df), compute_partial_sums, schema
    )
    block_sums = map_groups(
        partial_sums_df, ["slab"], merge_partial_sums, schema
    ).toArrow()
    result = np.zeros((num_blocks, block_size))
    if len(block_sums):
        result[block_sums["slab"].to_numpy()] = to_matrix(block_sums["sums"])
    return result.reshape(-1)[:num_values].reshape(shape)
