"""Spark runtime helpers for shared storage, checkpointing, partition sizing and shipping code to workers.

Intermediate results are written to the directory set by `spark.checkpoint.dir`, so they survive executor loss.
Cleanup is left to that directory's retention policy.
"""

from __future__ import annotations

import io
import math
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from askframe.sources.storage import Storage, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.askframe.broadcastBytes"
TASK_BYTES_SETTING = "spark.askframe.taskBytes"
QUERY_BLOCK_BYTES_SETTING = "spark.askframe.queryBlockBytes"

# Below this on-disk input size, the overhead of an extra task outweighs its benefit.
MIN_TASK_BYTES = 192 * 1024
# Typical Parquet row group size. Each row group is read by a single task.
ROW_GROUP_BYTES = 128 * 1024**2
# Running several tasks per core limits the impact of a straggler or failed task on stage duration.
TASKS_PER_CORE = 4

_applications_with_package: set[str] = set()
_ship_package_lock = threading.Lock()


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Data whose measured size exceeds it is shuffled instead."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(128 * 1024**2)))


def get_query_block_bytes(spark: SparkSession) -> int:
    """Return the byte limit for the block of queries a task searches at once, including their running top-k results.

    Unlike a broadcast join table, the block is held by every Python worker, with several copies during scoring.
    """
    return min(
        int(spark.conf.get(QUERY_BLOCK_BYTES_SETTING, str(24 * 1024**2))),
        get_broadcast_bytes(spark),
    )


def get_task_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of one group that a single task processes. Larger groups are split."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(48 * 1024**2)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="askframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/askframe-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _applications_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source_file in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source_file.relative_to(package_dir.parent).as_posix(),
                        source_file.read_bytes(),
                    )
            zip_path = new_scratch_path(spark, "package") + ".zip"
            storage = Storage(spark, zip_path)
            storage.create(zip_path, buffer.getvalue())
            sc.addPyFile(storage.qualified(zip_path))
        _applications_with_package.add(sc.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run `materialize` and also return the named aggregates observed in the same pass, with nulls replaced by 0."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, {name: value or 0 for name, value in observation.get.items()}


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan only projects and filters files or a checkpoint, so rereading needs no recomputation."""
    plan = rows._jdf.queryExecution().optimizedPlan().treeString()
    return set(re.findall(r"^\W*(\w+)", plan, re.MULTILINE)) <= {
        "Project",
        "Filter",
        "Relation",
        "LogicalRDD",
    }


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few input files across the cores before expensive per-row work.

    A table with many or large files already has enough partitions and is not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Keep the file list in the JVM unless it is short: a large table can have a million files.
    input_files = rows._jdf.inputFiles()
    if not 0 < 2 * len(input_files) <= num_cores:
        return rows
    total_bytes = sum(
        Storage(spark, path).size(path) for path in map(unquote, input_files)
    )
    num_tasks = min(num_cores, total_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks >= 2 * max(len(input_files), total_bytes // ROW_GROUP_BYTES)
        else rows
    )


def coalesce_to_cluster_size(rows: DataFrame) -> DataFrame:
    """Coalesce partitions without a shuffle, for stages where each task emits a fixed-size partial result.

    Output then scales with cluster size rather than table size. An autoscaling cluster may still have few cores at
    planning time, so the session's shuffle partition count is used as a lower bound.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


def iter_slices(rows: DataFrame, key: str, rows_per_slice: int) -> Iterator[DataFrame]:
    """Yield hash-partitioned slices of up to roughly `rows_per_slice` rows, for jobs that commit after each slice.

    The slice count is a power of two, so each slice overlaps few partitions of a table hashed on the same key.
    """
    rows, metrics = materialize_with_metrics(rows, count=F.count("*"))
    num_slices = (
        metrics["count"]
        and 1 << (math.ceil(metrics["count"] / rows_per_slice) - 1).bit_length()
    )
    if num_slices == 1:
        yield rows
    elif num_slices > 1:
        staging_dir = new_scratch_path(rows.sparkSession, "slices")
        sliced = rows.withColumn(
            "slice_number", F.pmod(F.xxhash64(key), F.lit(num_slices))
        )
        sliced.hint("rebalance", "slice_number").write.partitionBy(
            "slice_number"
        ).parquet(staging_dir)
        staged = rows.sparkSession.read.schema(sliced.schema).parquet(
            escape_glob(staging_dir)
        )
        for slice_number in range(num_slices):
            yield staged.filter(F.col("slice_number") == slice_number).drop(
                "slice_number"
            )
