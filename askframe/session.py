"""Recommended Spark session settings. They are optional and do not affect job results."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Embedding and scoring are unusually expensive per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid falling back to sort-based aggregation after 128 keys when collecting a few passages per question.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Let Spark delete unreferenced checkpoints from the shared directory, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Slices, batches and training iterations rerun the same plans and need more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing call sites costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Query plans contain prompts and questions, which should not be exposed on an open port. The event log has timings.
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which callers can extend."""
    return SparkSession.builder.appName("askframe").config(map=RECOMMENDED_SETTINGS)


def create_cli_session() -> SparkSession:
    """Get or create a session for CLI runs and enable INFO logging so job reports are shown."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("askframe").setLevel(logging.INFO)
    return session_builder().getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a SQL config for the duration of the block, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
