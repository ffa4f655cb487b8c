"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askframe.llm.texts import sanitize_text
from askframe.operators.aggregates import with_running_total
from askframe.runtime import materialize, materialize_with_metrics
from askframe.session import default_setting

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and let Spark clean up its upstream shuffle files."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like `checkpoint`, but also return the values of the named aggregates."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize_with_metrics(df, **aggregates)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any column in `df`."""
    name = "_work"
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def refresh_char_count(documents: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current `text`."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
    )


def join_as_struct(
    df: DataFrame, join_key: Column, lookup: DataFrame, lookup_key: str, output_col: str
) -> DataFrame:
    """Null-safe left join that adds the matching `lookup` row as the struct `output_col`, or null if unmatched."""
    value_cols = [column for column in lookup.columns if column != lookup_key]
    right = lookup.select(
        F.col(lookup_key).alias(f"{output_col}_key"),
        F.struct(*value_cols).alias(output_col),
    )
    return df.join(right, join_key.eqNullSafe(F.col(f"{output_col}_key")), "left").drop(
        f"{output_col}_key"
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a partition's rows by the integer column `key`. The partition must already be sorted by that column."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield keys[start], batch[start:stop]

    return (
        map(itemgetter(1), group) for _, group in groupby(iter_runs(), itemgetter(0))
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows in `order_by` order, optionally partitioned by `within`.

    Rows are range-partitioned, so large groups and ties are spread across as many tasks as needed.
    """
    tiebreaker = temp_column_name(df)
    numbered = df.withColumn(tiebreaker, F.monotonically_increasing_id())
    summed = with_running_total(
        numbered,
        [*order_by, tiebreaker],
        value_col,
        output_col,
        [within] if within else [],
    )
    return summed.withColumn(output_col, F.col(output_col) - F.col(value_col)).drop(
        tiebreaker
    )


def top_rows_by_weight(
    df: DataFrame, weight: Column, tiebreaker: str, n: int
) -> DataFrame:
    """Return the top `n` rows by positive `weight`, breaking ties by ascending `tiebreaker`.

    A plain limit would send `n` rows from every partition to a single task, so rows are first filtered by a cutoff
    taken from a coarse histogram of the weights.
    """
    df = checkpoint(df)
    bucket = F.floor(8 * F.log2(weight))
    histogram = dict(sorted(df.groupBy(bucket).count().collect(), reverse=True))
    cutoff = next(
        (
            value
            for value, total in zip(histogram, accumulate(histogram.values()))
            if total >= n
        ),
        None,
    )
    return (
        (df if cutoff is None else df.filter(bucket >= cutoff))
        .orderBy(weight.desc(), tiebreaker)
        .limit(n)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Return a reproducible sample (`draw, text, label`) of documents labelled 0 or 1 in `labels` (`doc_id, label`).

    The sample is capped at `max_rows` documents and `max_bytes` of text. Documents are deduplicated and labelled by
    majority vote; those with a tied vote are dropped. Sorting by `draw` gives a deterministic pseudorandom order.
    """
    votes = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
    )
    majority_labels = votes.filter(F.col("share") != 0.5).select(
        "doc_id", (F.col("share") > 0.5).cast("int").alias("label")
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    sizes = texts.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    ).distinct()
    eligible = sizes if max_bytes is None else sizes.filter(F.col("size") <= max_bytes)
    priority = 1 / (F.col("draw") + 2.0**63 + 1)
    sampled = top_rows_by_weight(
        eligible.join(majority_labels.hint("merge"), "doc_id"),
        priority,
        "draw",
        max_rows,
    )
    if max_bytes is not None:
        sampled = sampled.withColumn(
            "size", F.sum("size").over(Window.orderBy("draw"))
        ).filter(F.col("size") <= max_bytes)
    sampled_labels = F.broadcast(checkpoint(sampled.select("doc_id", "draw", "label")))
    return (
        texts.join(sampled_labels, ["doc_id", "draw"])
        .select("draw", "text", "label")
        .distinct()
    )
