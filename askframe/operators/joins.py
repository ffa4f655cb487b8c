"""Joins that handle key skew and broadcast only on the basis of measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
)

from askframe.runtime import (
    get_broadcast_bytes,
    materialize,
    materialize_with_metrics,
    get_task_bytes,
)

# Per-row hash table overhead, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 48
# A key is only salted if it has more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 4096


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row's values, in bytes."""
    return sum(
        (_estimate_field_bytes(field) for field in rows.schema), F.lit(0).cast("bigint")
    )


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        data_bytes = F.octet_length(field.name)
    elif not isinstance(field.dataType, ArrayType):
        return 8
    elif isinstance(field.dataType.elementType, StringType):
        data_bytes = F.octet_length(F.concat_ws("", field.name)) + 4 * F.array_size(
            field.name
        )
    else:
        data_bytes = F.array_size(field.name) * (
            4 if field.dataType.elementType in (FloatType(), IntegerType()) else 8
        )
    return 8 + F.coalesce(data_bytes, F.lit(0))


class MaterializedFrame:
    """A DataFrame materialized to shared storage, with its `count` and the `size` of `columns` measured while writing.

    Additional named counts and sums are available in `totals`.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        **aggregates: Column,
    ):
        size = F.sum(
            estimate_row_bytes(rows.select(*columns) if columns else rows)
            + _ROW_OVERHEAD_BYTES
        )
        self.rows, self.totals = materialize_with_metrics(
            rows, _count=F.count("*"), _size=size, **aggregates
        )
        self.count, self.size = self.totals.pop("_count"), self.totals.pop("_size")
        self.is_small = self.size <= get_broadcast_bytes(rows.sparkSession)

    def join_side(self, projection: DataFrame | None = None) -> DataFrame:
        """Return the rows, or a `projection` of their measured columns, with a broadcast hint if small enough.

        Otherwise hint a sort-merge join, since Spark's own size estimate may be far too low.
        """
        projection = self.rows if projection is None else projection
        return F.broadcast(projection) if self.is_small else projection.hint("merge")


def skew_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark only splits a skewed join if both sides come directly from a shuffle and no later step relies on the join's
    partitioning; an aggregation by the same key on either side prevents it. Adding a hash of the key to the join key
    gives the join its own partitioning.
    """
    key = [key] if isinstance(key, str) else list(key)
    # Equal values only have equal hashes if their types match, so apply the join's type widening to both sides.
    key_schema = rows.select(key).union(table.select(key)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, table))
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def fetch(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key and may be far larger. `how` is `inner` or `left`.

    If the lookup keys are small enough, they are broadcast to filter the table with a semi-join as it is scanned.
    Otherwise both sides are shuffled, and each hot key is salted across as many tasks as it needs.
    """
    key = [key] if isinstance(key, str) else list(key)
    materialized = MaterializedFrame(rows, key)
    if materialized.is_small:
        filtered_table = table.join(
            materialized.join_side(materialized.rows.select(key)), key, "left_semi"
        )
        return skew_join(materialized.rows, filtered_table, key, how)
    rows_per_task = (
        materialized.count * get_task_bytes(rows.sparkSession) // materialized.size
    )
    return _salted_join(
        materialized.rows,
        table,
        key,
        how,
        max(rows_per_task, materialized.count // _MAX_HOT_KEYS, 1),
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, key: list[str], how: str, rows_per_salt: int
) -> DataFrame:
    """Join on a salted key, distributing each key's rows across salts and replicating its table row once per salt."""
    salt_counts = materialize(
        rows.groupBy(key).agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
    )
    # Match hot keys by hash so that rows with a null key are salted too.
    hot_keys = (
        salt_counts.filter(F.col("_salts") > 1)
        .groupBy(F.xxhash64(*key).alias("_hot"))
        .agg(F.min("_salts").alias("_salts"))
    )
    salted_rows = (
        rows.withColumn("_hot", F.xxhash64(*key))
        .join(F.broadcast(hot_keys), "_hot", "left")
        .withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), F.coalesce("_salts", F.lit(1)))
        )
        .drop("_hot", "_salts")
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_table = (
        table.join(salt_counts.hint("merge"), key)
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return salted_rows.join(salted_table.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )
