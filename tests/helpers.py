"""Helpers for building small DataFrames and inspecting results."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askframe.sources.inputs import SCHEMAS
from askframe.sources.storage import Storage
from askframe.sources.tables import Table


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 1, 1, 23, tzinfo=UTC) + timedelta(minutes=minutes)


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema),
        StructType.fromDDL(SCHEMAS.get(schema, schema)),
    )


def create_chunks_df(
    spark: SparkSession, chunks_by_path: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (path, index, text, md5(text))
        for path, texts in chunks_by_path.items()
        for index, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_chunks")


def make_chunk_change_row(
    path: str, chunk_index: int, text: str, change_type: str, version: int
) -> tuple:
    """Build a row of the chunk change feed."""
    return (
        path,
        chunk_index,
        text,
        md5(text),
        change_type,
        version,
        timestamp_at(version),
        timestamp_at(version),
    )


def write_files(base_dir: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _capture_explain_output(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return _capture_explain_output(df)


def get_all_executed_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its result and every intermediate checkpoint."""
    original_checkpoint = ClassicDataFrame.checkpoint
    plans = []

    def checkpoint_and_record_plan(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        plans.append(_capture_explain_output(df))
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint_and_record_plan)
        plans.append(get_executed_plan(job()))
    return "\n".join(plans)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(table: Table | str, after: int = 0) -> Iterator[None]:
    """Inject a commit failure for a table or directory and expect the enclosed job to raise.

    The first `after` commits succeed. The next one fails once its data has been written.
    """
    original_create = Storage.create
    location = table if isinstance(table, str) else table.location
    allowed_commits = iter(range(after))

    def failing_create(storage: Storage, path: str, content: bytes) -> None:
        if path.startswith(location + "/") and next(allowed_commits, None) is None:
            raise OSError("stopped by the test")
        original_create(storage, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Storage, "create", failing_create)
        yield
