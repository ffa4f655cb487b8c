"""Order-insensitive table comparison with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from askframe.sources.inputs import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list<{_normalize_type(arrow_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_columns, expected_columns = (
        [(f.name, _normalize_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns}, expected {expected_columns}"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"row {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
