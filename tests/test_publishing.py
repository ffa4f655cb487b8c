"""Tests for published tables that downstream jobs read by name or path.

All files, including the corrupt one, are synthetic.
"""

import uuid

import pyarrow.parquet as pq
import pytest

from askframe.operators.chunking import Splitter
from askframe.plans.workspace import TABLE_KEYS
from askframe.sources.catalog import ExternalTable
from tests import pdf_files
from tests.helpers import collect_sorted_rows

TWO_PAGES = pdf_files.from_pages(["aa bb", "cc"])
BLANK = pdf_files.from_pages([""])
SPLITTER = Splitter(6, 0)


@pytest.fixture
def names():
    return {
        logical_name: f"{logical_name}_{uuid.uuid4().hex}"
        for logical_name in TABLE_KEYS
    }


def test_replace_overwrites_schema_and_failed_write_preserves_data(
    spark, tmp_path, names
):
    table = ExternalTable(spark, names["records"], str(tmp_path / "my records"))
    table.replace(spark.range(5))
    assert collect_sorted_rows(
        table.replace(spark.range(1).selectExpr("'a' AS word"))
    ) == [("a",)]
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1).selectExpr("string(raise_error('stopped')) AS word")
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_folder())
        == [("a",)]
    )
