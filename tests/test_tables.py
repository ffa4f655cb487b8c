from pathlib import Path

import pytest

from askframe.sources.tables import Table
from tests.helpers import (
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    stopping_before_commit,
)

ID_VALUE_SCHEMA = "id int, value string"


@pytest.fixture(params=[None, "id % 2"], ids=["whole", "in_parts"])
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "odd [name] %20+"), ["id"], part=request.param)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="odd"):
        table.read()


def test_replace_overwrites_rows_and_schema_and_keeps_previous_snapshot_readable(
    spark, table
):
    original_df = table.replace(create_df(spark, [(1, "a")], ID_VALUE_SCHEMA))
    table.replace(original_df.selectExpr("id + 1 AS id", "true AS flag"))
    reopened = Table(spark, table.location)
    assert reopened.read().columns == ["id", "flag"] and collect_sorted_rows(
        reopened.read()
    ) == [(2, True)]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert table.replace(create_df(spark, [], ID_VALUE_SCHEMA)).collect() == []


def test_merges_replace_rows_by_key_in_order_and_reads_require_no_join(spark, table):
    table.merge(
        create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], ID_VALUE_SCHEMA),
        properties={"maker": "test"},
    )
    table.merge(
        create_df(spark, [(1, "e"), (4, "f")], ID_VALUE_SCHEMA),
        removed=create_df(spark, [(1,), (2,), (9,)], "id int"),
    )
    table.append(create_df(spark, [(2, "back")], ID_VALUE_SCHEMA))
    Table(spark, table.location).merge(
        create_df(spark, [(4, "g"), (4, "h")], ID_VALUE_SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "e"),
        (2, "back"),
        (3, "d"),
        (4, "g"),
        (4, "h"),
    ]
    assert "Join" not in get_executed_plan(table.read()) and table.properties() == {
        "maker": "test"
    }


def test_failed_write_preserves_previous_state(spark, table):
    with stopping_before_commit(table):
        table.replace(create_df(spark, [(1, "half")], ID_VALUE_SCHEMA))
    assert not table.exists()
    table.replace(create_df(spark, [(1, "old")], ID_VALUE_SCHEMA))
    for write in (table.merge, table.append):
        with stopping_before_commit(table):
            write(create_df(spark, [(1, "lost")], ID_VALUE_SCHEMA))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            table.read().selectExpr(
                "id", "CAST(raise_error('task failed') AS string) AS value"
            )
        )
    table.merge(create_df(spark, [(2, "new")], ID_VALUE_SCHEMA))
    assert (
        collect_sorted_rows(table.read()) == [(1, "old"), (2, "new")]
        and table.version() == 2
    )


def test_merge_rewrites_only_affected_partitions_and_append_keeps_existing_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), ["id"], part="id % 2")
    table.replace(create_df(spark, [(1, "a"), (2, "b"), (3, "c")], ID_VALUE_SCHEMA))
    odd_partition_files = table.read(
        near=create_df(spark, [(7,)], "id int")
    ).inputFiles()
    table.merge(
        create_df(spark, [(4, "d")], ID_VALUE_SCHEMA),
        removed=create_df(spark, [(2,)], "id int"),
    )
    table.append(create_df(spark, [(5, "e")], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "c"), (4, "d"), (5, "e")]
    assert odd_partition_files and set(odd_partition_files) < set(
        table.read().inputFiles()
    )


def test_cleanup_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, str(tmp_path), ["id"]).replace(
        create_df(spark, [(0, "an earlier run")], ID_VALUE_SCHEMA)
    )
    table = Table(spark, str(tmp_path))
    for row_id in range(1, 6):
        table.merge(create_df(spark, [(row_id, "this run")], ID_VALUE_SCHEMA))
    assert [int(Path(folder).name[:10]) for folder in table.superseded_folders()] == [
        1,
        5,
    ]
    assert table.read().count() == 6 and (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("part", [None, "id % 2"])
def test_named_table_is_registered_as_external_table(spark, tmp_path, part):
    name = f"default.named_{'parts' if part else 'whole'}"
    table = Table(spark, str(tmp_path / "it's named"), ["id"], name, part)
    table.replace(create_df(spark, [(1,)], "id int"))
    table.replace(create_df(spark, [(1, "a"), (2, "b")], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(spark.table(name), "id", "value") == [(1, "a"), (2, "b")]
    table.merge(
        create_df(
            spark,
            [(3, "c", False, 1), (1, None, True, 1)],
            f"{ID_VALUE_SCHEMA}, _deleted boolean, _sequence int",
        )
    )
    table.append(create_df(spark, [(3, "d")], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(spark.table(name).drop("_part")) == [
        (2, "b"),
        (3, "c"),
        (3, "d"),
    ]
    assert spark.catalog.getTable(
        name
    ).tableType == "EXTERNAL" and "Join" not in get_executed_plan(spark.table(name))
    if not part:
        location = (
            spark.sql(f"DESCRIBE EXTENDED {name}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        assert collect_sorted_rows(
            spark.read.parquet(location), "id", "value"
        ) == collect_sorted_rows(spark.table(name))


def test_rejects_table_name_used_by_view(spark, tmp_path):
    spark.sql("CREATE VIEW default.taken AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="is taken"):
        Table(spark, str(tmp_path), name="default.taken").replace(
            create_df(spark, [], ID_VALUE_SCHEMA)
        )


def test_merge_requires_key(spark, tmp_path):
    with pytest.raises(ValueError, match="needs a key"):
        Table(spark, str(tmp_path)).merge(create_df(spark, [], ID_VALUE_SCHEMA))
