from pyspark.sql import functions as F

from askframe.llm import queries, queries_sql
from askframe.llm.line_spread import (
    line_occurrences,
    remove_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.comparison import assert_same_table, connect
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    extra_columns_preserved,
    with_conflicting_columns,
)

ROWS = [
    (1, "Menu\nfirst story\n\nMenu\nlocal footer", "a"),
    (2, "second story\n  Menu\r\n \n", "b"),
    (2, "second story\n  Menu\r\n \n", "b"),
    (2, "Menu", None),
    (None, "menu\nMenu\nlocal footer\n", "a"),
    (3, "local footer\n\ntwo sites", "a"),
    (4, "two sites\n\n", "c"),
    (5, None, "c"),
    (6, "", None),
]


def test_boilerplate_removal_matches_reference_sql(spark, small_dir):
    with connect(small_dir) as connection:
        expected = connection.sql(queries_sql.BOILERPLATE_REMOVAL_SQL).to_arrow_table()
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_table(queries.boilerplate_removal(spark, small_dir).toArrow(), expected)


def test_removes_only_lines_meeting_min_sites(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, ROWS, DOCUMENTS_SCHEMA), "line", "places", "n_removed_lines"
    )
    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=3)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_removed_lines") == [
        (None, "menu\nlocal footer\n", 1),
        (1, "first story\n\nlocal footer", 2),
        (2, "", 1),
        (2, "second story\n \n", 1),
        (2, "second story\n \n", 1),
        *((doc_id, text, 0) for doc_id, text, _ in ROWS[5:]),
    ]
    assert extra_columns_preserved(cleaned_df, "line", "places")


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = remove_boilerplate_lines(
        create_df(spark, ROWS, DOCUMENTS_SCHEMA), min_sites=3, keep_first=True
    )
    assert collect_sorted_rows(
        cleaned_df.filter("contains(text, 'Menu')"), "doc_id", "text"
    ) == [ROWS[0][:2]]


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [50, 990, 999, 1000, 1001, 1010, 5000]
    text_col = F.concat_ws(
        "\n",
        *(
            F.when(F.col("id") < num_sites, f"on {num_sites} sites")
            for num_sites in site_counts
        ),
    )
    docs_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), text_col.alias("text"), F.col("id").alias("source")
    )
    actual = collect_sorted_rows(
        find_boilerplate_lines(
            line_occurrences(docs_df.union(docs_df)), 1000, precision=8
        ),
        "sites",
        "is_exact",
    )
    assert actual[:3] == [(1000, True), (1001, True), (1010, True)]
    assert [is_exact for _, is_exact in actual[3:]] == [False]


def test_handles_very_long_text_and_empty_input(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs_df = create_df(
        spark,
        [(1, "\nshared\n".join(unique_lines), "a"), (2, "shared", "b")],
        DOCUMENTS_SCHEMA,
    )
    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=2)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_removed_lines") == [
        (1, "\n".join(unique_lines), 99_999),
        (2, "", 1),
    ]
    assert (
        remove_boilerplate_lines(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
    )
