import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from askframe.llm import defaults, queries
from askframe.llm.frames import with_exclusive_prefix_sum
from askframe.llm.mixing import Mix
from tests.helpers import (
    create_df,
    collect_sorted_rows,
    session_settings,
    read_parquet_rows,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["hot", "hot", "hot", "B", "a", None, "￿", "\U00010000", ""]
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), SOURCES[doc_id % 9])
        for doc_id in range(180)
    ),
    *((None, text, "odd") for text in EDGE_CASE_TEXTS),
    *[(500, "the same row over and over", "repeated")] * 40,
    (501, None, "wordless"),
]


def targets_by_brute_force(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source] / sum(weights.values())
        > 2 * source_sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_exact_plan(plan_rows, input_rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = targets_by_brute_force(source_sizes)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in input_rows
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_source_mix_meets_every_target(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(small_dir, "documents")
    ]
    assert_exact_plan(queries.source_mix(spark, small_dir).collect(), rows)


def test_plan_for_edge_case_rows_is_exact_and_independent_of_partitioning(spark):
    docs_df = create_df(spark, ROWS, DOCUMENTS_SCHEMA)
    mix = defaults.standard_mix(docs_df)
    plan_df = mix.plan(docs_df)
    assert_exact_plan(plan_df.collect(), ROWS)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(
            mix.plan(docs_df.repartition(5))
        ) == collect_sorted_rows(plan_df)


def test_mixed_word_counts_match_plan(spark, either_plan):
    docs_df = with_conflicting_columns(
        create_df(spark, ROWS, DOCUMENTS_SCHEMA), "draw", "size", "epochs", "last"
    )
    mix = defaults.standard_mix(docs_df)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mix.plan(docs_df).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix.apply(docs_df)
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert row.epoch in (0, 1)
        assert any(
            (text or "").startswith(row.text)
            for doc_id, text, _ in ROWS
            if doc_id == row.doc_id
        )
    assert actual_counts == planned_counts and extra_columns_preserved(
        mixed_df, "draw", "size", "epochs", "last"
    )


def test_truncates_long_text_to_budget_and_excludes_unweighted_sources(spark):
    docs_df = create_df(
        spark,
        [
            (1, generate_text(1, 400_000), "long"),
            (2, "a b", "unlisted"),
            (3, "c d", "zero"),
        ],
        DOCUMENTS_SCHEMA,
    )
    weights_df = create_df(
        spark, [("long", 1.0), ("zero", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixed_rows = Mix(weights_df, share=2.25, max_epochs=3).apply(docs_df).collect()
    expected = [
        (1, 0, 400_000),
        (1, 1, 400_000),
        (1, 2, math.floor(2.25 * 400_004) - 800_000),
    ]
    assert (
        sorted(
            (row.doc_id, row.epoch, len(split_words(row.text))) for row in mixed_rows
        )
        == expected
    )


def test_duplicate_rows_at_budget_cutoff_are_spread_across_partitions(spark):
    docs_df = create_df(
        spark, [(7, "three equal words", "hot")] * 1200, DOCUMENTS_SCHEMA
    )
    mix = Mix(create_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA), share=3001 / 3600)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_rows = (
            mix.apply(docs_df)
            .select("text", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert Counter(row.text for row in mixed_rows) == {
        "three equal words": 1000,
        "three": 1,
    }
    assert max(Counter(row.task for row in mixed_rows).values()) < 300


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    mix = defaults.standard_mix(docs_df)
    assert mix.plan(docs_df).collect() == mix.apply(docs_df).collect() == []


def test_prefix_sum_of_skewed_group_is_correct_across_partitions(spark):
    df = spark.range(900).select(
        "id", F.when(F.col("id") < 800, "hot").alias("group"), F.lit(2).alias("amount")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums = collect_sorted_rows(
            with_exclusive_prefix_sum(df, ["id"], "amount", "before", within="group"),
            "id",
            "before",
        )
    assert prefix_sums == [(row_id, 2 * (row_id % 800)) for row_id in range(900)]
