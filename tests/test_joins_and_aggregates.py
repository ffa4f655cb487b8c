import numpy as np
import pytest
from pyspark.sql import functions as F

from askframe.operators.aggregates import (
    get_latest_records,
    with_running_total,
    sum_arrays,
)
from askframe.operators.joins import MaterializedFrame, fetch, skew_join
from askframe.operators.profiling import find_frequent_questions
from askframe.runtime import BROADCAST_BYTES_SETTING
from tests.helpers import (
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    session_settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def create_aggregated_df(spark):
    return (
        spark.range(300)
        .groupBy((F.col("id") % 100).alias("key"))
        .agg(F.sum("id").alias("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [fetch, skew_join])
def test_results_match_plain_join(spark, either_plan, join, how):
    skewed_df = create_skewed_df(spark, 900)
    lookup_df = create_aggregated_df(spark)
    assert collect_sorted_rows(
        join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("join", [fetch, skew_join])
def test_int_and_bigint_join_keys_match(spark, either_plan, join):
    skewed_df = create_skewed_df(spark, 900).withColumn("key", F.col("key").cast("int"))
    lookup_df = create_aggregated_df(spark)
    assert (
        collect_sorted_rows(join(skewed_df, lookup_df, "key"))
        == collect_sorted_rows(skewed_df.join(lookup_df, "key"))
        != []
    )


def test_fetch_distributes_hot_and_null_keys_across_partitions(spark, as_if_large):
    with session_settings(spark, NO_COALESCING):
        joined_df = fetch(
            create_skewed_df(spark, 60_000), create_aggregated_df(spark), "key", "left"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark, as_if_large):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 32,
    }
    skewed_df = create_skewed_df(spark, 60_000)
    lookup_df = create_aggregated_df(spark)
    with session_settings(spark, skew_settings):
        assert "skew=true" not in get_executed_plan(skewed_df.join(lookup_df, "key"))
        assert "skew=true" in get_executed_plan(skew_join(skewed_df, lookup_df, "key"))


def test_join_side_is_broadcast_only_if_measured_size_is_small(spark, either_plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            create_skewed_df(spark, 10).join(
                MaterializedFrame(create_aggregated_df(spark)).join_side(), "key"
            )
        )
    assert ("BroadcastHashJoin" in plan) == (either_plan == "broadcast")


def test_large_join_side_is_not_broadcast_when_size_is_underestimated(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 5000L)) AS key")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: 10_000}):
        assert "Broadcast" not in get_executed_plan(
            create_skewed_df(spark, 10).join(
                MaterializedFrame(exploded_df).join_side(), "key"
            )
        )


def test_get_latest_records_keeps_whole_rows(spark):
    df = create_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 5, "only")],
        "key int, version int, value string",
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], "version")) == [
        (1, 2, None),
        (2, 5, "only"),
    ]


def test_running_total_avoids_single_partition_when_most_rows_tie(spark):
    df = spark.range(0, 5000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 3) AS time", "id % 11 - 2 AS amount"
    )
    with session_settings(spark, NO_COALESCING):
        result_df = with_running_total(df, ["time", "id"], "amount", "total")
        assert "SinglePartition" not in get_executed_plan(result_df)
        *_, amounts, totals = zip(
            *collect_sorted_rows(result_df, "time", "id", "amount", "total")
        )
    assert list(totals) == np.cumsum(amounts).tolist()


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_running_total_splits_skewed_groups_across_partitions_without_join(
    spark, count
):
    df = create_skewed_df(spark, count).selectExpr("key", "id", "id % 11 - 2 AS amount")
    expected_df = df.selectExpr(
        "id", "sum(amount) OVER (PARTITION BY key ORDER BY id) AS total"
    )
    with session_settings(spark, NO_COALESCING):
        result_df = with_running_total(df, ["id"], "amount", "total", within=["key"])
        assert "Join" not in get_executed_plan(result_df)
        assert collect_sorted_rows(result_df, "id", "total") == collect_sorted_rows(
            expected_df
        )
        partition_counts = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("total").alias("rows"))
            .collect()
        )
    assert all(partition.rows < max(count / 4, 4) for partition in partition_counts)


@pytest.mark.parametrize("rows", [0, 50_000])
def test_sum_arrays_aggregates_across_partitions_and_array_slices(spark, rows):
    def compute_histogram(batch):
        return np.bincount(batch["id"].to_numpy() % 9000, minlength=15_000)

    expected = np.bincount(np.arange(rows) % 9000, minlength=15_000).reshape(3, 5000)
    np.testing.assert_array_equal(
        sum_arrays(spark.range(0, rows, 1, 5), compute_histogram, (3, 5000)), expected
    )


def test_frequent_question_counts_stay_within_error_bounds_when_sketches_overflow(
    spark,
):
    question_expr = """CASE WHEN id % 200 = 0 THEN 'Just enough?' WHEN id < 1100 THEN 'too few'
                      WHEN id % 3 = 0 THEN 'hot' ELSE concat('rare ', id) END AS question"""
    estimated_counts = dict(
        find_frequent_questions(
            spark.range(0, 300_000, 1, 6).selectExpr(question_expr)
        ).collect()
    )
    assert estimated_counts == {
        "just enough": pytest.approx(1500, abs=300),
        "hot": pytest.approx(99_135, abs=300),
    }
