"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.llm.frames import checkpoint
from askframe.operators.joins import skew_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node of the edges `a, b`, where `root` is its component's minimum node.

    A path graph converges in a number of iterations logarithmic in its length. To handle skew, high-degree nodes are
    partially aggregated before each shuffle and split in each join.
    """
    edges_df = checkpoint(_orient_edges(pairs_df, F.col("a"), F.col("b")))
    while not _is_star_forest(edges_df):
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        # Large-star: connect each larger neighbour of a node to the minimum of the node and its neighbours.
        large_star_df = _with_smallest_neighbour(
            edges_df.toDF("root", "node"), bidirectional_df
        )
        edges_df = checkpoint(
            _orient_edges(large_star_df, F.col("root"), F.least("node", "smallest"))
        )
        # Small-star: connect the node and all its smaller neighbours to their minimum.
        small_star_df = _with_smallest_neighbour(edges_df, edges_df)
        src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges_df = checkpoint(_orient_edges(small_star_df, src, F.col("smallest")))
    return edges_df


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    return df.filter(src != dst).select(endpoints).distinct()


def _with_smallest_neighbour(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    return skew_join(
        df,
        edges_df.groupBy("node").agg(F.min("root").alias("smallest")).hint("merge"),
        "node",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0
