"""Route each question to the folder most often searched for it, falling back to the nearest folder centroid."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import (
    make_batch_udf,
    broadcast_bounded,
    to_contiguous_array,
    to_matrix,
)
from askframe.functions.clustering import nearest_by_cosine
from askframe.functions.paths import folder_of
from askframe.functions.ranking import Ranking
from askframe.functions.vectors import normalize_rows, vector_sum
from askframe.operators.aggregates import get_latest_records
from askframe.operators.joins import MaterializedFrame, skew_join
from askframe.operators.matching import find_top_matches
from askframe.runtime import materialize


def train_routes(
    chunk_vectors: DataFrame, labelled_questions: DataFrame, dimensions: int
) -> DataFrame:
    """Return folder centroids and each known question's most frequent folder as `folder, embedding, is_centre`.

    Chunk vectors are labelled by their `path`, question vectors by their `folder`. Duplicate questions count once
    towards a centroid. Only named folders that contain chunks are routing targets, unless there are none.
    """
    labelled = labelled_questions.dropna(subset=["folder"])
    votes = materialize(
        labelled.groupBy("folder", "embedding").agg(F.count("*").alias("votes"))
    )
    chunks = chunk_vectors.select(
        folder_of("path").alias("folder"), "embedding", F.lit(True).alias("has_chunks")
    )
    folder_vectors = chunks.union(votes.select("folder", "embedding", F.lit(False)))
    agg_exprs = [
        vector_sum("embedding", dimensions).alias("embedding"),
        F.bool_or("has_chunks").alias("has_chunks"),
    ]
    all_centroids = materialize(folder_vectors.groupBy("folder").agg(*agg_exprs))
    target_centroids = all_centroids.filter(
        F.col("has_chunks") & (F.col("folder") != "")
    )
    centroids = (
        all_centroids if target_centroids.isEmpty() else target_centroids
    ).drop("has_chunks")

    valid_votes = skew_join(votes, centroids.select("folder"), "folder")
    top_voted = get_latest_records(
        valid_votes, ["embedding"], F.struct("votes", "folder")
    ).drop("votes")
    return centroids.withColumn("is_centre", F.lit(True)).unionByName(
        top_voted.withColumn("is_centre", F.lit(False))
    )


def route_questions(question_vectors: DataFrame, routes: DataFrame) -> DataFrame:
    """Replace each question's `embedding` with its `predicted_folder`.

    Centroids are broadcast when small enough, so scoring the questions needs no extra shuffle.
    """
    centroids = MaterializedFrame(
        routes.filter("is_centre").select(
            F.col("folder").alias("_nearest"), "embedding"
        )
    )
    top_voted = (
        routes.filter(~F.col("is_centre"))
        .select(F.col("folder").alias("_chosen"), "embedding")
        .hint("merge")
    )
    joined = skew_join(question_vectors, top_voted, "embedding", "left")
    if centroids.count and centroids.is_small:
        routed = joined.withColumn("_nearest", _nearest_centre(centroids.rows))
    else:
        routed = find_top_matches(
            joined,
            centroids.rows,
            Ranking(1, order=("_nearest",)),
            joined.drop("embedding").columns,
        )
    predicted = F.coalesce("_chosen", "_nearest").alias("predicted_folder")
    return routed.select(*question_vectors.drop("embedding").columns, predicted)


def _nearest_centre(centroids: DataFrame) -> Column:
    table = centroids.toArrow().sort_by("_nearest")
    broadcast = broadcast_bounded(
        (
            to_contiguous_array(table["_nearest"]),
            normalize_rows(to_matrix(table["embedding"])),
        ),
        table.nbytes,
    )

    def find_nearest_folders(vectors: pa.Array) -> pa.Array:
        folders, unit_centroids = broadcast.value
        return folders.take(nearest_by_cosine(to_matrix(vectors), unit_centroids)[:, 0])

    return make_batch_udf(lambda: find_nearest_folders, "string")("embedding")
