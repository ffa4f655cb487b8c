"""Text embedding, and the index that pairs vectors with the embedder that produced them."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import make_batch_udf, from_matrix
from askframe.functions.vectors import row_norms
from askframe.models.embedders import DEFAULT_EMBEDDER, EmbedBatch, Embedder
from askframe.operators.chunking import deduplicate_chunks


def embed_text(
    rows: DataFrame,
    text_column: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    keep_failures: bool = False,
) -> DataFrame:
    """Add the `embedding` of the text column and its Euclidean `norm`.

    A call that still fails after the embedder's retries fails the task. With `keep_failures`, its rows get the zero
    vector and the message in an added `error` column instead.
    """

    def init_task() -> Callable[[pa.Array], pa.Array]:
        embed = embedder.open()
        return lambda texts: _embed_in_batches(texts, embed, embedder, keep_failures)

    embedded = make_batch_udf(
        init_task, "struct<embedding: array<float>, norm: double, error: string>"
    )(text_column)
    output_fields = ["embedding", "norm", *(["error"] if keep_failures else [])]
    columns = {name: F.col(f"_embedded.{name}") for name in output_fields}
    return rows.withColumn("_embedded", embedded).withColumns(columns).drop("_embedded")


def _embed_in_batches(
    texts: pa.Array, embed: EmbedBatch, embedder: Embedder, keep_failures: bool
) -> pa.Array:
    """Embed texts in batches, bisecting rejected batches to isolate bad records so that the rest can succeed."""

    def embed_batch(indices: np.ndarray) -> np.ndarray:
        matrix = np.asarray(embed(texts.slice(indices[0], len(indices))), np.float32)
        if (
            matrix.shape != (len(indices), embedder.dimensions)
            or not np.isfinite(matrix).all()
        ):
            raise ValueError(
                f"{embedder.model_id} must return {embedder.dimensions} finite numbers per text"
            )
        return matrix

    vectors = np.zeros((len(texts), embedder.dimensions), np.float32)
    errors = np.full(len(texts), None)
    pending = np.array_split(
        np.arange(len(texts)), math.ceil(len(texts) / embedder.texts_per_call)
    )
    while pending:
        batches, pending = pending, []
        for indices, result in zip(
            batches, embedder.policy.call_each(embed_batch, batches)
        ):
            if result.error is None:
                vectors[indices] = result.value
            elif result.rejected and len(indices) > 1:
                pending += np.array_split(indices, 2)
            elif keep_failures:
                errors[indices] = result.error
            else:
                raise RuntimeError(
                    f"embedding with {embedder.model_id} failed: {result.error}"
                )
    columns = [
        from_matrix(vectors),
        pa.array(row_norms(vectors)),
        pa.array(errors, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["embedding", "norm", "error"])


def build_index_entries(
    chunks: DataFrame, embedder: Embedder, keep_failures: bool = False
) -> DataFrame:
    """Add `embedding`, `norm` and the embedder's `model_id` to already deduplicated chunks."""
    return embed_text(chunks, "chunked_text", embedder, keep_failures).withColumn(
        "model_id", F.lit(embedder.model_id)
    )


@dataclass(frozen=True)
class Index:
    """A vector index: entries of `chunk_id, path, chunked_text, embedding, model_id` and the embedder queries must use.

    `version` is the saved table's version, or 0 for an unsaved index. `shortcut`, if given, replaces the exact search:
    it maps question vectors and k to ranked hits.
    """

    entries: DataFrame
    embedder: Embedder
    version: int = 0
    shortcut: Callable[[DataFrame, int], DataFrame] | None = None

    @classmethod
    def over(cls, chunks: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER) -> Index:
        """Build an unsaved index, embedded lazily at search time. Use `askframe.plans.index` to save one for reuse."""
        return cls(build_index_entries(deduplicate_chunks(chunks), embedder), embedder)

    def vectors(self, *columns: str) -> DataFrame:
        """Select `chunk_id`, `columns` and `embedding`. Reading an entry from a different embedder fails the job."""
        expected_id = F.lit(self.embedder.model_id)
        mismatch_error = F.raise_error(
            F.format_string(
                "the index was made by %s, not by %s", "model_id", expected_id
            )
        )
        embedding = F.when(
            F.col("model_id") == expected_id, F.col("embedding")
        ).otherwise(mismatch_error)
        return self.entries.select("chunk_id", *columns, embedding.alias("embedding"))
