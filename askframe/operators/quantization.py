"""Product quantization (Jégou et al., 2011): encode each subvector of a unit vector as one byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from askframe.functions.batches import (
    make_batch_udf,
    broadcast_bounded,
    to_contiguous_array,
    from_matrix,
    rows_to_binary,
    to_matrix,
    factorize,
)
from askframe.functions.clustering import (
    cluster_sums,
    update_centres,
    nearest_by_distance,
)
from askframe.functions.ranking import Ranking
from askframe.functions.scoring import Cosine
from askframe.functions.vectors import normalize_rows
from askframe.operators.aggregates import sum_arrays
from askframe.operators.cells import seed_sample
from askframe.operators.joins import MaterializedFrame

_CODEWORDS = 256
_SEED_ROWS = 4096
_SEED_ITERATIONS = 4
_REFINEMENT_PASSES = 2


@dataclass(frozen=True, eq=False)
class Quantizer:
    """A product quantizer. `codebooks[b, v]` is the subvector represented by value v in byte b of a code."""

    codebooks: np.ndarray

    def encode(self, vectors: Column | str) -> Column:
        """Encode each vector as a binary code."""
        codebooks_bc = self.broadcast()

        def encode_batch(batch: pa.Array) -> pa.Array:
            subvectors = _split_subvectors(to_matrix(batch), len(codebooks_bc.value))
            codes = np.column_stack(
                [
                    nearest_by_distance(*pair)
                    for pair in zip(subvectors, codebooks_bc.value)
                ]
            )
            return rows_to_binary(codes.astype(np.uint8)).cast(pa.binary())

        return make_batch_udf(lambda: encode_batch, "binary")(vectors)

    def restore(self, codes: Column | str) -> Column:
        """Decode each code into its approximate vector."""
        codebooks_bc = self.broadcast()
        return make_batch_udf(
            lambda: lambda batch: from_matrix(
                _decode_vectors(batch, codebooks_bc.value)
            ),
            "array<float>",
        )(codes)

    def ranking(self, k: int) -> Ranking:
        """Return a ranking that scores items by the cosine similarity of their decoded `code`."""
        codebooks_bc = self.broadcast()
        return Ranking(k, lambda queries: _QuantizedCosine(queries, codebooks_bc.value))

    def broadcast(self) -> Broadcast:
        return broadcast_bounded(self.codebooks, self.codebooks.nbytes)


def _split_subvectors(vectors: np.ndarray, code_bytes: int) -> np.ndarray:
    return normalize_rows(vectors).reshape(len(vectors), code_bytes, -1).swapaxes(0, 1)


def _decode_vectors(codes: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    codeword_ids = np.frombuffer(
        b"".join(codes.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(codes), -1)
    return codebooks[np.arange(len(codebooks)), codeword_ids].reshape(len(codes), -1)


def _codeword_sums(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    pairs = zip(_split_subvectors(vectors, len(codebooks)), codebooks)
    return np.stack(
        [
            cluster_sums(
                subvectors, nearest_by_distance(subvectors, codebook), _CODEWORDS
            )
            for subvectors, codebook in pairs
        ]
    )


def train_quantizer(
    vectors: MaterializedFrame, dimensions: int, code_bytes: int = 16
) -> Quantizer:
    """Train the codebooks with k-means on a bounded sample, then refine them all together in full passes over the data."""
    if dimensions % code_bytes:
        raise ValueError(
            f"{dimensions} elements cannot be shared evenly among {code_bytes} bytes"
        )
    if vectors.count == 0:
        return Quantizer(
            np.zeros((code_bytes, _CODEWORDS, dimensions // code_bytes), np.float32)
        )
    sample = seed_sample(vectors, "chunk_id", _SEED_ROWS)
    distinct_vectors = sample[
        np.unique(factorize(rows_to_binary(sample)), return_index=True)[1]
    ]
    codebooks = _split_subvectors(
        np.resize(distinct_vectors, (_CODEWORDS, dimensions)), code_bytes
    )
    for _ in range(_SEED_ITERATIONS):
        codebooks = update_centres(codebooks, _codeword_sums(sample, codebooks))

    quantizer = Quantizer(codebooks.astype(np.float32))
    for _ in range(_REFINEMENT_PASSES):
        quantizer = _refine_quantizer(quantizer, vectors.rows)
    return quantizer


def _refine_quantizer(quantizer: Quantizer, vectors: DataFrame) -> Quantizer:
    codebooks_bc = quantizer.broadcast()
    shape = (*quantizer.codebooks.shape[:2], quantizer.codebooks.shape[2] + 1)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return _codeword_sums(to_matrix(batch["embedding"]), codebooks_bc.value)

    sums = sum_arrays(vectors.select("embedding"), compute_batch_sums, shape)
    return Quantizer(update_centres(quantizer.codebooks, sums).astype(np.float32))


class _QuantizedCosine(Cosine):
    """Cosine similarity scorer for quantized items, which are decoded only inside the task."""

    def __init__(self, queries: pa.Table, codebooks: np.ndarray):
        super().__init__(queries)
        self.codebooks = codebooks

    def item_vectors(self, items: pa.Table) -> np.ndarray:
        return _decode_vectors(to_contiguous_array(items["code"]), self.codebooks)

    def item_prints(self, items: pa.Table) -> pa.Array:
        return items["code"]
