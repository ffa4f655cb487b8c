"""Embedding models that convert batches of texts into vectors."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askframe.functions.batches import PART_BYTES, slices_by_weight, word_occurrences
from askframe.models.calls import CallPolicy

EmbedBatch = Callable[[pa.Array], np.ndarray]


class Embedder(ABC):
    """Base class for picklable embedding model configurations. Only vectors with the same `model_id` are comparable."""

    model_id: str
    dimensions: int
    texts_per_call: int = 10_000
    policy: CallPolicy = CallPolicy(attempts=1)

    @abstractmethod
    def open(self) -> EmbedBatch:
        """Return a function that maps a nullable Arrow array of texts to an embedding matrix. Called once per task."""


class HashingEmbedder(Embedder):
    """Signed feature hashing of words (Weinberger et al., 2009). Offline and deterministic, but not semantic.

    The first four bytes of a word's MD5 determine its bucket and the next bit its sign. Vectors are not normalized.
    """

    def __init__(self, dimensions: int = 256):
        self.dimensions = dimensions
        self.model_id = f"hashed-words-{dimensions}"

    def open(self) -> EmbedBatch:
        return self._embed

    def _embed(self, texts: pa.Array) -> np.ndarray:
        vectors = np.empty((len(texts), self.dimensions), np.float32)
        row_bytes = (
            pc.binary_length(texts.fill_null("")).to_numpy()
            + vectors.itemsize * self.dimensions
        )
        for batch_slice in slices_by_weight(row_bytes, 4 * PART_BYTES):
            vectors[batch_slice] = self._signed_sums(texts[batch_slice])
        return vectors

    def _signed_sums(self, texts: pa.Array) -> np.ndarray:
        row_ids, word_ids, vocabulary = word_occurrences(texts)
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(
            [hashlib.md5(word, usedforsecurity=False).digest() for word in word_bytes]
        )
        hashes = np.frombuffer(digests, ">u4").reshape(-1, 4)
        buckets = (hashes[:, 0] % self.dimensions).astype(np.int64)
        signs = np.where(hashes[:, 1] < 2**31, 1.0, -1.0)
        sums = np.bincount(
            row_ids * self.dimensions + buckets[word_ids],
            signs[word_ids],
            len(texts) * self.dimensions,
        )
        return sums.reshape(len(texts), self.dimensions)


DEFAULT_EMBEDDER = HashingEmbedder()
