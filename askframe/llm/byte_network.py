"""A small byte-level convolutional neural network (CNN) for text classification, implemented in NumPy.

Each text is split into overlapping chunks, whose byte embeddings are convolved and max-pooled. A dense layer encodes
each chunk from its pooled activations and the fraction of them that match the previous chunk, which detects repetition
regardless of vocabulary. Mean and max pooling over the chunk encodings feed an output layer that gives one probability
per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from askframe.llm.texts import lengths_to_offsets, run_positions, text_bytes

CHUNK_BYTES, FILTER_BYTES = 128, 5
# Use the minimum overlap that keeps every convolution window fully inside some chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 24
# Approximate max-pooled activation at initialization. Centering inputs on it greatly improves training.
_TYPICAL_MAXIMUM = 2.2
# Sized so that one block's activations fit in the CPU cache.
_CHUNKS_PER_BLOCK = 64


def split_byte_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of byte IDs with one row per chunk, and the offsets that delimit each text's chunks.

    The last chunk is aligned to the end of the text, overlapping the previous chunk as much as needed. Only texts
    shorter than one chunk are padded, and even an empty text produces one chunk.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // STRIDE) + 1
    text_indices, chunk_indices = run_positions(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * STRIDE, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING
    return chunks, lengths_to_offsets(chunk_counts)


class ByteNetwork(NamedTuple):
    """Model weights (about 17 KB). Gradients and optimizer moments have the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, base_rate: float) -> Self:
        """Initialize random weights, with an output layer that predicts `base_rate` for every text."""
        fan_in = FILTER_BYTES * _EMBEDDING
        weights = (
            rng.normal(0, 1, (_PADDING + 1, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.vstack(
                [
                    rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
                    rng.normal(0, 2, _HIDDEN),
                ]
            ),
            np.full(_HIDDEN, 0.1),
            np.zeros(2 * _HIDDEN),
            np.log([base_rate / (1 - base_rate)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, offsets = split_byte_chunks(texts)
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in _split_into_blocks(chunks)]
        )
        return self._combine(_build_chunk_features(pooled, offsets), offsets)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Self:
        """Compute mean cross-entropy gradients, backpropagating only through the argmax window per chunk and filter."""
        chunks, offsets = split_byte_chunks(texts)
        max_indices, pooled = map(
            np.concatenate,
            zip(
                *(
                    _max_pool_with_indices(self._responses(block))
                    for block in _split_into_blocks(chunks)
                )
            ),
        )
        features = _build_chunk_features(pooled, offsets)
        hidden, text_features, probabilities = self._combine(features, offsets)

        chunk_counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        grad_logits = (probabilities - labels) / len(texts)
        is_max = hidden == text_features[text_indices, _HIDDEN:]
        max_weights = (
            is_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)[text_indices]
        )
        dlogit_dhidden = (
            self.output[:_HIDDEN] / chunk_counts[text_indices, None]
            + self.output[_HIDDEN:] * max_weights
        )
        grad_hidden = (
            grad_logits[text_indices, None] * dlogit_dhidden * (hidden > 0)
        ).astype(self.dense.dtype)
        grad_pooled = grad_hidden @ self.dense[:_FILTERS].T

        # Accumulate gradients by filter, kernel position and byte ID.
        byte_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        bin_offsets = np.arange(_FILTERS * FILTER_BYTES).reshape(
            _FILTERS, FILTER_BYTES
        ) * len(self.embedding)
        shape = (_FILTERS, FILTER_BYTES, len(self.embedding))
        grad_bytes = np.bincount(
            (bin_offsets + byte_ids).ravel(),
            np.repeat(grad_pooled, FILTER_BYTES),
            np.prod(shape),
        )
        grad_bytes = grad_bytes.reshape(shape)
        filters = self.filters.T.reshape(_FILTERS, FILTER_BYTES, _EMBEDDING)
        return ByteNetwork(
            embedding=np.tensordot(grad_bytes, filters, ([0, 1], [0, 1])),
            filters=(grad_bytes @ self.embedding).reshape(_FILTERS, -1).T,
            dense=features.T @ grad_hidden,
            dense_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ text_features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute convolution activations with shape (windows, chunks, filters)."""
        windows = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_BYTES, axis=0), axis=0
        )
        return windows.reshape(STRIDE, len(chunks), -1) @ self.filters

    def _combine(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, and the pooled features and probability per text."""
        hidden = np.maximum(features @ self.dense + self.dense_bias, 0)
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(hidden, offsets[:-1])])
        return (
            hidden,
            text_features,
            (1 + np.tanh((text_features @ self.output + self.output_bias) / 2)) / 2,
        )


def _split_into_blocks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BLOCK]
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK)
    ]


def _build_chunk_features(pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Center each chunk's pooled activations and append the fraction that match the same text's previous chunk."""
    repetition_ratio = (np.abs(pooled - np.roll(pooled, 1, axis=0)) < 1e-4).mean(axis=1)
    repetition_ratio[offsets[:-1]] = 0
    return np.column_stack([pooled - _TYPICAL_MAXIMUM, repetition_ratio])


def _max_pool_with_indices(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pooled = activations.max(axis=0)
    return (activations == pooled).argmax(axis=0), pooled


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on mini-batches of full texts, with linear learning rate decay to 0."""

    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    # Cap the epochs so that the network does not overfit to label noise on small samples.
    max_epochs: int = 24
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
        """Train a network on texts labelled 0 or 1. With no training data, it predicts 0.5 for every text."""
        rng = np.random.default_rng(self.seed)
        network = ByteNetwork.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(self.max_epochs)]
        )
        steps = min(self.steps, len(order) // self.batch_texts)
        first_moments, second_moments = (
            [np.zeros(weights.shape) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = order[
                (step - 1) * self.batch_texts : step * self.batch_texts
            ]
            learning_rate = self.learning_rate * (1 - (step - 1) / steps)
            gradients = network.gradients(
                texts.take(batch_indices), labels[batch_indices]
            )
            for weights, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
                weights -= learning_rate * (update + self.weight_decay * weights)
        return network
