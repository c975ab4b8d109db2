"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, and each filter's activations are max-pooled within a
chunk. Across chunks, mean pooling measures how widespread a pattern is and max pooling whether it
occurs at all. One hidden layer combines both into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelwatch.llm.labelled import logistic

FILTERS = 24
FILTER_WIDTH = 5
HIDDEN_UNITS = 16
CHUNK_BYTES = 192
# Chunks overlap just enough for every convolution window to fit entirely within one chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1

# A byte that UTF-8 never uses.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 16
_TEXTS_PER_STEP = 32


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunked_texts = [
            chunks_of(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return self.combine(self.features(chunked_texts))[1]

    def features(self, chunked_texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the mean and maximum of each filter's max-pooled activation over each text's chunks."""
        chunk_maxima = np.concatenate(
            [self.responses(block).max(axis=0) for block in _blocks(chunked_texts)]
        )
        return _pool(chunk_maxima, np.array([len(chunks) for chunks in chunked_texts]))

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by position, chunk and filter.

        On one-hot encoded bytes, the convolution reduces to a sum of table lookups.
        """
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        activations = self.filters[0].take(bytes_by_position[:CHUNK_STRIDE], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                bytes_by_position[offset : offset + CHUNK_STRIDE], axis=0
            )
        return activations

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and predicted probability for each text."""
        hidden = np.tanh(np.einsum("tf,fh->th", pooled, self.hidden) + self.hidden_bias)
        return hidden, logistic((hidden * self.output).sum(axis=1) + self.output_bias)


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping ``CHUNK_BYTES`` rows. The last is end-aligned; short texts are padded."""
    padded = text.ljust(CHUNK_BYTES, _PADDING)
    last_start = len(padded) - CHUNK_BYTES
    windows = np.ndarray(
        (last_start + 1, CHUNK_BYTES), np.uint8, padded, strides=(1, 1)
    )
    return windows[[*range(0, last_start, CHUNK_STRIDE), last_start]]


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialise a network with random weights and a zero output layer, so every text scores 0.5."""
    return ByteNetwork(
        filters=rng.normal(0, 0.05, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, (2 * FILTERS) ** -0.5, (2 * FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Minimise the weighted cross-entropy with Adam, weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not texts:
        return network
    chunked_texts = [chunks_of(text) for text in texts]
    weights = weights / weights.mean() / _TEXTS_PER_STEP
    # Max-pooled features are all positive, so centre them to avoid saturating the hidden units.
    feature_means = network.features(chunked_texts[:_TEXTS_PER_STEP]).mean(axis=0)
    network.filters[:] -= (
        (feature_means[:FILTERS] + feature_means[FILTERS:]) / 2 / FILTER_WIDTH
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        grads = compute_gradients(
            network,
            [chunked_texts[index] for index in batch],
            labels[batch],
            weights[batch],
        )
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            param -= learning_rate * (update + 0.05 * param)
    return network


def compute_gradients(
    network: ByteNetwork,
    chunked_texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
) -> ByteNetwork:
    """Compute the gradient of a batch's weighted cross-entropy with respect to every network parameter."""
    chunk_maxima, argmax_bytes = [], []
    for block in _blocks(chunked_texts):
        activations = network.responses(block)
        chunk_maxima.append(activations.max(axis=0))
        window_positions = (
            activations.argmax(axis=0) + np.arange(FILTER_WIDTH)[:, None, None]
        )
        argmax_bytes.append(block[np.arange(len(block))[:, None], window_positions])
    chunk_maxima = np.concatenate(chunk_maxima)
    counts = np.array([len(chunks) for chunks in chunked_texts])
    pooled = _pool(chunk_maxima, counts)
    hidden, predictions = network.combine(pooled)

    grad_output = weights * (predictions - labels)
    grad_hidden = np.outer(grad_output, network.output) * (1 - hidden**2)
    grad_mean, grad_max = np.split(grad_hidden @ network.hidden.T, 2, axis=1)
    is_max = chunk_maxima == pooled[:, FILTERS:].repeat(counts, axis=0)
    tie_counts = np.add.reduceat(is_max, np.cumsum(counts) - counts, dtype=int)
    grad_chunk_maxima = (grad_mean / counts[:, None]).repeat(counts, axis=0)
    grad_chunk_maxima += is_max * (grad_max / tie_counts).repeat(counts, axis=0)

    # Only the bytes in a filter's argmax window of each chunk contribute to the gradient.
    flat_indices = np.concatenate(argmax_bytes, axis=1).astype(
        np.intp
    ) * FILTERS + np.arange(FILTERS)
    grad_filters = [
        np.bincount(indices.ravel(), grad_chunk_maxima.ravel(), 256 * FILTERS)
        for indices in flat_indices
    ]
    return ByteNetwork(
        filters=np.reshape(grad_filters, network.filters.shape),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_output,
        output_bias=grad_output.sum(keepdims=True),
    )


def _blocks(chunked_texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Group chunks into small blocks so that their activations fit in the CPU cache."""
    chunks = np.concatenate(chunked_texts)
    return np.split(chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE))


def _pool(chunk_maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.cumsum(counts) - counts
    means = np.add.reduceat(chunk_maxima, starts, dtype=float) / counts[:, None]
    return np.hstack([means, np.maximum.reduceat(chunk_maxima, starts)])
