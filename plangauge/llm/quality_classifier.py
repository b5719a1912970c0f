"""A byte-level convolutional network that scores the quality of whole documents.

Each text is split into overlapping byte chunks that cover it completely. Each chunk is convolved
with learned filters and max-pooled. The max and mean activation of each filter across chunks are
combined into one probability, so the score can reflect both a single low-quality passage and the
proportion of low-quality passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plangauge.llm.arrays import lengths_to_offsets, from_binary_array, concat_ranges
from plangauge.llm.documents import map_batches, select_texts
from plangauge.llm.training import Adam, SampleLimits, collect_labelled_sample, sigmoid

# This byte never occurs in UTF-8. It pads the last chunk, which also marks the end of the text.
_PADDING = 0xFF
# Number of chunks convolved at a time, chosen to keep the activations in the CPU cache.
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    filters: int = 16
    width: int = 4
    chunk_bytes: int = 256
    overlap_bytes: int = 16
    steps: int = 240
    batch_documents: int = 24
    rate: float = 0.03
    weight_decay: float = 1e-4
    seed: int = 0
    sample: SampleLimits = SampleLimits(documents=6_000)


@dataclass(frozen=True)
class ByteNetwork:
    """A trained byte-level convolutional network.

    Attributes:
        kernel: convolution weights, indexed by window offset, byte value and filter.
        head: output weights for the max and mean activations, followed by the bias.
    """

    kernel: np.ndarray
    head: np.ndarray
    chunk_bytes: int
    overlap_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, chunk_offsets = self._chunks(texts)
        chunk_max = np.concatenate(
            [activations.max(axis=0) for activations in self._convolve(chunks)]
        )
        return sigmoid(
            (_pool(np.maximum(chunk_max, 0), chunk_offsets) * self.head).sum(axis=1)
        )

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to ``kernel`` and ``head``."""
        width, _, n_filters = self.kernel.shape
        chunks, chunk_offsets = self._chunks(texts)
        pooled = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._convolve(chunks)
        ]
        chunk_max, chunk_argmax = map(np.concatenate, zip(*pooled))
        features = _pool(np.maximum(chunk_max, 0), chunk_offsets)
        logit_grad = (sigmoid(features @ self.head) - labels) / len(labels)

        counts = np.diff(chunk_offsets)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        max_weights = (chunk_max == features[text_idx, :n_filters]).astype(float)
        max_weights /= np.maximum(np.add.reduceat(max_weights, chunk_offsets[:-1]), 1)[
            text_idx
        ]
        chunk_grad = (
            max_weights * self.head[:n_filters]
            + self.head[n_filters:-1] / counts[text_idx, None]
        )
        chunk_grad *= logit_grad[text_idx, None] * (chunk_max > 0)
        kernel_grad = np.empty_like(self.kernel)
        for offset in range(width):
            input_bytes = np.take_along_axis(
                chunks, chunk_argmax + offset, axis=1
            ).astype(np.int64)
            weight_idx = (input_bytes * n_filters + np.arange(n_filters)).ravel()
            kernel_grad[offset].flat = np.bincount(
                weight_idx, chunk_grad.ravel(), 256 * n_filters
            )
        return kernel_grad, logit_grad @ features

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of bytes per chunk (at least one per text) and each text's row offsets."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        stride = self.chunk_bytes - self.overlap_bytes
        counts = np.maximum(
            -(-(np.diff(text_offsets) - self.overlap_bytes) // stride), 1
        )
        starts = np.repeat(text_offsets[:-1], counts) + stride * concat_ranges(
            0 * counts, counts
        )
        padded = np.append(data, np.full(self.chunk_bytes, _PADDING, np.uint8))
        chunks = np.lib.stride_tricks.sliding_window_view(padded, self.chunk_bytes)[
            starts
        ]
        chunk_offsets = lengths_to_offsets(counts)
        last_idx = chunk_offsets[1:] - 1
        padding_mask = (
            np.arange(self.chunk_bytes)
            >= (text_offsets[1:] - starts[last_idx])[:, None]
        )
        chunks[last_idx] = np.where(padding_mask, _PADDING, chunks[last_idx])
        return chunks, chunk_offsets

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations by position, chunk and filter. One-hot inputs reduce products to lookups."""
        n_positions = self.chunk_bytes - len(self.kernel) + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            codes = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = self.kernel[0].take(codes[:n_positions], axis=0)
            for offset in range(1, len(self.kernel)):
                activations += self.kernel[offset].take(
                    codes[offset : offset + n_positions], axis=0
                )
            yield activations


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Fit a network on a bounded sample of the documents labelled 0 or 1 in ``label_col``.

    The text is the only input feature. With no labelled documents, every text scores 0.5.
    """
    if not training.width - 1 <= training.overlap_bytes < training.chunk_bytes:
        raise ValueError(
            "chunks must overlap by a filter's width less one, and still advance"
        )
    texts, targets = collect_labelled_sample(
        documents, labels, label_col, training.sample
    )
    return fit_network(texts, targets > 0, training)


def fit_network(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> ByteNetwork:
    """Fit a network on in-memory texts using mini-batch gradient descent."""
    rng = np.random.default_rng(training.seed)
    kernel = rng.normal(0, 0.05, (training.width, 256, training.filters)).astype(
        np.float32
    )
    head = np.zeros(2 * training.filters + 1)
    network = ByteNetwork(kernel, head, training.chunk_bytes, training.overlap_bytes)
    if len(labels):
        head[:-1] = np.tile(np.resize([0.1, -0.1], training.filters), 2)
        head[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        optimiser = Adam((kernel, head), training.rate, training.steps)
        shape = training.steps, min(training.batch_documents, len(labels))
        for row_idx in np.resize(rng.permutation(len(labels)), shape):
            kernel_grad, head_grad = network.gradients(
                texts.take(row_idx), labels[row_idx]
            )
            decay = training.weight_decay
            optimiser.step((kernel_grad + decay * kernel, head_grad + decay * head))
    return network


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, without a shuffle.

    Texts are never truncated. Null text is treated as empty, and identical texts get the same score.
    Duplicate rows and rows with null ids are scored independently. Empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": network.probabilities(batch["text"]),
        }

    return map_batches(
        select_texts(documents), score_batch, "doc_id long, score double"
    )


def _pool(chunk_max: np.ndarray, chunk_offsets: np.ndarray) -> np.ndarray:
    """Max-pool and mean-pool each filter over each text's chunks, and append a 1 for the bias."""
    counts = np.diff(chunk_offsets)[:, None]
    means = np.add.reduceat(chunk_max, chunk_offsets[:-1], dtype=float) / counts
    return np.hstack(
        [
            np.maximum.reduceat(chunk_max, chunk_offsets[:-1]),
            means,
            np.ones_like(counts),
        ]
    )
