"""Shared training utilities for the scorers: a holdout split, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from plangauge.llm.documents import select_texts
from plangauge.runtime.workspace import materialize, temporary_stages

FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate for the holdout fold: the CRC-32 of ``doc_id`` is divisible by ``FOLDS``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes for a training sample."""

    documents: int = 10_000
    text_bytes: int = 32 << 20


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect whole texts and integer labels, sampled by a hash of ``doc_id`` within ``limits``.

    Texts exceeding the remaining byte budget are skipped in favour of later ones. Null ids and
    labels are dropped; duplicate ids use the maximum label and the text that sorts first. The
    sample and its order do not depend on how the tables are partitioned.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limits.documents)
    )
    labelled = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    eligible = labelled.filter(octet_length("text") <= limits.text_bytes)
    texts = eligible.groupBy(xxhash64("doc_id").alias("draw"), "label")
    spark = documents.sparkSession
    with temporary_stages(spark):
        texts = materialize(texts.agg(F.min("text").alias("text")))
        sizes = texts.select("draw", octet_length("text")).toArrow().sort_by("draw")
        selected_keys = sizes.filter(
            _select_within_budget(sizes[1].to_numpy(), limits.text_bytes)
        ).select(["draw"])
        sample_df = texts.join(
            broadcast(spark.createDataFrame(selected_keys)), "draw", "left_semi"
        )
        sample = sample_df.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _select_within_budget(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask that greedily selects, in order, each size that fits the remaining budget."""
    is_selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= budget:
            is_selected[i], budget = True, budget - size
    return is_selected


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one Adam update to each parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        state = zip(self._parameters, self._means, self._squares)
        for (param, first_moment, second_moment), grad in zip(state, gradients):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**self._taken) / denominator


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
