"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

One weight per term gives a document a single score, and ordered thresholds on that score give
``P(grade > k) = sigmoid(score - threshold[k])`` for each grade. Their sum is the expected severity.
A term is either a lowercased word stripped of surrounding punctuation, or a prefix stem shared by
its inflected forms. Features are the square root of relative term frequency, so an isolated word
in a long document has little effect.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plangauge.llm.arrays import run_start_mask
from plangauge.llm.documents import Words, map_batches, select_texts
from plangauge.llm.training import Adam, SampleLimits, collect_labelled_sample, sigmoid

_PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…"
# Added to every text's length so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 20
_STEM_LETTERS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity model.

    Attributes:
        max_terms, min_evidence: select up to ``max_terms`` words, and as many stems, most associated
            with toxic documents, with a log-likelihood ratio statistic of at least ``min_evidence``.
        sparsity: the L1 penalty on the weights, which are constrained to be non-negative.
        flag_levels: for binary labels, toxic documents are ranked by an initial fit and split into
            this many quantile grades. Ordinal labels are used unchanged.
    """

    max_terms: int = 5_000
    min_evidence: float = 6.0
    sparsity: float = 0.5
    flag_levels: int = 2
    steps: int = 400
    rate: float = 0.3
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class Features:
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, words: Words, terms: pa.Array) -> Features:
        """Build the feature matrix for a batch of texts, using ``terms`` as the vocabulary."""
        doc_indices = words.owners
        n_columns = max(len(terms), 1)
        index_arrays = []
        for word_terms in _extract_terms(words):
            term_indices = (
                pc.index_in(word_terms, terms).fill_null(-1).to_numpy()[words.codes]
            )
            matched = np.flatnonzero(term_indices >= 0)
            index_arrays.append(
                doc_indices[matched] * n_columns + term_indices[matched]
            )
        flat_indices, counts = np.unique(
            np.concatenate(index_arrays), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, n_columns)
        frequency_pct = 100 * counts / (words.lengths[rows] + _SMOOTHING_WORDS)
        return cls(rows, columns, np.sqrt(frequency_pct), len(words.lengths))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with term ``weights`` shared across ascending grade ``thresholds``."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, words: Words) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        scores = Features.of(words, self.terms).times(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit a model on a bounded sample of documents, with grades 0, 1, 2, ... in ``label_col``.

    Features come from the text only. Negative grades are clipped to 0. Without any toxic examples,
    every text gets the same low severity.
    """
    texts, grades = collect_labelled_sample(documents, labels, label_col, config.sample)
    return fit_ordinal_model(texts, np.maximum(grades, 0), config)


def fit_ordinal_model(
    texts: pa.Array, grades: np.ndarray, config: TrainingConfig
) -> OrdinalModel:
    """Fit an ordinal regression model on in-memory texts."""
    words = Words.of(texts)
    selected = [
        _select_discriminative_terms(words, word_terms, grades > 0, config)
        for word_terms in _extract_terms(words)
    ]
    terms = pa.concat_arrays(selected)
    features = Features.of(words, terms)
    weights, thresholds = _maximise_likelihood(features, len(terms), grades, config)
    if grades.max(initial=0) == 1 and config.flag_levels > 1:
        scores = features.times(weights)
        quantiles = np.arange(1, config.flag_levels) / config.flag_levels
        grades = grades * (
            1 + np.searchsorted(np.quantile(scores[grades > 0], quantiles), scores)
        )
        weights, thresholds = _maximise_likelihood(features, len(terms), grades, config)
    return OrdinalModel(terms.filter(weights > 0), weights[weights > 0], thresholds)


def score_toxicity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Return ``doc_id, expected_severity``, the median ``grade`` and a toxicity prediction per row.

    ``toxic_probability`` is ``P(grade > 0)``, and ``toxic`` is true when it exceeds 0.5.
    Null and empty texts have no terms and get the lowest severity. Duplicate rows and null ids are
    scored independently, and empty input returns no rows. No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        exceedance_probs = model.exceedance(Words.of(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            "toxic_probability": exceedance_probs[:, 0],
            "toxic": exceedance_probs[:, 0] > 0.5,
        }

    schema = (
        "doc_id long, expected_severity double, grade int, toxic_probability double"
    )
    return map_batches(select_texts(documents), score_batch, f"{schema}, toxic boolean")


def _extract_terms(words: Words) -> tuple[pa.Array, pa.Array]:
    """Return each distinct word's normalized form and its stem, marked by a trailing hyphen."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION).cast(
        pa.string()
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS)
    return normalized, pc.binary_join_element_wise(stems, "-", "")


def _select_discriminative_terms(
    words: Words, word_terms: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> pa.Array:
    """Select terms overrepresented in toxic documents, ranked by log-likelihood ratio."""
    encoded = word_terms.dictionary_encode()
    n_terms = len(encoded.dictionary)
    flat_indices = np.sort(
        words.owners * n_terms + encoded.indices.to_numpy()[words.codes]
    )
    rows, columns = np.divmod(
        flat_indices[run_start_mask(flat_indices)], max(n_terms, 1)
    )
    doc_freq = np.bincount(columns, minlength=n_terms)
    toxic_freq = np.bincount(columns[is_toxic[rows]], minlength=n_terms)
    expected_toxic = doc_freq * (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    llr = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in (
            (toxic_freq, expected_toxic),
            (doc_freq - toxic_freq, doc_freq - expected_toxic),
        )
    )
    candidates = np.flatnonzero(
        (toxic_freq > expected_toxic) & (llr >= config.min_evidence)
    )
    ranked = candidates[np.argsort(-llr[candidates], kind="stable")]
    return encoded.dictionary.take(ranked[: config.max_terms])


def _maximise_likelihood(
    features: Features, n_terms: int, grades: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Thresholds are parameterized by positive gaps to stay ordered."""
    n_thresholds = max(int(grades.max(initial=0)), 1)
    weights = np.zeros(n_terms)
    gaps = np.full(n_thresholds, 2.0)
    optimiser = Adam((weights, gaps), config.rate, config.steps)
    for _ in range(config.steps):
        scores = features.times(weights)
        thresholds = np.array([-np.inf, *np.cumsum(gaps), np.inf])
        p_at_least = sigmoid(scores - thresholds[grades])
        p_above = sigmoid(scores - thresholds[grades + 1])
        # P(grade) = p_at_least * (1 - p_above) * (1 - exp(-gap)), whose logarithm has simple gradients.
        score_grad = p_at_least + p_above - 1
        threshold_grad = np.bincount(grades, 1 - p_at_least, n_thresholds + 1)[1:]
        threshold_grad = (
            threshold_grad - np.bincount(grades, p_above, n_thresholds + 1)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1], dtype=float)[::-1]
        gap_grad[1:] -= np.bincount(grades, minlength=n_thresholds + 1)[
            1:-1
        ] / np.expm1(gaps[1:])
        grad_contributions = features.values * score_grad[features.rows]
        weight_grad = np.bincount(features.columns, grad_contributions, n_terms)
        optimiser.step((weight_grad + config.sparsity, gap_grad))
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 0.01, out=gaps[1:])
    return weights, np.cumsum(gaps)
