"""Tests for the byte-level classifier: numerics, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from plangauge.llm import queries
from plangauge.llm.quality_classifier import (
    ByteNetwork,
    TrainingConfig,
    fit_quality,
    score_quality,
)
from plangauge.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.corpus import make_edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = ["", "ab", "é" * 8, "x" * 17, generate_text(1, 9), generate_text(2, 120)]


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteNetwork(rng.normal(0, 0.3, (3, 256, 4)), rng.normal(0, 0.5, 9), 16, 4)


def test_scores_match_reference_convolution(network):
    for text, score in zip(TEXTS, network.probabilities(pa.array(TEXTS))):
        data = text.encode()
        starts = range(0, max(len(data) - 4, 1), 12)
        chunks = [data[start : start + 16].ljust(16, b"\xff") for start in starts]
        feature_maps = [
            [
                sum(network.kernel[offset, chunk[i + offset]] for offset in range(3))
                for i in range(14)
            ]
            for chunk in chunks
        ]
        pooled = np.maximum(np.max(feature_maps, axis=1), 0)
        logit = np.array([*pooled.max(axis=0), *pooled.mean(axis=0), 1]) @ network.head
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(network):
    texts = pa.array(TEXTS)
    labels = np.array([0, 1, 1, 0, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradients in zip(
        (network.kernel, network.head), network.gradients(texts, labels)
    ):
        delta = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradients * delta).sum(), rel=1e-3
        )


def test_detects_trailing_noise_and_scores_edge_case_rows(spark):
    # Synthetic noise: a run of symbols appended to ordinary words.
    noise = " $$$ ### %%%" * 30
    rows = [(n, generate_text(n, 20 + 3 * n) + noise * (n % 2)) for n in range(120)]
    labels = table(
        spark,
        [*((n, 1 - n % 2) for n in range(120)), (None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    model = fit_quality(table(spark, rows), labels, training=TrainingConfig(steps=80))
    unseen = [
        (200, generate_text(200, 20_000)),
        (201, generate_text(200, 20_000) + noise),
        *make_edge_case_rows(300),
    ]
    scored = score_quality(table(spark, unseen), model).collect()
    scores = dict(scored)
    assert len(scored) == len(unseen) and all(0 <= score <= 1 for _, score in scored)
    assert scores[200] > 0.5 > scores[201] and scores[300] == scores[301]


def test_empty_training_and_scoring_input(spark):
    model = fit_quality(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.probabilities(pa.array(TEXTS)).tolist() == [0.5] * len(TEXTS)
    assert score_quality(table(spark, []), model).isEmpty()


def test_sample_respects_limits_regardless_of_row_order(spark):
    rows = [(n, f"{n:010}") for n in range(50)]
    labels = table(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    row_limited, _ = collect_labelled_sample(
        table(spark, rows), labels, "quality", SampleLimits(7, 1000)
    )
    byte_limited, _ = collect_labelled_sample(
        table(spark, rows[::-1]), labels, "quality", SampleLimits(20, 75)
    )
    assert len(row_limited) == 7 and row_limited == byte_limited


def test_sampling_continues_after_oversized_text(spark):
    ordered_ids = [
        row.id
        for row in spark.range(300).selectExpr("xxhash64(id)", "id").sort(1).collect()
    ]
    rows = [
        (n, "long " * 999 if n == ordered_ids[1] else "short")
        for n in [*ordered_ids, *ordered_ids[:5]]
    ]
    labels = table(spark, [(n, 1) for n in ordered_ids], LABELS_SCHEMA)
    texts, _ = collect_labelled_sample(
        table(spark, rows), labels, "quality", SampleLimits(300, 4999)
    )
    assert texts.to_pylist() == ["short"] * 299


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = queries.quality_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.8
