"""Tests for the ordinal toxicity model: severity grade prediction and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plangauge.llm import queries
from plangauge.llm.documents import Words
from plangauge.llm.toxicity import (
    TrainingConfig,
    fit_ordinal_model,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import make_edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults, in order of increasing severity.
INSULTS = ("", " Grumble, grumble", " snarl SNARL!", " (roar) roar")


def make_graded_documents(ids):
    return [(n, generate_text(n, 60, 300) + INSULTS[n % 4]) for n in ids]


def test_predicts_four_grades_on_unseen_documents(spark):
    labels = table(
        spark, [*((n, n % 4) for n in range(400)), (None, 3), (0, None)], LABELS_SCHEMA
    )
    model = fit_toxicity(table(spark, make_graded_documents(range(400))), labels)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    unseen = [*make_graded_documents(range(400, 480)), *make_edge_case_rows(500)]
    rows = score_toxicity(table(spark, unseen), model).collect()
    assert len(rows) == len(unseen)
    for row in rows:
        grade = row.doc_id % 4 if row.doc_id in range(400, 480) else 0
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.4)


def reference_features(text):
    words = [word.strip("(),!").lower() for word in text.split()]
    term_counts = Counter([*words, *(f"{word[:4]}-" for word in words)])
    return {
        term: math.sqrt(100 * count / (len(words) + 20))
        for term, count in term_counts.items()
    }


def reference_probabilities(features, weights, thresholds):
    score = sum(weight * features.get(term, 0) for term, weight in weights.items())
    exceedance = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
        0,
    ]
    return [prob - next_prob for prob, next_prob in zip(exceedance, exceedance[1:])]


def test_fit_maximises_reference_likelihood(spark):
    rng = np.random.default_rng(1)
    rows = make_graded_documents(range(400))
    grades = np.clip(np.arange(400) % 4 + rng.choice([-1, 0, 0, 0, 0, 1], 400), 0, 3)
    config = TrainingConfig(steps=2000)
    model = fit_ordinal_model(pa.array([text for _, text in rows]), grades, config)
    terms = model.terms.to_pylist()
    features = [reference_features(text) for _, text in rows]

    def predict_proba(params):
        weights = dict(zip(terms, params))
        thresholds = params[len(terms) :]
        return [
            reference_probabilities(doc_features, weights, thresholds)
            for doc_features in features
        ]

    def compute_loss(params):
        log_loss = -sum(
            math.log(probs[grade])
            for probs, grade in zip(predict_proba(params), grades)
        )
        return log_loss + config.sparsity * sum(abs(params[: len(terms)]))

    fitted = np.append(model.weights, model.thresholds)
    assert {"roar", "snar-"} <= set(terms)
    for delta in 0.02 * np.eye(len(fitted)):
        assert compute_loss(fitted) < min(
            compute_loss(fitted + delta), compute_loss(fitted - delta)
        )
    scored = sorted(score_toxicity(table(spark, rows), model).collect())
    expected = np.array(predict_proba(fitted)) @ np.arange(4)
    assert [row.expected_severity for row in scored] == pytest.approx(expected)


def test_threshold_only_model_matches_grade_distribution():
    grades = np.repeat([0, 1, 2, 3], [50, 25, 15, 10])
    model = fit_ordinal_model(pa.array([""] * 100), grades, TrainingConfig())
    (exceedance,) = model.exceedance(Words.of(pa.array(["any"])))
    assert exceedance == pytest.approx([0.5, 0.25, 0.1], abs=0.01)


def test_binary_labels_are_split_into_grades_by_density():
    repeats = np.arange(300) % 10
    texts = [
        generate_text(n, 80, 300) + " roar" * count
        for n, count in enumerate(repeats * (repeats % 2))
    ]
    model = fit_ordinal_model(pa.array(texts), repeats % 2, TrainingConfig())
    exceedance = model.exceedance(Words.of(pa.array([texts[0], texts[1], texts[9]])))
    assert (exceedance > 0.5).sum(axis=1).tolist() == [0, 1, 2]


def test_empty_training_and_scoring_input(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert not any(
        row.toxic
        for row in score_toxicity(table(spark, make_edge_case_rows(0)), model).collect()
    )
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels").withColumnRenamed(
        "toxic", "mark"
    )
    held_out = queries.toxicity_severity(spark, medium_dir).filter("held_out")
    rows = held_out.join(labels, "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.mark == 1]) > 0.6
    assert np.mean([row.toxic for row in rows if row.mark == 0]) < 0.02
