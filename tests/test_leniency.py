"""Tests for evaluator effects, checked against the closed-form ridge regression solution."""

import numpy as np
import pytest

from plangauge.definitions import with_definitions
from plangauge.models.queries import evaluator_leniency
from tests.comparison import connect

SESSION_BY_DATASET = {"medium_dir": "spark", "odd_dir": "cluster_like"}


@pytest.mark.parametrize("data", SESSION_BY_DATASET)
def test_evaluator_effects_match_closed_form_solution(request, data):
    data_dir, session = map(request.getfixturevalue, (data, SESSION_BY_DATASET[data]))
    with connect(data_dir) as connection:
        grade_rows = connection.sql(
            with_definitions("FROM given_grades", ["given_grades"])
        ).fetchall()
    evaluators, people, grades = map(np.array, zip(*grade_rows))
    evaluator_ids = np.unique(evaluators)
    design_matrix = 1.0 * np.hstack(
        [evaluators[:, None] == evaluator_ids, people[:, None] == np.unique(people)]
    )
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (grades - grades.mean()))

    rows = sorted(evaluator_leniency(session, data_dir).collect())
    assert [row.avaliador_id for row in rows] == evaluator_ids.tolist()
    for row, effect in zip(rows, effects):
        mask = evaluators == row.avaliador_id
        assert (row.total_avaliacoes, row.total_avaliados) == (
            mask.sum(),
            len(set(people[mask])),
        )
        assert (
            row.media_nota
            == (200 * grades[mask].sum() + mask.sum()) // (2 * mask.sum()) / 100
        )
        assert row.nota_ajustada == pytest.approx(grades.mean() + effect, abs=5e-4)
