"""Check estimates, models and open-ended queries against independently computed exact results."""

import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from plangauge import Tables
from plangauge.analyses import queries as analyses
from plangauge.definitions import with_definitions
from plangauge.indicators import queries as indicators
from plangauge.models import queries as models
from plangauge.models.completion_risk import completion_risk
from tests.brute_force import assert_clusters_converged, least_connected
from tests.comparison import assert_same_rows, connect
from tests.sample_data import make_full_year_row


@pytest.fixture(
    params=[("spark", "medium_dir"), ("cluster_like", "odd_dir")], ids=["usual", "odd"]
)
def source(request):
    """Return a (Spark session, data directory) pair."""
    return tuple(map(request.getfixturevalue, request.param))


def run_reference_sql(data_dir, sql, *dependencies):
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(sql, dependencies)).fetchall()


def test_approximate_percentiles_are_within_rank_tolerance(source):
    sql = "SELECT unidade_sigla, list_sort(list(taxa_atingimento_perc)) FROM delivery_attainment"
    rates = dict(
        run_reference_sql(source[1], f"{sql} GROUP BY ALL", "delivery_attainment")
    )
    rows = analyses.attainment_percentiles(*source).collect()
    assert_same_rows(
        (row[:2] for row in rows), ((sigla, len(rates[sigla])) for sigla in rates)
    )
    for sigla, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = rates[sigla].index(estimate) + 1
            max_rank = bisect.bisect(rates[sigla], estimate)
            assert (
                min_rank - (0.01 * count + 1)
                <= quantile * count
                <= max_rank + (0.01 * count + 1)
            )


def test_headcounts_are_within_tolerance_and_plan_counts_are_exact(source):
    sql = """
        SELECT range::DATE, modalidade, count(*), count(DISTINCT id_servidor)
        FROM named_plans, range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
        WHERE active AND id_servidor IS NOT NULL
          AND first_day < range + INTERVAL 1 MONTH AND last_day >= range
        GROUP BY range, ROLLUP (modalidade)
    """
    expected = {
        row[:3]: row[3] for row in run_reference_sql(source[1], sql, "named_plans")
    }
    estimates = {
        row[:3]: row[3] for row in analyses.monthly_headcount(*source).collect()
    }
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_collaboration_groups_match_brute_force(source):
    edges = run_reference_sql(
        source[1], "SELECT id_servidor, id_entrega FROM assignments", "assignments"
    )
    group_by_user = least_connected(edges)
    group_sizes = Counter(group_by_user.values())
    expected = [
        (user_id, group, group_sizes[group]) for user_id, group in group_by_user.items()
    ]
    assert_same_rows(analyses.collaboration_groups(*source).collect(), expected)


def test_standard_regime_share_counts_distinct_people_per_regime(source):
    sql = """
        SELECT CASE WHEN modalidade ILIKE 'remoto%' THEN 'Remoto'
                    WHEN modalidade ILIKE 'h_brido%' THEN 'Hibrido'
                    WHEN modalidade = 'N.I.' THEN 'N.I.' ELSE 'Presencial' END,
               count(DISTINCT id_servidor)
        FROM staffed_plans GROUP BY ALL
    """
    rows = indicators.standard_regime_share(*source).collect()
    assert_same_rows(
        (row[:2] for row in rows), run_reference_sql(source[1], sql, "staffed_plans")
    )
    assert sum(row.proporcao_perc for row in rows) == pytest.approx(100, abs=0.02)
    assert any(
        "REMOTO" in row.nomes_de_origem for row in rows if row.modalidade == "Remoto"
    )


def test_grading_style_clusters_converge(source):
    sql = """
        SELECT unidade_id, grades FROM grade_figures
        WHERE side = 'PT' AND unidade_id IS NOT NULL AND len(grades) >= 5
    """
    grades = dict(run_reference_sql(source[1], sql, "grade_figures"))
    rows = models.grading_styles(*source).collect()
    assert_same_rows(
        (row[:2] for row in rows), ((unit, len(grades[unit])) for unit in grades)
    )
    profiles = [
        tuple(
            grades[row.unidade_id].count(grade) / row.total_notas
            for grade in range(1, 6)
        )
        for row in rows
    ]
    assert_clusters_converged(
        profiles, [r.grupo for r in rows], [r.distancia for r in rows], k=4
    )


def test_attainment_factors_match_numpy(source):
    sql = """
        SELECT id_entrega, 1, ln(1 + greatest(sum(allotted), 0)),
               ln(1 + count(DISTINCT id_servidor)), ln(target), 100 * abs(progress) / target
        FROM owned_deliveries LEFT JOIN link_hours USING (id_entrega)
        WHERE in_cycle AND eligible
        GROUP BY id_entrega, target, progress
    """
    rows = run_reference_sql(source[1], sql, "owned_deliveries", "link_hours")
    data = np.array([row[1:] for row in rows], dtype=float)
    terms, coefficients, counts = zip(*models.attainment_factors(*source).collect())
    assert terms == ("intercepto", "log_horas", "log_servidores", "log_meta")
    assert set(counts) == {len(data)}
    np.testing.assert_allclose(
        coefficients, np.linalg.lstsq(data[:, :4], data[:, 4])[0], rtol=1e-8
    )


def test_attainment_factors_without_deliveries(spark, empty_dir):
    rows = models.attainment_factors(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(None, 0)] * 4


def area_under_curve(labeled_scores):
    positive_scores = np.array([score for label, score in labeled_scores if label])
    negative_scores = np.array([score for label, score in labeled_scores if not label])
    return np.mean(np.sign(positive_scores[:, None] - negative_scores[None]) + 1) / 2


def test_completion_risk_holdout_auc_is_comparable_to_unit_baseline(spark, medium_dir):
    sql = """
        SELECT id_entrega, complete, coalesce(
                   avg(complete::INT) FILTER (past AND p.unidade_id IS NOT NULL) OVER same_unit,
                   avg(complete::INT) FILTER (past) OVER ())
        FROM (SELECT *, deadline < '2025-07-01' AS past FROM described_deliveries)
        JOIN planos_entregas AS p ON p.id = plano_entrega_id
        WHERE eligible AND delivery_active AND p.deleted_at IS NULL
        WINDOW same_unit AS (PARTITION BY p.unidade_id)
        QUALIFY due AND NOT past
    """
    baseline = run_reference_sql(medium_dir, sql, "described_deliveries")
    rows = models.completion_risk(spark, medium_dir).collect()
    assert_same_rows((row[:2] for row in rows), (row[:2] for row in baseline))
    assert all(0 < row.prob_conclusao < 1 for row in rows)
    model_auc, baseline_auc = (
        area_under_curve([row[1:] for row in result]) for result in (rows, baseline)
    )
    assert model_auc > max(baseline_auc - 0.02, 0.55)


def test_completion_risk_is_reproducible_without_target_leakage(
    spark, cluster_like, odd_dir
):
    def predict_probabilities(tables):
        predictions_df = completion_risk(tables, models.SECOND_HALF_YEAR_PARAMS)
        return dict(predictions_df.select("id_entrega", "prob_conclusao").collect())

    tables = Tables.read(cluster_like, odd_dir)
    past_progress = expr(
        "if(data_fim < TIMESTAMP_NTZ '2025-07-01', progresso_realizado, NULL)"
    )
    masked_df = tables.deliveries.withColumn("progresso_realizado", past_progress)
    expected = predict_probabilities(Tables.read(spark, odd_dir))
    assert expected and None not in expected.values()
    assert (
        predict_probabilities(tables.replacing({"planos_entregas_entregas": masked_df}))
        == expected
    )


@pytest.mark.parametrize("progress", [[], [0, 0], [5, 5], [0, 5]])
def test_completion_risk_handles_minimal_training_data(tables_of, progress):
    delivery = {"plano_entrega_id": "pe", "progresso_esperado": 5}
    training_rows = [
        {**delivery, "data_fim": "2025-03-01", "progresso_realizado": n}
        for n in progress
    ]
    tables = tables_of(
        planos_entregas=[{"id": "pe"}],
        planos_entregas_entregas=[make_full_year_row(**delivery), *training_rows],
    )
    (row,) = completion_risk(tables, models.SECOND_HALF_YEAR_PARAMS).collect()
    assert 0 < row.prob_conclusao < 1
