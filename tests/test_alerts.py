"""Tests for alerts and unit panels over consecutive periods, using hand-calculated results."""

from datetime import date

import pytest

from plangauge import Period
from plangauge.analyses.alerts import AlertThresholds, persistent_alerts, unit_alerts
from plangauge.analyses.panel import unit_panel_by_period
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows
from tests.sample_data import make_link, make_full_year_row

MONTHS = Period(date(2025, 1, 1), date(2025, 7, 31)).months()
UNITS = [{"id": "u", "sigla": "U"}, {"id": "nameless"}]
LOW_ATTAINMENT = "Baixo cumprimento"


def make_delivery(plan_id, target, progress):
    return {
        "plano_entrega_id": plan_id,
        "progresso_esperado": target,
        "progresso_realizado": progress,
    }


@pytest.fixture
def monthly_plans(tables_of):
    """Build monthly four-delivery plans for two units, with varying completion and no May plan."""
    completed_by_month = {1: 0, 2: 1, 3: 2, 4: 1, 6: 1, 7: 0}
    plans = {
        f"{unit}{month}": (unit, month)
        for unit in ("u", "nameless")
        for month in completed_by_month
    }
    dates = {month: f"2025-0{month}-10" for month in completed_by_month}
    return tables_of(
        unidades=UNITS,
        planos_entregas=[
            {
                "id": plan_id,
                "unidade_id": unit,
                "data_inicio": dates[month],
                "data_fim": dates[month],
            }
            for plan_id, (unit, month) in plans.items()
        ],
        planos_entregas_entregas=[
            make_delivery(plan_id, 1, int(i < completed_by_month[month]))
            for plan_id, (_, month) in plans.items()
            for i in range(4)
        ],
    )


def test_alert_streak_ends_at_passing_or_missing_period(monthly_plans):
    streaks = [
        ("U", LOW_ATTAINMENT, "2025-01", "2025-02", 2, 0, 25, False),
        ("U", LOW_ATTAINMENT, "2025-06", "2025-07", 2, 25, 0, True),
    ]
    assert_same_rows(
        persistent_alerts(monthly_plans, DEFAULT_PARAMS, MONTHS).collect(), streaks
    )
    all_streaks = persistent_alerts(
        monthly_plans, DEFAULT_PARAMS, MONTHS, at_least=1
    ).collect()
    assert_same_rows(
        all_streaks,
        [*streaks, ("U", LOW_ATTAINMENT, "2025-04", "2025-04", 1, 25, 25, False)],
    )


def test_stricter_threshold_merges_alert_streaks(monthly_plans):
    streaks_df = persistent_alerts(
        monthly_plans, DEFAULT_PARAMS, MONTHS, AlertThresholds(50.01), at_least=3
    )
    assert streaks_df.collect() == [
        ("U", LOW_ATTAINMENT, "2025-01", "2025-04", 4, 0, 25, False)
    ]


def test_panel_rate_change_is_null_after_missing_period(monthly_plans):
    panel_df = unit_panel_by_period(monthly_plans, DEFAULT_PARAMS, MONTHS)
    rates_df = panel_df.select(
        "periodo", "taxa_cumprimento_perc", "variacao_cumprimento"
    )
    assert sorted(rates_df.collect()) == [
        ("2025-01", 0, None),
        ("2025-02", 25, 25),
        ("2025-03", 50, 25),
        ("2025-04", 25, -25),
        ("2025-06", 25, None),
        ("2025-07", 0, -25),
    ]


def test_unit_alerts_at_threshold_boundaries(tables_of):
    # Two of four targets are met and one of five is missing. Both people are 100% allocated,
    # three of five deliveries have one owner, and three of twenty grades are inadequate.
    shares = {
        "ana": {"v": 25, "w": 25, "x": 25, "y": 25},
        "rui": {"x": 40, "y": 40, "z": 20},
    }
    tables = tables_of(
        unidades=UNITS,
        planos_entregas=[make_full_year_row(id="p", unidade_id="u")],
        planos_entregas_entregas=[
            make_delivery("p", target, 5) for target in (5, 5, 6, 6, None)
        ],
        planos_trabalhos=[
            make_full_year_row(id=name, usuario_id=name, unidade_id="u")
            for name in shares
        ],
        planos_trabalhos_entregas=[
            make_link(name, *share) for name in shares for share in shares[name].items()
        ],
        planos_trabalhos_consolidacoes=[{"id": "c", "plano_trabalho_id": "ana"}],
        tipos_avaliacoes_notas=[{"id": grade, "nota": grade} for grade in "23"],
        avaliacoes=[
            {"plano_trabalho_consolidacao_id": "c", "tipo_avaliacao_nota_id": grade}
            for grade in "2" * 3 + "3" * 17
        ],
    )

    def get_alerts(thresholds):
        return {
            row.alerta: row.valor
            for row in unit_alerts(tables, DEFAULT_PARAMS, thresholds).collect()
        }

    inclusive_alerts = {"Responsavel unico": 60, "Notas inadequadas": 15}
    assert get_alerts(AlertThresholds(allocation_below=100)) == inclusive_alerts
    assert get_alerts(AlertThresholds(50.01, 19.99, 99.99, 100.01, 60.01, 15.01)) == {
        LOW_ATTAINMENT: 50,
        "Metas ausentes": 20,
        "Acima da capacidade": 100,
        "Baixa alocacao": 100,
    }
