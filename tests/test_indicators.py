"""Tests for indicators and their settings, using small datasets with hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from plangauge import Params, Period, Tables
from plangauge.analyses.execution import completion_at_month_ends
from plangauge.analyses.ownership import overloaded_sole_owners
from plangauge.analyses.workforce import monthly_capacity
from plangauge.audits.allocation import overlapping_plans
from plangauge.indicators import catalog, evaluation, execution, hours, regime, workload
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows
from tests.sample_data import make_full_year_row

UNITS = [
    {"id": "u", "sigla": "U", "nome": "Unit"},
    {"id": "v", "sigla": "V", "nome": "Other"},
]
GRADE_SCALE = [{"id": str(grade), "nota": str(grade)} for grade in range(1, 7)]


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def deliveries(*pairs, **columns):
    """Build delivery rows from (progress, target) pairs, under plan ``pe`` by default."""
    plan = make_full_year_row(**{"plano_entrega_id": "pe", **columns})
    return [
        {**plan, "progresso_realizado": progress, "progresso_esperado": target}
        for progress, target in pairs
    ]


def make_link(plan, delivery_id, share=None, **columns):
    ids = {"plano_trabalho_id": plan, "plano_entrega_entrega_id": delivery_id}
    return {**ids, "forca_trabalho": share, **columns}


@pytest.fixture
def owned(tables_of):
    plans = [make_full_year_row(id="pe", unidade_id="u")]
    return lambda rows: tables_of(
        unidades=UNITS, planos_entregas=plans, planos_entregas_entregas=rows
    )


def test_completion_rate_counts_eligible_deliveries_by_owning_unit(owned):
    tables = owned(
        deliveries(
            (10, 10),
            (12, 10),
            (9.99, 10),
            (None, 10),
            (5, 0),
            (5, None),
            unidade_id="v",
        )
        + deliveries((1, 1), (0, 1), data_fim="2026-01-01")
        + deliveries((1, 1), deleted_at="2025-03-01")
    )
    expected = ("U", "Unit", 8, 6, 4, 66.7, 3, 50.0, "C - Desempenho intermediario")
    assert collect_sorted_rows(
        execution.completion_rate(tables, DEFAULT_PARAMS), "*"
    ) == [expected]
    with_deleted_df = execution.completion_rate(
        tables, replace(DEFAULT_PARAMS, include_deleted=True)
    )
    assert collect_sorted_rows(
        with_deleted_df, "total_no_ciclo", "taxa_cumprimento_perc"
    ) == [(7, 57.14)]


def test_delivery_status_uses_rounded_percentage(owned):
    tables = owned(
        deliveries((249.99, 250), (149.99, 150), (4, 3), (7, 10), (-1, 8), (None, 1))
    )
    result_df = execution.delivery_attainment(tables, DEFAULT_PARAMS)
    assert dict(
        collect_sorted_rows(result_df, "taxa_atingimento_perc", "status_entrega")
    ) == {
        100.0: "Concluida",
        99.99: "Parcialmente cumprida",
        133.33: "Superexecutada",
        70.0: "Parcialmente cumprida",
        -12.5: "Nao executada",
        0.0: "Nao executada",
    }


def test_attainment_index_averages_ratios_and_weighted_score_divides_sums(owned):
    tables = owned(deliveries((8, 10), (120, 100), (-3, 5), (1, 1)))
    index_df = execution.attainment_index(tables, DEFAULT_PARAMS)
    assert collect_sorted_rows(
        index_df, "score_atingimento_perc", "grupo_performance"
    ) == [(90.0, "A - Alto desempenho")]
    weighted_df = execution.weighted_attainment(tables, DEFAULT_PARAMS)
    assert collect_sorted_rows(
        weighted_df, "soma_executada", "score_ponderado_perc"
    ) == [(126.0, 108.62)]


def test_regime_share_variants_handle_regime_change(tables_of):
    tables = tables_of(
        tipos_modalidades=[
            {"id": "p", "nome": "Presencial"},
            {"id": "r", "nome": "Remoto"},
        ],
        planos_trabalhos=[
            make_full_year_row(usuario_id="ana", tipo_modalidade_id="p"),
            make_full_year_row(usuario_id="bia", tipo_modalidade_id="p"),
            make_full_year_row(
                usuario_id="bia", tipo_modalidade_id="r", data_inicio="2025-01-01 09:00"
            ),
        ],
    )
    expected = {
        regime.regime_share: [("Presencial", 66.67), ("Remoto", 33.33)],
        regime.regime_share_of_headcount: [("Presencial", 100.0), ("Remoto", 50.0)],
        regime.latest_regime_share: [("Presencial", 50.0), ("Remoto", 50.0)],
    }
    for indicator, shares in expected.items():
        assert (
            collect_sorted_rows(
                indicator(tables, DEFAULT_PARAMS), "modalidade", "proporcao_perc"
            )
            == shares
        )


def test_workload_is_compared_with_unit_mean(tables_of):
    workloads = {"ana": 2, "bia": 4, "caio": 6, "dora": 0}
    links = [
        make_link(person, str(n))
        for person in workloads
        for n in range(workloads[person])
    ]
    tables = tables_of(
        unidades=UNITS,
        planos_trabalhos=[
            make_full_year_row(id=person, usuario_id=person, unidade_id="u")
            for person in workloads
        ],
        planos_trabalhos_entregas=links * 2,
    )
    columns = ("id_servidor", workload.UNIT_MEAN, "posicao_relativa_media")
    assert collect_sorted_rows(
        workload.deliveries_per_person(tables, DEFAULT_PARAMS), *columns
    ) == [
        ("ana", 4.0, "Abaixo da media"),
        ("bia", 4.0, "Na media"),
        ("caio", 4.0, "Acima da media"),
    ]
    with_unlinked_df = workload.deliveries_per_person_with_unlinked(
        tables, DEFAULT_PARAMS
    )
    assert ("bia", 3.0, "Acima da media") in collect_sorted_rows(
        with_unlinked_df, *columns
    )


@pytest.fixture
def easter_week(tables_of):
    """Build tables with one plan for 14-21 April 2025: five business days (the 21st is a holiday)."""
    plan_dates = {"data_inicio": "2025-04-14 18:00", "data_fim": "2025-04-21"}
    links = [
        make_link("pt", "d", 40),
        make_link("pt", "d", 10, deleted_at="2025-05-01"),
    ]
    return tables_of(
        unidades=UNITS,
        planos_trabalhos=[{"id": "pt", "unidade_id": "u", **plan_dates}],
        planos_trabalhos_entregas=links,
    )


@pytest.mark.parametrize(
    ("settings", "planned", "available"),
    [
        ({}, 20.0, 40.0),
        ({"hours_per_day": 6}, 15.0, 30.0),
        ({"hours_per_day": Decimal("7.25")}, 18.13, 36.25),
        ({"extra_holidays": (date(2025, 4, 18),)}, 16.0, 32.0),
        ({"period": Period(date(2025, 4, 17), date(2025, 4, 20))}, 8.0, 16.0),
    ],
)
def test_hours_respect_settings(easter_week, settings, planned, available):
    params = replace(DEFAULT_PARAMS, **settings)
    shares_df = hours.hours_share(easter_week, params)
    assert collect_sorted_rows(shares_df, *shares_df.columns[-3:]) == [
        (planned, available, 50.0)
    ]
    monthly_df = monthly_capacity(easter_week, params)
    assert collect_sorted_rows(monthly_df, "mes", "horas_alocadas") == [
        (date(2025, 4, 1), planned)
    ]


def test_planned_hours_include_soft_deleted_links_unless_filtered(easter_week):
    for tables, expected_hours in (
        (easter_week, 20.0),
        (easter_week.without_deleted(), 16.0),
    ):
        assert collect_sorted_rows(
            hours.planned_hours(tables, DEFAULT_PARAMS), "*"
        ) == [("U", "Unit", "d", "N.I.", None, None, None, expected_hours)]


def test_period_without_business_days_returns_no_rows(easter_week):
    weekend_params = Params(Period(date(2025, 4, 19), date(2025, 4, 21)))
    assert hours.plan_hours(easter_week, weekend_params).collect() == []
    assert overlapping_plans(easter_week, weekend_params).collect() == []


def test_out_of_range_grades_count_only_in_totals(tables_of):
    def make_evaluations(foreign_key, grades):
        return [{foreign_key: "x", "tipo_avaliacao_nota_id": grade} for grade in grades]

    tables = tables_of(
        unidades=UNITS,
        tipos_avaliacoes_notas=GRADE_SCALE,
        planos_trabalhos=[make_full_year_row(id="pt", unidade_id="u")],
        planos_trabalhos_consolidacoes=[{"id": "x", "plano_trabalho_id": "pt"}],
        planos_entregas=[make_full_year_row(id="x", unidade_id="u")],
        avaliacoes=make_evaluations("plano_trabalho_consolidacao_id", "255556")
        + make_evaluations("plano_entrega_id", "22233"),
    )
    assert collect_sorted_rows(evaluation.mean_grades(tables, DEFAULT_PARAMS), "*") == [
        ("U", "Unit", 6, 4.4, 2, 5, 0, 1, 0, 0, 4, "Alto desempenho")
    ]
    assert collect_sorted_rows(
        evaluation.inadequate_share(tables, DEFAULT_PARAMS), "*"
    ) == [("U", "Unit", 6, 1, 16.67, "Atencao moderada")]
    # In floating point, 4.4 - 2.4 is slightly above 2, which would fall in the next band.
    assert collect_sorted_rows(
        evaluation.grade_coherence(tables, DEFAULT_PARAMS), "*"
    ) == [
        ("u", "U", "Unit", 6, 4.4, 5, 2.4, 2.0, 2.0, "Divergencia moderada", "PT > PE")
    ]


def test_completed_delivery_can_revert_to_incomplete(tables_of):
    progress_reports = {
        "2024-12-01": 10,
        "2025-02-28 23:59:59": 4,
        "2025-04-01": 10,
        "2025-04-16": 0,
    }
    tables = tables_of(
        unidades=UNITS,
        planos_entregas=[make_full_year_row(id="pe", unidade_id="u")],
        planos_entregas_entregas=deliveries((0, 10), id="d") + deliveries((10, 10)),
        planos_entregas_entregas_progressos=[
            {
                "plano_entrega_entrega_id": "d",
                "data_progresso": reported_at,
                "progresso_realizado": progress,
            }
            for reported_at, progress in progress_reports.items()
        ],
    )
    result_df = completion_at_month_ends(
        tables, Params(Period(date(2025, 1, 1), date(2025, 4, 15)))
    )
    assert collect_sorted_rows(
        result_df, "data_referencia", "taxa_cumprimento_perc"
    ) == [
        (date(2025, 1, 31), 50.0),
        (date(2025, 2, 28), 0.0),
        (date(2025, 3, 31), 0.0),
        (date(2025, 4, 15), 50.0),
    ]


@pytest.mark.parametrize(
    "compute",
    [
        *(indicator.compute for indicator in catalog.INDICATORS[1:]),
        overloaded_sole_owners,
    ],
    ids=lambda compute: compute.__name__,
)
def test_unit_filter_selects_rows_without_changing_values(spark, odd_dir, compute):
    tables = Tables.read(spark, odd_dir)
    all_rows = compute(tables, DEFAULT_PARAMS).collect()
    siglas = tuple(sorted({row.unidade_sigla for row in all_rows} - {None})[::2])
    assert siglas
    filtered_rows = compute(tables, replace(DEFAULT_PARAMS, siglas=siglas)).collect()
    assert_same_rows(
        filtered_rows, (row for row in all_rows if row.unidade_sigla in siglas)
    )


def test_unified_spelling_merges_unit_spelling_variants(tables_of):
    tables = tables_of(
        unidades=[{"id": "u", "sigla": "SEÇ"}, {"id": "v", "sigla": "sec "}],
        planos_entregas=[
            make_full_year_row(id="pe", unidade_id="u"),
            make_full_year_row(id="b", unidade_id="v"),
        ],
        planos_entregas_entregas=deliveries((1, 1))
        + deliveries((0, 1), plano_entrega_id="b"),
    )
    merged_df = execution.completion_rate(
        tables.with_unified_spelling(), DEFAULT_PARAMS
    )
    assert collect_sorted_rows(merged_df, "unidade_sigla", "taxa_cumprimento_perc") == [
        ("SEÇ", 50.0)
    ]
