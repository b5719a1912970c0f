"""Test indicator variants and hour-based metrics against hand-calculated results."""

from datetime import date
from decimal import Decimal

from plangauge.analyses.lending import cross_unit_hours
from plangauge.analyses.ownership import dominant_deliveries
from plangauge.analyses.workforce import person_hours
from plangauge.audits.allocation import (
    capacity_balance,
    overcommitted_plans,
    zero_hour_deliveries,
)
from plangauge.indicators.calendars import (
    local_holiday_hours,
    schedule_by_sigla,
    workday_hours,
)
from plangauge.indicators.evaluation import grade_coherence, one_sided_units
from plangauge.indicators.execution import alternative_statuses, delivery_attainment
from plangauge.indicators.hours import hours_share, hours_share_by_delivery
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows
from tests.sample_data import (
    DELETED,
    make_link,
    make_units,
    make_one_week_plan,
    make_full_year_row,
)


def test_duplicate_and_missing_names_merge_only_when_grouped_by_name(tables_of):
    shares = {
        "a": 10,
        "b": 20,
        "fallback": 5,
        "nameless": 25,
        "unknown": "0.01",
        None: 30,
    }
    tables = tables_of(
        unidades=make_units("U"),
        planos_trabalhos=[
            make_one_week_plan("linked", "U"),
            make_one_week_plan("idle", "U"),
        ],
        planos_trabalhos_entregas=[
            make_link("linked", *allocation) for allocation in shares.items()
        ],
        planos_entregas_entregas=[
            {"id": "a", "descricao": "Report"},
            {"id": "b", "descricao": " Report ", **DELETED},
            {"id": "fallback", "descricao": "", "descricao_entrega": "Report"},
            {"id": "nameless", "descricao": "  "},
        ],
    )
    assert_same_rows(
        hours_share_by_delivery(tables, DEFAULT_PARAMS).collect(),
        [
            ("U", "a", "Report", 4, 80, 5),
            ("U", "b", "Report", 8, 80, 10),
            ("U", "fallback", "Report", 2, 80, 2.5),
            ("U", "nameless", "N.I.", 10, 80, 12.5),
            ("U", "unknown", "N.I.", 0, 80, 0.01),
        ],
    )
    by_name_df = hours_share(tables, DEFAULT_PARAMS).select(
        "nome_entrega", "proporcao_horas_perc"
    )
    assert_same_rows(by_name_df.collect(), [("Report", 17.5), ("N.I.", 12.51)])


def test_finds_units_with_only_work_plan_or_only_delivery_plan_evaluations(tables_of):
    unit_by_plan = {
        plan_id: plan_id for plan_id in ("people", "unit", "both", "undone", "unknown")
    } | {"-": None}

    def make_evaluation(work_plan=None, delivery_plan=None, grade="3", **extra_fields):
        foreign_keys = {
            "plano_trabalho_consolidacao_id": work_plan,
            "plano_entrega_id": delivery_plan,
        }
        return {**foreign_keys, "tipo_avaliacao_nota_id": grade, **extra_fields}

    plans = [
        make_full_year_row(id=plan_id, unidade_id=unit)
        for plan_id, unit in unit_by_plan.items()
    ]
    tables = tables_of(
        unidades=make_units("people", "unit", "both", "undone"),
        planos_trabalhos=plans,
        planos_entregas=[
            *plans,
            make_full_year_row(id="old", unidade_id="people", data_fim="2024-12-31"),
        ],
        planos_trabalhos_consolidacoes=[
            {"id": plan_id, "plano_trabalho_id": plan_id} for plan_id in unit_by_plan
        ],
        tipos_avaliacoes_notas=[
            {"id": "3", "nota": "3"},
            {"id": "odd", "nota": "off the scale"},
        ],
        avaliacoes=[
            make_evaluation("people"),
            make_evaluation("people", "old", grade="odd"),
            make_evaluation(delivery_plan="unit"),
            make_evaluation("unit", grade="no such row"),
            make_evaluation("both", "both"),
            make_evaluation(delivery_plan="undone"),
            make_evaluation("undone", **DELETED),
            make_evaluation("unknown"),
            make_evaluation("-"),
            make_evaluation(delivery_plan="-"),
        ],
    )
    assert_same_rows(
        one_sided_units(tables, DEFAULT_PARAMS).collect(),
        [
            ("people", "people", "Unit people", "PT", 2),
            ("unit", "unit", "Unit unit", "PE", 1),
            ("undone", "undone", "Unit undone", "PE", 1),
            ("unknown", "N.I.", "N.I.", "PT", 1),
        ],
    )
    assert [
        row.unidade_id for row in grade_coherence(tables, DEFAULT_PARAMS).collect()
    ] == ["both"]


def test_delivery_statuses_at_target_and_partial_completion_boundaries(tables_of):
    partial = "Parcialmente cumprida"
    in_progress = "Em andamento"
    # Fields: target, progress, rate, three-level status, five-level status at thresholds 80 and 70.
    cases = [
        (100, "69.99", 69.99, "Subexecutada", in_progress, in_progress),
        (100, "79.99", 79.99, "Subexecutada", in_progress, partial),
        (100, 80, 80, "Subexecutada", partial, partial),
        (200, "159.99", 80, "Subexecutada", partial, partial),
        ("33.33", "33.33", 100, "No alvo", "Concluida", "Concluida"),
        (500, "499.99", 100, "Subexecutada", "Concluida", "Concluida"),
        (500, "500.01", 100, "Superexecutada", "Concluida", "Concluida"),
        (100, "100.01", 100.01, "Superexecutada", "Superexecutada", "Superexecutada"),
        (100, None, 0, "Subexecutada", "Nao executada", "Nao executada"),
        (100, -100, -100, "Subexecutada", "Nao executada", "Nao executada"),
    ]
    tables = tables_of(
        unidades=make_units("U"),
        planos_entregas=[{"id": "plan", "unidade_id": "U"}],
        planos_entregas_entregas=[
            make_full_year_row(
                plano_entrega_id="plan",
                progresso_esperado=target,
                progresso_realizado=progress,
            )
            for target, progress, *_ in [*cases, (0, 0)]
        ],
    )
    actual = sorted(alternative_statuses(tables, DEFAULT_PARAMS).collect())
    assert [row[2:] for row in actual] == [case[2:5] for case in cases]
    for status_index, threshold_kwargs in ((4, {"partial_from": 80}), (5, {})):
        actual = sorted(
            delivery_attainment(tables, DEFAULT_PARAMS, **threshold_kwargs).collect()
        )
        assert [row.status_entrega for row in actual] == [
            case[status_index] for case in cases
        ]


def test_overallocation_is_flagged_only_above_100_percent(tables_of):
    names = "full", "over", "repeated", "deleted", "undirected", "enough", "low", "idle"
    tables = tables_of(
        unidades=make_units(*names),
        planos_trabalhos=[
            *(make_one_week_plan(name, name, "ana") for name in names),
            make_one_week_plan("gone", "full", **DELETED),
        ],
        planos_trabalhos_entregas=[
            *(
                make_link("full", *allocation)
                for allocation in [("a", 110), ("b", -10), ("c", None)]
            ),
            *(
                make_link("over", *allocation)
                for allocation in [("a", 100), ("b", "0.01")]
            ),
            *[make_link("repeated", "a", 60)] * 2,
            make_link("deleted", "a", 100),
            make_link("deleted", "b", 30, **DELETED),
            *[make_link("undirected", None, 70)] * 2,
            make_link("enough", "a", 40),
            make_link("low", "a", "39.99"),
            make_link("gone", "a", 500),
        ],
    )
    assert_same_rows(
        capacity_balance(tables, DEFAULT_PARAMS).collect(),
        [
            ("full", 40, 40, 100, "Regular"),
            ("over", 40, 40, 100.01, "Acima da capacidade"),
            ("repeated", 40, 48, 120, "Acima da capacidade"),
            ("deleted", 40, 52, 130, "Acima da capacidade"),
            ("undirected", 40, 0, 0, "Baixa alocacao"),
            ("enough", 40, 16, 40, "Regular"),
            ("low", 40, 16, 39.99, "Baixa alocacao"),
            ("idle", 40, 0, 0, "Baixa alocacao"),
        ],
    )
    assert_same_rows(
        overcommitted_plans(tables).collect(),
        [
            ("over", "ana", 2, 100.01, 100.01, 0),
            ("repeated", "ana", 2, 120, 120, 1),
            ("deleted", "ana", 2, 130, 100, 0),
            ("undirected", "ana", 2, 140, 140, 0),
        ],
    )


def test_person_hours_and_dominant_and_zero_hour_deliveries(tables_of):
    tables = tables_of(
        unidades=make_units("U", "V", "W"),
        planos_trabalhos=[
            make_one_week_plan("1", "U", "ana"),
            make_one_week_plan("2", "U", "ana"),
            make_one_week_plan("3", "U", "rui"),
            make_one_week_plan("4", "U", "eva"),
            make_one_week_plan("5", "V"),
            make_one_week_plan("6", "W"),
        ],
        planos_trabalhos_entregas=[
            *(make_link(plan_id, "b", 50) for plan_id in "123"),
            *(make_link("1", "zero", share) for share in (None, 0, -5)),
            make_link("3", "b", None),
            make_link("5", "b", 50),
            make_link("5", "a", 50),
            make_link("6", "unknown", "50.01"),
        ],
        planos_entregas_entregas=[
            {"id": "a", "progresso_esperado": 0, "progresso_realizado": 5},
            {"id": "b", "progresso_esperado": 3, "progresso_realizado": 2, **DELETED},
        ],
    )
    assert_same_rows(
        person_hours(tables, DEFAULT_PARAMS).collect(),
        [
            ("U", "ana", 2, 80, 38, 47.5, 19),
            ("U", "rui", 1, 40, 20, 50, 20),
            ("U", "eva", 0, 40, 0, 0, None),
        ],
    )
    assert_same_rows(
        dominant_deliveries(tables, DEFAULT_PARAMS).collect(),
        [
            ("U", "b", 37.5, False, 2, 66.67),
            ("V", "a", 50, False, 0, None),
            ("W", "unknown", 50.01, True, 0, None),
        ],
    )
    assert zero_hour_deliveries(tables, DEFAULT_PARAMS).collect() == [
        ("U", "zero", 3, 1)
    ]


def test_cross_unit_hours_and_net_balance(tables_of):
    tables = tables_of(
        planos_trabalhos=[
            make_one_week_plan("1", "U", "ana"),
            make_one_week_plan("2", "U"),
            make_one_week_plan("3", "V", "rui"),
        ],
        planos_entregas=[
            {"id": "U", "unidade_id": "U"},
            {"id": "V", "unidade_id": "V", **DELETED},
        ],
        planos_entregas_entregas=[
            {"id": "of U", "plano_entrega_id": "U", "unidade_id": "V"},
            {"id": "of V", "plano_entrega_id": "V"},
        ],
        planos_trabalhos_entregas=[
            make_link("1", "of U", 50),
            make_link("1", "of V", 50),
            make_link("2", "of V", 25),
            make_link("3", "of U", 25),
            make_link("3", "unknown", None),
        ],
    )
    assert_same_rows(
        cross_unit_hours(tables, DEFAULT_PARAMS).collect(),
        [
            ("U", "U", 1, 1, 20, 66.67, 0),
            ("U", "V", 1, 1, 30, 100, 20),
            ("V", "U", 1, 1, 10, 33.33, -20),
            ("V", None, 1, 1, 0, None, None),
        ],
    )


def test_applicable_holidays_are_deducted_once_per_unit(tables_of):
    def make_holiday(holiday_date, scope, **extra_fields):
        return {"data_feriado": holiday_date, "abrangencia": scope, **extra_fields}

    units = "capital", "town", "abroad", "nowhere"
    tables = tables_of(
        unidades=make_units(*units),
        cidades=[{"id": 0, "uf": "AA"}, {"id": 1, "uf": "AA"}, {"id": 2, "uf": None}],
        unidades_cidades=[
            {"unidade_id": unit, "cidade_id": city_id}
            for city_id, unit in enumerate(units[:3])
        ],
        planos_trabalhos=[make_one_week_plan(unit, unit) for unit in units],
        planos_trabalhos_entregas=[make_link(unit, "a", 50) for unit in units],
        feriados=[
            make_holiday(date(2025, 3, 10), "NACIONAL", feriado_movel=True),
            make_holiday(date(1990, 3, 11), "ESTADUAL", uf="AA"),
            make_holiday(date(2025, 3, 11), "MUNICIPAL", cidade_id=0),
            make_holiday(date(2025, 3, 12), "MUNICIPAL", cidade_id=0, uf="AA"),
            make_holiday(date(2024, 3, 13), "NACIONAL", feriado_movel=True),
            make_holiday(date(2025, 3, 13), "ESTADUAL"),
            make_holiday(date(2025, 3, 14), "NACIONAL", **DELETED),
            make_holiday(date(2025, 3, 14), "FACULTATIVO"),
            make_holiday(date(2025, 3, 15), "NACIONAL"),
        ],
    )
    expected = [
        (unit, unit, "a", 20, net_hours)
        for unit, net_hours in zip(units, (8, 12, 16, 16))
    ]
    assert_same_rows(local_holiday_hours(tables, DEFAULT_PARAMS).collect(), expected)


def test_shared_delivery_sums_hours_across_different_workday_lengths(tables_of):
    tables = tables_of(
        unidades=make_units("POS-1", "pos-2"),
        planos_trabalhos=[
            make_one_week_plan("1", "POS-1"),
            make_one_week_plan("idle", "POS-1"),
            make_one_week_plan("2", "pos-2"),
            make_one_week_plan("3", None),
        ],
        planos_trabalhos_entregas=[
            make_link(plan_id, "a", Decimal("12.5")) for plan_id in "123"
        ],
    )
    assert_same_rows(
        workday_hours(
            tables, DEFAULT_PARAMS, schedule_by_sigla(tables, ["POS-"], 6)
        ).collect(),
        [
            ("POS-1", "POS-1", "a", 6, 3.75, 60, 6.25, 13.75),
            ("pos-2", "pos-2", "a", 8, 5, 40, 12.5, 13.75),
            (None, "N.I.", "a", 8, 5, 40, 12.5, 13.75),
        ],
    )
