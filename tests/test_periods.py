"""Several periods in one run: the same rows as separate runs, from no more scans than one."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from plangauge import Params, Period, Tables
from plangauge.indicators.catalog import INDICATORS, find_indicator
from plangauge.jobs.comparison import ROW_KEYS, by_period
from plangauge.jobs.report import BY_PERIOD_TABLE, compare_periods
from plangauge.operators.periods import POSITION, aggregate_per_period, with_periods
from plangauge.params import DEFAULT_PARAMS
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows, get_physical_plan, measure_shuffle
from tests.sample_data import make_link, make_full_year_row

# Out of order, overlapping and with a gap; one is a weekend, and one crosses a year end.
IRREGULAR_PERIODS = (
    Period(date(2025, 4, 18), date(2025, 7, 1), "spring"),
    Period(date(2025, 2, 15), date(2025, 2, 16), "weekend"),
    Period(date(2024, 7, 1), date(2025, 2, 15), "winter"),
)
NON_DEFAULT_PARAMS = Params(
    Period.year(2030), True, Decimal("7.5"), (date(2025, 4, 18), date(2024, 7, 9))
)
DAILY_PERIODS = [
    Period(day, day)
    for day in (date(2025, 1, 1) + timedelta(days=n) for n in range(365))
]


def steps(rows):
    return Counter(
        re.findall("FileScan|Join|Union|Broadcast|Cartesian", get_physical_plan(rows))
    )


def test_each_period_equals_a_run_of_its_own(cluster_like, spark, odd_dir):
    def compare(indicator):
        together = indicator.by_period(
            Tables.read(cluster_like, odd_dir), NON_DEFAULT_PARAMS, IRREGULAR_PERIODS
        )
        tables = Tables.read(spark, odd_dir)
        apart = [
            (period.label, *row)
            for period in IRREGULAR_PERIODS
            for row in indicator.ordered(
                tables, replace(NON_DEFAULT_PARAMS, period=period)
            ).collect()
        ]
        assert apart and together.collect() == apart, indicator.name

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(compare, INDICATORS))


@pytest.mark.parametrize("indicator", INDICATORS, ids=lambda each: each.name)
def test_scans_and_joins_do_not_grow_with_the_periods(
    cluster_like, small_dir, indicator
):
    tables = Tables.read(cluster_like, small_dir)
    daily = indicator.by_period(tables, DEFAULT_PARAMS, DAILY_PERIODS)
    assert steps(daily) == steps(indicator.ordered(tables, DEFAULT_PARAMS))


def test_variants_audits_and_readings_equal_their_own_runs_too(
    cluster_like, spark, odd_dir
):
    def compare(compute):
        name = compute.__name__
        tables = Tables.read(spark, odd_dir)
        together = by_period(
            name,
            Tables.read(cluster_like, odd_dir),
            NON_DEFAULT_PARAMS,
            IRREGULAR_PERIODS,
        )
        rows = together.collect()
        apart = [
            (period.label, *row)
            for period in IRREGULAR_PERIODS
            for row in compute(
                tables, replace(NON_DEFAULT_PARAMS, period=period)
            ).collect()
        ]
        assert apart and Counter(map(tuple, rows)) == Counter(apart), name
        keys = {
            tuple(row[column] for column in ("periodo", *ROW_KEYS[compute]))
            for row in rows
        }
        assert len(keys) == len(rows), name

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(compare, ROW_KEYS))


@pytest.mark.parametrize("compute", ROW_KEYS, ids=lambda each: each.__name__)
def test_neither_do_their_scans_and_joins_grow(cluster_like, small_dir, compute):
    tables = Tables.read(cluster_like, small_dir)
    daily = by_period(compute.__name__, tables, DEFAULT_PARAMS, DAILY_PERIODS)
    assert steps(daily) == steps(compute(tables, DEFAULT_PARAMS))


@pytest.mark.parametrize("code", ["i01", "i05", "i06", "i07", "i08"])
def test_people_and_deliveries_are_not_shuffled_once_per_month(tables_of, code):
    ids = [str(number) for number in range(40)]
    tables = tables_of(
        planos_trabalhos=[make_full_year_row(id=each, usuario_id=each) for each in ids],
        planos_trabalhos_entregas=[make_link(each, each, 50) for each in ids],
    )
    compute = find_indicator(code).compute
    months = DEFAULT_PARAMS.period.months()
    one, twelve = (
        measure_shuffle(
            compute(tables, with_periods(DEFAULT_PARAMS, periods)),
            "shuffleRecordsWritten",
        )
        for periods in (months[:1], months)
    )
    # Only the unit's own total may go once for each further month.
    assert 0 < twelve < one + len(months)


def test_pivoted_periods_add_up_like_plain_groups(spark):
    rows = spark.range(200).selectExpr(
        f"int(id * id % 41) AS {POSITION}",
        "nullif(id % 3, 0) AS k",
        "IF(id < 60, id, NULL) AS v",
    )
    pivoted = aggregate_per_period(rows, [POSITION, "k"], total="sum(v)")
    assert pivoted.dtypes == [(POSITION, "int"), ("k", "bigint"), ("total", "bigint")]
    assert_same_rows(pivoted.collect(), rows.groupBy(POSITION, "k").sum("v").collect())


def test_two_months_worked_by_hand(tables_of, spark, tmp_path):
    def plan(name, first, last, **columns):
        return {
            "id": name,
            "unidade_id": "u",
            "data_inicio": first,
            "data_fim": last,
            **columns,
        }

    def delivery(name, progress, deadline):
        figures = {
            "progresso_esperado": 10,
            "progresso_realizado": progress,
            "data_fim": deadline,
        }
        return {
            "id": name,
            "plano_entrega_id": "cycle",
            "descricao": "Report",
            **figures,
        }

    # Ana works on 30 and 31 January and on 3 February; Rui from 3 to 5 February.
    tables = tables_of(
        unidades=[{"id": "u", "sigla": "U", "nome": "Unit"}],
        tipos_modalidades=[{"id": "remote", "nome": "Remoto"}],
        planos_trabalhos=[
            plan(
                "a",
                "2025-01-30",
                "2025-02-03",
                usuario_id="ana",
                tipo_modalidade_id="remote",
            ),
            plan("r", "2025-02-01", "2025-02-05", usuario_id="rui"),
        ],
        planos_trabalhos_entregas=[
            make_link("a", "x", 50),
            make_link("a", "y", 25),
            make_link("r", "x", 100),
        ],
        planos_entregas=[plan("cycle", "2024-10-01", "2025-01-31 23:59:59")],
        planos_entregas_entregas=[
            delivery("x", 10, "2025-01-31"),
            delivery("y", 8, "2025-02-01"),
        ],
        planos_trabalhos_consolidacoes=[
            {"id": each, "plano_trabalho_id": each} for each in "ar"
        ],
        tipos_avaliacoes_notas=[{"id": grade, "nota": grade} for grade in "235"],
        avaliacoes=[
            {"plano_trabalho_consolidacao_id": "a", "tipo_avaliacao_nota_id": "5"},
            {"plano_trabalho_consolidacao_id": "r", "tipo_avaliacao_nota_id": "2"},
            {"plano_entrega_id": "cycle", "tipo_avaliacao_nota_id": "3"},
        ],
    )
    months = Period(date(2025, 1, 1), date(2025, 3, 31)).months()
    rows = compare_periods(tables, DEFAULT_PARAMS, months, str(tmp_path)).collect()

    january = [
        ("i01_regime_share", None, None, "Remoto", 100, None),
        ("i01_regime_share_unit", "U", "Unit", "Remoto", 100, None),
        ("i02_completion_rate", "U", "Unit", None, 50, "C - Desempenho intermediario"),
        ("i03_delivery_attainment", "U", None, "x", 100, "Concluida"),
        ("i04_attainment_index", "U", "Unit", None, 90, "A - Alto desempenho"),
        ("i05_deliveries_per_person", "U", "Unit", "ana", 2, "Na media"),
        ("i06_responsibility_size", "U", "Unit", "1 servidor", 2, None),
        ("i07_planned_hours", "U", "Unit", "x", 8, None),
        ("i07_planned_hours", "U", "Unit", "y", 4, None),
        ("i08_hours_share", "U", "Unit", "Report", 75, None),
        ("i09_mean_grade", "U", "Unit", None, 5, "Excepcional"),
        ("i10_inadequate_share", "U", "Unit", None, 0, "Baixa prevalencia"),
        ("i11_exceptional_share", "U", "Unit", None, 100, "Reconhecimento elevado"),
        ("i12_pt_pe_coherence", "U", "Unit", "u", 2, "Divergencia moderada"),
    ]
    february = [
        ("i01_regime_share", None, None, "Remoto", 50, None),
        ("i01_regime_share", None, None, "N.I.", 50, None),
        ("i01_regime_share_unit", "U", "Unit", "Remoto", 50, None),
        ("i01_regime_share_unit", "U", "Unit", "N.I.", 50, None),
        ("i03_delivery_attainment", "U", None, "y", 80, "Parcialmente cumprida"),
        ("i05_deliveries_per_person", "U", "Unit", "ana", 2, "Acima da media"),
        ("i05_deliveries_per_person", "U", "Unit", "rui", 1, "Abaixo da media"),
        ("i06_responsibility_size", "U", "Unit", "1 servidor", 1, None),
        ("i06_responsibility_size", "U", "Unit", "2 servidores", 1, None),
        ("i07_planned_hours", "U", "Unit", "x", 28, None),
        ("i07_planned_hours", "U", "Unit", "y", 2, None),
        ("i08_hours_share", "U", "Unit", "Report", 93.75, None),
        ("i09_mean_grade", "U", "Unit", None, 3.5, "Alto desempenho"),
        ("i10_inadequate_share", "U", "Unit", None, 50, "Atencao critica"),
        ("i11_exceptional_share", "U", "Unit", None, 50, "Reconhecimento elevado"),
    ]
    expected = {"2025-01": january, "2025-02": february}
    assert_same_rows(
        rows, [(month, *row) for month, listed in expected.items() for row in listed]
    )

    stored = Store(spark, str(tmp_path)).latest()
    assert len(stored.notes[BY_PERIOD_TABLE]["periods"]) == 3
    lines = (
        min(Path(stored.folders(BY_PERIOD_TABLE)[0]).glob("*.csv"))
        .read_text()
        .splitlines()
    )
    assert lines[:4] == [
        "periodo,indicador,unidade_sigla,unidade_nome,item,valor,classe",
        "2025-02,i01_regime_share,,,N.I.,50.0,",
        "2025-01,i01_regime_share,,,Remoto,100.0,",
        "2025-02,i01_regime_share,,,Remoto,50.0,",
    ]


@pytest.mark.parametrize(
    ("periods", "message"),
    [
        ([], "at least one"),
        ([Period.year(2025), Period.year(2025)], "2 periods are named 2025"),
    ],
)
def test_periods_must_be_given_and_told_apart(periods, message):
    with pytest.raises(ValueError, match=message):
        with_periods(DEFAULT_PARAMS, periods)
