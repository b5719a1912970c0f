"""Tests for published metric editions, point-in-time table views and data entry delays."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from plangauge import Period, Tables
from plangauge.audits.timeliness import entry_delays
from plangauge.cli import main
from plangauge.jobs import ledger
from plangauge.jobs.ledger import (
    publish_edition,
    read_published_metrics,
    summarize_revisions,
)
from plangauge.params import DEFAULT_PARAMS
from plangauge.runtime.workspace import materialize
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows, measure_shuffle
from tests.sample_data import make_link, make_units, make_one_week_plan, write_tables

MARCH, APRIL = Period(date(2025, 3, 1), date(2025, 4, 30)).months()
IN_APRIL = {"data_inicio": "2025-04-07", "data_fim": "2025-04-11"}
ENTERED_LATE = {"created_at": "2025-05-01"}
DELETED_LATE = {"deleted_at": "2025-05-01"}
HOURS = "i07_planned_hours"
GRADE = "i09_mean_grade"


def grade(plan, grade_id, **columns):
    return {
        "plano_trabalho_consolidacao_id": plan,
        "tipo_avaliacao_nota_id": grade_id,
        **columns,
    }


@pytest.fixture(scope="module")
def editions(spark, tmp_path_factory):
    """Publish three editions and return the store and the changes from the last two.

    Edition 1 covers March and April as of 30 April, edition 2 restates them with current data,
    and edition 3 reverts unit A's March metrics to their values as of 30 April.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("late"),
        unidades=make_units("A", "B"),
        planos_trabalhos=[
            make_one_week_plan("a", "A", "ana"),
            make_one_week_plan("b", "B", "rui"),
            make_one_week_plan("april", "A", "ana", **IN_APRIL, **DELETED_LATE),
            make_one_week_plan("mistake", "A", "eva", **DELETED_LATE),
        ],
        planos_trabalhos_entregas=[
            make_link("a", "x", 50),
            make_link("a", "x", 25, **ENTERED_LATE),
            make_link("a", "steady", 10),
            make_link("b", "y", 100, **ENTERED_LATE),
            make_link("april", "x", 100),
            make_link("mistake", "z", 100),
        ],
        planos_trabalhos_consolidacoes=[{"id": "a", "plano_trabalho_id": "a"}],
        tipos_avaliacoes_notas=[{"id": value, "nota": value} for value in "25"],
        avaliacoes=[grade("a", "5"), grade("a", "2", **ENTERED_LATE)],
    )
    store = Store(spark, str(tmp_path_factory.mktemp("ledger")))
    tables = Tables.read(spark, data_dir)
    date_args = [
        "--start",
        "2025-03-01",
        "--end",
        "2025-04-30",
        "--as-known-on",
        "2025-04-30",
    ]
    assert (
        main(["publish", *date_args, "--data", data_dir, "--output", store.root]) == 0
    )
    second_changes_df = publish_edition(store, tables, DEFAULT_PARAMS, [APRIL, MARCH])
    unit_a_params = replace(DEFAULT_PARAMS, siglas=("A",))
    third_changes_df = publish_edition(
        store, tables.as_known_on(APRIL.end), unit_a_params, [MARCH]
    )
    return store, second_changes_df, third_changes_df


def collect_indicator_rows(df, indicator, *columns):
    return df.filter(df.indicador == indicator).select("periodo", *columns).collect()


def test_edition_stores_only_added_changed_and_removed_metrics(editions):
    _, changes_df, _ = editions
    columns = "unidade_sigla", "item", "mudanca", "valor_anterior", "valor"
    expected = [
        ("2025-03", "A", "x", "Alterado", 20, 30),
        ("2025-03", "A", "z", "Retirado", 40, None),
        ("2025-03", "B", "y", "Incluido", None, 40),
        ("2025-04", "A", "x", "Retirado", 40, None),
    ]
    assert_same_rows(collect_indicator_rows(changes_df, HOURS, *columns), expected)
    bands = collect_indicator_rows(changes_df, GRADE, "classe_anterior", "classe")
    assert bands == [("2025-03", "Excepcional", "Alto desempenho")]
    summary = summarize_revisions(changes_df).collect()
    assert {("2025-03", HOURS, 1, 1, 1, 0), ("2025-03", GRADE, 0, 1, 0, 1)} <= set(
        summary
    )


def test_partial_edition_restores_removed_metric_and_preserves_other_units_and_periods(
    editions,
):
    store, _, changes_df = editions
    expected_changes = [
        ("2025-03", "x", "Alterado", 30),
        ("2025-03", "z", "Incluido", None),
    ]
    assert_same_rows(
        collect_indicator_rows(changes_df, HOURS, "item", "mudanca", "valor_anterior"),
        expected_changes,
    )
    assert collect_indicator_rows(changes_df, "i01_regime_share") == []
    expected_metrics = [("steady", 4, 1), ("y", 40, 2), ("x", 20, 3), ("z", 40, 3)]
    actual = collect_indicator_rows(
        read_published_metrics(store), HOURS, "item", "valor", "edicao"
    )
    assert_same_rows(actual, [("2025-03", *row) for row in expected_metrics])


def test_reads_metrics_as_of_earlier_edition(editions):
    store, _, _ = editions
    april_df = read_published_metrics(store, edition=1, labels=["2025-04"])
    assert collect_indicator_rows(april_df, HOURS, "item", "valor") == [
        ("2025-04", "x", 40)
    ]
    assert read_published_metrics(store, edition=2, labels=["2025-04"]).isEmpty()
    with pytest.raises(SourceError, match="no edition 4"):
        read_published_metrics(store, edition=4)
    with pytest.raises(SourceError, match="no such figures"):
        read_published_metrics(store, labels=["2025-05"])


@pytest.mark.parametrize(
    ("settings", "period"),
    [
        ({"hours_per_day": 6}, MARCH),
        ({"include_deleted": True}, MARCH),
        ({"extra_holidays": (date(2025, 3, 4),)}, MARCH),
        ({}, replace(MARCH, end=date(2025, 3, 15))),
    ],
)
def test_rejects_republishing_period_with_different_settings(
    editions, tables_of, settings, period
):
    store, _, _ = editions
    with pytest.raises(ValueError, match="2025-03 was published with"):
        publish_edition(
            store, tables_of(), replace(DEFAULT_PARAMS, **settings), [period]
        )
    assert store.latest().number == 3


def test_as_known_on_includes_changes_through_end_of_day(tables_of):
    end_of_day = "2025-03-31 23:59:59.999999"
    next_day = "2025-04-01"
    people = [
        {"id": "undated"},
        {"id": "entered", "created_at": end_of_day},
        {"id": "unknown", "created_at": next_day},
        {"id": "deleted", "deleted_at": end_of_day},
        {"id": "restored", "deleted_at": next_day},
    ]
    snapshot_df = tables_of(usuarios=people).as_known_on(MARCH.end).people
    active = dict.fromkeys(["undated", "entered", "restored"])
    deleted = {"deleted": datetime.fromisoformat(end_of_day)}
    assert dict(snapshot_df.select("id", "deleted_at").collect()) == active | deleted


@pytest.mark.parametrize(("coverage", "wait"), [(90, 0), (91, 1), (95, 1), (96, 30)])
def test_wait_is_smallest_delay_meeting_coverage_target(tables_of, coverage, wait):
    timestamp_counts = Counter(
        {None: 1, "2025-03-31 23:59:59": 17, "2025-04-01": 1, "2025-04-30": 1}
    )
    links = [
        make_link("a", "x", 5, created_at=timestamp)
        for timestamp in timestamp_counts.elements()
    ]
    tables = tables_of(
        unidades=make_units("A"),
        planos_trabalhos=[
            make_one_week_plan("a", "A"),
            make_one_week_plan("orphan", None, created_at="2025-04-03"),
        ],
        planos_trabalhos_entregas=[*links, make_link("a", None, 5, **ENTERED_LATE)],
    )
    expected = [
        ("A", "planos_trabalhos", 1, 0, 0, 0, 0),
        ("N.I.", "planos_trabalhos", 1, 1, 100, 3, 3),
        ("A", "planos_trabalhos_entregas", 20, 2, 10, wait, 30),
    ]
    delays_df = entry_delays(tables, replace(DEFAULT_PARAMS, period=MARCH), coverage)
    assert_same_rows(delays_df.collect(), expected)


def test_change_detection_avoids_shuffling_item_keys_per_period(spark):
    def measure_shuffle_bytes(months):
        metrics_df = spark.range(2000, numPartitions=1).selectExpr(
            f"'{HOURS}' AS indicador",
            "'U' AS unidade_sigla",
            "'Unit' AS unidade_nome",
            "sha2(string(id), 512) AS item",
            f"explode(sequence(1, {months})) AS periodo",
            "1 AS edicao",
            f"'{ledger.ADDED}' AS mudanca",
            "8D AS valor",
            "string(NULL) AS classe",
        )
        return measure_shuffle(
            ledger._detect_changes(materialize(metrics_df), 2), "shuffleBytesWritten"
        )

    assert measure_shuffle_bytes(months=12) < 3 * measure_shuffle_bytes(months=1)
