"""Tests for job outputs, reruns and handling of invalid input."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from plangauge import Params, Tables
from plangauge.indicators import catalog
from plangauge.jobs import axes, history, report
from plangauge.params import DEFAULT_PARAMS, planning_cycles
from plangauge.registry import get_builtin_queries
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows
from tests.sample_data import make_full_year_row, write_tables

LINKS_TABLE = "planos_trabalhos_entregas"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def read_exported_rows(version, name):
    rows = []
    for part_path in sorted(Path(version.folders(name)[0]).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_export_is_sorted_across_part_files(cluster_like, small_dir, store):
    report.answer_request(
        Tables.read(cluster_like, small_dir), DEFAULT_PARAMS, "i07", store.root
    )
    version = store.latest()
    name = catalog.PLANNED_HOURS.name
    assert len(list(Path(version.folders(name)[0]).glob("*.csv"))) > 1
    rows = read_exported_rows(version, name)
    sort_keys = [
        (row["unidade_sigla"], -float(row["total_horas_planejadas_entrega"]))
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert version.notes[name]["period"]["start"] == "2025-01-01"


def test_all_indicator_exports_are_sorted(spark, small_dir, store):
    # A leading minus marks a numeric column sorted in descending order.
    sort_orders = [
        "-total_servidores",
        "unidade_sigla -total_servidores",
        "-taxa_cumprimento_perc unidade_sigla",
        "unidade_sigla -taxa_atingimento_perc",
        "-score_atingimento_perc unidade_sigla",
        "unidade_sigla -qtd_entregas_por_servidor nome_servidor",
        "unidade_sigla tamanho_grupo_responsavel",
        "unidade_sigla -total_horas_planejadas_entrega",
        "unidade_sigla -proporcao_horas_perc",
        "-media_nota_pt unidade_sigla",
        "-perc_inadequado unidade_sigla",
        "-perc_excepcional unidade_sigla",
        "-diferenca_absoluta unidade_sigla",
    ]
    report.full_report(Tables.read(spark, small_dir), DEFAULT_PARAMS, store.root)
    version = store.latest()
    for name, order in zip(version.names, sort_orders, strict=True):
        sort_keys = [
            [
                -float(row[key[1:]] or "-inf") if key[0] == "-" else row[key]
                for key in order.split()
            ]
            for row in read_exported_rows(version, name)
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys), name


def test_failed_report_publishes_nothing_and_rerun_publishes_all(
    spark, small_dir, store
):
    tables = Tables.read(spark, small_dir)
    failing_df = tables.people.withColumn(
        "nome", raise_error("disk failed").cast("string")
    )
    with pytest.raises(Exception, match="disk failed"):
        report.full_report(
            tables.replacing({"usuarios": failing_df}), DEFAULT_PARAMS, store.root
        )
    assert store.latest().names == []

    summary = report.full_report(tables, DEFAULT_PARAMS, store.root).collect()
    version = store.latest()
    assert version.names == sorted(indicator.name for indicator in catalog.INDICATORS)
    assert all(
        len(read_exported_rows(version, name)) == count for name, count, _ in summary
    )


@pytest.mark.parametrize(
    ("run", "indicators", "audits"),
    [
        (axes.regime_axis, catalog.REGIME_AXIS, 3),
        (axes.execution_axis, catalog.EXECUTION_AXIS, 1),
        (axes.workload_axis, catalog.WORKLOAD_AXIS, 5),
        (axes.evaluation_axis, catalog.EVALUATION_AXIS, 5),
    ],
    ids=["regime", "execution", "workload", "evaluation"],
)
def test_axis_job_exports_audits_and_indicators(
    spark, small_dir, store, run, indicators, audits
):
    run(Tables.read(spark, small_dir), DEFAULT_PARAMS, store.root)
    version = store.latest()
    assert (
        len(set(version.names) - {indicator.name for indicator in indicators}) == audits
    )
    assert len(version.names) == len(indicators) + audits
    assert all(read_exported_rows(version, name) for name in version.names)


def test_requests_are_validated_before_execution(spark, small_dir, store):
    tables = Tables.read(spark, small_dir)
    unit_params = Params(DEFAULT_PARAMS.period, siglas=("NOWHERE",))
    with pytest.raises(ValueError, match="unknown indicator 'i13'"):
        report.answer_request(tables, DEFAULT_PARAMS, "i13", store.root)
    with pytest.raises(ValueError, match="whole organisation"):
        report.answer_request(
            tables, unit_params, catalog.REGIME_SHARE.name, store.root
        )
    assert not Path(store.root).exists()
    assert report.answer_request(tables, unit_params, "I02", store.root).collect() == []


def test_multi_period_request_matches_per_period_results(spark, small_dir, store):
    tables = Tables.read(spark, small_dir)
    cycles = planning_cycles(DEFAULT_PARAMS.period)
    result_df = report.answer_request(
        tables, DEFAULT_PARAMS, "i07", store.root, periods=cycles, file_format="parquet"
    )
    expected = [
        (cycle.label, *row)
        for cycle in cycles
        for row in catalog.PLANNED_HOURS.compute(tables, Params(cycle)).collect()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_rerun_overwrites_only_requested_cycles(tables_of, store):
    def make_tables(*progress_values):
        base_row = {"plano_entrega_id": "pe", "progresso_esperado": 1}
        return tables_of(
            unidades=[{"id": "u"}],
            planos_entregas=[make_full_year_row(id="pe", unidade_id="u")],
            planos_entregas_entregas=[
                {**base_row, "progresso_realizado": progress}
                for progress in progress_values
            ],
        )

    first, second, third = planning_cycles(DEFAULT_PARAMS.period)
    history.overwrite_cycles(
        store, make_tables(0, 1), DEFAULT_PARAMS, [first, second, third]
    )
    history.overwrite_cycles(store, make_tables(1, 1), DEFAULT_PARAMS, [second])
    history.overwrite_cycles(store, make_tables(), DEFAULT_PARAMS, [third])
    expected = [("2025-Q1", None, 2, 1, 50.0), ("2025-Q2", None, 2, 2, 100.0)]
    assert_same_rows(history.read_history(store).collect(), expected)


def test_rerun_for_one_sigla_preserves_history_of_other_units(spark, odd_dir, store):
    tables = Tables.read(spark, odd_dir)
    cycles = planning_cycles(DEFAULT_PARAMS.period)[:1]
    history.overwrite_cycles(store, tables, DEFAULT_PARAMS, cycles)
    initial_rows = history.read_history(store).collect()
    without_deliveries = tables.replacing(
        {"planos_entregas_entregas": tables.deliveries.limit(0)}
    )
    history.overwrite_cycles(
        store, without_deliveries, replace(DEFAULT_PARAMS, siglas=("CENTRAL",)), cycles
    )
    other_unit_rows = [row for row in initial_rows if row.unidade_sigla != "CENTRAL"]
    assert len(other_unit_rows) == len(initial_rows) - 1
    assert_same_rows(history.read_history(store).collect(), other_unit_rows)


@pytest.mark.parametrize(
    "name", ["completion_rate", "execution_axis", "full_report", "request"]
)
def test_missing_column_is_reported_and_nothing_is_published(
    spark, tmp_path, store, name
):
    data_dir = write_tables(tmp_path / "data")
    path = f"{data_dir}/planos_entregas_entregas.parquet"
    assert Tables.read(spark, data_dir).deliveries.isEmpty()
    pq.write_table(pq.read_table(path).drop_columns("progresso_realizado"), path)
    with pytest.raises(
        SourceError, match="entregas_entregas.progresso_realizado is missing"
    ):
        if name == "request":
            report.answer_request(
                Tables.read(spark, data_dir), DEFAULT_PARAMS, "i04", store.root
            )
        else:
            get_builtin_queries()[name](spark, data_dir, output=store.root)
    assert store.latest().names == []
