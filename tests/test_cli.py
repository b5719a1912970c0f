"""End-to-end CLI tests, from argument parsing to stored results."""

import re
from pathlib import Path

import pytest

from plangauge.cli import main
from plangauge.sources.store import Store

YEAR_ARGS = ("--start", "2025-01-01", "--end", "2025-12-31")


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Provide a helper that runs a CLI command, asserts success and returns the latest snapshot."""

    def run_command(*args, data=small_dir, output="out"):
        assert (
            main([*args, "--data", str(data), "--output", str(tmp_path / output)]) == 0
        )
        return Store(spark, str(tmp_path / output)).latest()

    return run_command


def test_cli_options_are_applied_to_export(run):
    calendar_args = (
        "--hours-per-day",
        "7.5",
        "--movable-holidays",
        "--holiday",
        "2025-03-04",
    )
    exports = run(
        "indicator",
        "i08",
        *YEAR_ARGS,
        *calendar_args,
        "--sigla",
        "CENTRAL",
        "--strict-deletes",
    )
    (name,) = exports.names
    assert exports.notes[name]["hours_per_day"] == "7.5"
    assert exports.notes[name]["extra_holidays"] == [
        "2025-03-04",
        "2025-04-18",
        "2025-06-19",
    ]
    assert {row.unidade_sigla for row in exports.read(name).collect()} == {"CENTRAL"}


def test_refreshed_snapshot_can_be_used_as_input(run, tmp_path, capsys):
    required_tables = ("planos_trabalhos", "tipos_modalidades", "unidades")
    run("load", "--tables", *required_tables, output="snapshot")
    run("refresh", "planos_trabalhos", "--since", "2025-07-01", output="snapshot")
    exports = run(
        "axis", "regime", *YEAR_ARGS, "--ignore-spelling", data=tmp_path / "snapshot"
    )
    assert exports.read("regime_fill").first().total_planos > 0
    assert "perc_nao_informado" in capsys.readouterr().out


def test_restore_loads_sql_dump_into_snapshot(spark, tmp_path):
    table_name = "tipos_avaliacoes_notas"
    dump_path = tmp_path / "dump.sql"
    output_dir = str(tmp_path / "out")
    dump_path.write_text(
        f"INSERT INTO {table_name} (id, nota, descricao) VALUES ('1','3',NULL);\n"
    )
    assert (
        main(
            [
                "restore",
                "--dump",
                str(dump_path),
                "--tables",
                table_name,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert Store(spark, output_dir).latest().read(table_name).collect() == [
        ("1", "3", None)
    ]


def test_queries_with_and_without_params_share_output_store(run):
    for name in ("completion_rate", "coverage_alerts", "link_quality"):
        exports = run("query", name, *YEAR_ARGS)
    assert exports.names == ["coverage_alerts", "i02_completion_rate", "link_quality"]


def test_query_splits_results_by_period(run):
    exports = run(
        "query", "capacity_balance", *YEAR_ARGS, "--by", "cycle", "--sigla", "CENTRAL"
    )
    rows = exports.read("capacity_balance_by_period").collect()
    assert sorted(row[:2] for row in rows) == [
        (f"2025-Q{n}", "CENTRAL") for n in (1, 2, 3)
    ]
    annual_df = run("query", "capacity_balance", *YEAR_ARGS, "--sigla", "CENTRAL").read(
        "capacity_balance"
    )
    assert (
        sum(row.horas_disponiveis for row in rows)
        == annual_df.first().horas_disponiveis
    )


def test_history_writes_cycles_overlapping_period(run):
    snapshot = run("history", "--start", "2025-04-30", "--end", "2025-05-01")
    assert [name[-7:] for name in snapshot.names] == ["2025-Q1", "2025-Q2"]


def test_period_comparison_excludes_quarantined_rows(run, tmp_path):
    quarantined_df = run("quarantine", output="clean").read("quarantine")
    period_args = ("--by", "half-year", "--also", "before", "2024-01-01", "2024-12-31")
    query_args = (
        "--released",
        str(tmp_path / "clean"),
        "--sigla",
        "CENTRAL",
        "--movable-holidays",
    )
    exports = run("compare", *YEAR_ARGS, *period_args, *query_args)
    rows = exports.read("indicators_by_period").collect()
    assert {row.periodo for row in rows} == {"2025-S1", "2025-S2", "before"}
    assert {row.unidade_sigla for row in rows} == {"CENTRAL", None}
    assert {row.item for row in rows}.isdisjoint(
        row.id for row in quarantined_df.collect()
    )
    assert "2024-03-29" in exports.notes["indicators_by_period"]["extra_holidays"]


def test_assignments_are_stored(run):
    assert run("assignments").read("assignment_history").count() > 0


def test_stream_processes_available_data_and_stops(run):
    assert run("stream", "unit_grades", *YEAR_ARGS).read("unit_grades").count() > 0


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (("indicator", "i99", *YEAR_ARGS), "unknown indicator"),
        (
            ("indicator", "i02", "--start", "2025-02-01", "--end", "2025-01-01"),
            "before it starts",
        ),
        (
            ("axis", "regime", *YEAR_ARGS, "--strict-deletes", "--include-deleted"),
            "exclude each other",
        ),
        (
            ("query", "unit_paths", *YEAR_ARGS, "--by", "month"),
            "cannot be split by period",
        ),
        (("report", *YEAR_ARGS), "table unidades is missing"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, words, message
):
    assert (
        main([*words, "--data", str(tmp_path), "--output", str(tmp_path / "out")]) == 2
    )
    assert message in capsys.readouterr().err
