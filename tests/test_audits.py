"""Audit tests with hand-calculated results for nulls, zeros, negatives, ties and soft deletes."""

from datetime import date, datetime
from pathlib import Path

from plangauge.analyses.execution import coverage_alerts
from plangauge.analyses.grading import grade_trend
from plangauge.audits import allocation, consistency, follow_up, grading
from plangauge.jobs import axes
from plangauge.params import DEFAULT_PARAMS, half_years
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows
from tests.sample_data import DELETED, make_link, make_units, make_full_year_row


def read_exported_lines(spark, output_dir, name):
    """Return an export's CSV lines in file order, excluding headers."""
    files = sorted(
        Path(Store(spark, str(output_dir)).latest().folders(name)[0]).glob("*.csv")
    )
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()[1:]
    ]


def test_coverage_alerts_at_threshold_boundaries(tables_of):
    # Each case pairs delivery counts (due, due later, no target) with expected metrics and alerts.
    cases = [
        ((9, 0, 1), (10, 9, 10, 100, "Toleravel", False, True)),
        ((539, 360, 100), (999, 899, 10.01, 60, "Atencao", False, False)),
        ((12, 8, 5), (25, 20, 20, 60, "Atencao", False, False)),
        ((718, 481, 300), (1499, 1199, 20.01, 59.9, "Alerta", True, False)),
        ((0, 10, 0), (10, 10, 0, 0, "Toleravel", True, False)),
        ((0, 0, 3), (3, 0, 100, None, "Alerta", False, True)),
    ]
    units = [str(i) for i in range(len(cases))]

    def generate_deliveries(unit, num_due, num_due_later, num_without_target):
        specs = [("2025-12-31 23:59:59", 1)] * num_due + [
            ("2026-01-01", 1)
        ] * num_due_later
        specs += [
            ("2025-06-01", (None, 0, -1)[i % 3]) for i in range(num_without_target)
        ]
        for deadline, target in specs:
            yield {
                "plano_entrega_id": unit,
                "data_fim": deadline,
                "progresso_esperado": target,
            }

    tables = tables_of(
        unidades=make_units(*units),
        planos_entregas=[
            make_full_year_row(id=unit, unidade_id=unit) for unit in units
        ],
        planos_entregas_entregas=[
            row
            for unit, (counts, _) in zip(units, cases)
            for row in generate_deliveries(unit, *counts)
        ],
    )
    expected = [(unit, *metrics) for unit, (_, metrics) in zip(units, cases)]
    assert_same_rows(coverage_alerts(tables, DEFAULT_PARAMS).collect(), expected)


def test_due_counts_differ_only_when_deadline_is_outside_plan(tables_of):
    def make_delivery(plan_id, deadline, progress):
        progress_fields = {"progresso_esperado": 10, "progresso_realizado": progress}
        return {"plano_entrega_id": plan_id, "data_fim": deadline, **progress_fields}

    tables = tables_of(
        unidades=[*make_units("agrees", "differs"), {"id": "unnamed"}],
        planos_entregas=[
            *(
                make_full_year_row(id=unit, unidade_id=unit)
                for unit in ("agrees", "differs", "unnamed")
            ),
            make_full_year_row(
                id="ended", unidade_id="differs", data_fim="2024-12-31 23:59:59"
            ),
        ],
        planos_entregas_entregas=[
            make_delivery("agrees", "2025-01-01", 10),
            make_delivery("agrees", "2026-01-01", 5),
            make_delivery("differs", "2025-06-01", 10),
            make_delivery("ended", "2025-01-01", 0),
            make_delivery("ended", "2024-12-31", 0),
            make_delivery("unnamed", "2025-06-01", -10),
        ],
    )
    assert_same_rows(
        consistency.execution_consistency(tables, DEFAULT_PARAMS).collect(),
        [
            ("agrees", 2, 2, 1, 1, 50, 75, True, True, True),
            ("differs", 1, 1, 1, 2, 100, 100, True, True, False),
            (None, 1, 1, 1, 1, 0, 100, True, True, True),
        ],
    )


def test_top_twenty_breaks_ties_by_ascending_user_id_and_sigla(tables_of):
    busy_groups = [(f"busy{i:02}", "A", "abc") for i in range(17)]
    tied_groups = [
        ("z", "A", "ab"),
        ("y", "B", "ab"),
        ("y", "A", "abab"),
        ("Z", "B", "ab"),
    ]
    groups = [*busy_groups, *tied_groups, (None, "unknown", "ab"), ("a", "A", "aaaa")]
    plans = [{"usuario_id": user_id, "unidade_id": unit} for user_id, unit, _ in groups]
    tables = tables_of(
        unidades=make_units("A", "B"),
        usuarios=[{"id": "y", "nome": "Yara", **DELETED}],
        planos_trabalhos=[
            *plans,
            {"id": "gone", "usuario_id": "z", "unidade_id": "A", **DELETED},
        ],
        planos_trabalhos_entregas=[
            *(
                make_link(f"{i:04}", delivery, 1)
                for i, group in enumerate(groups)
                for delivery in group[2]
            ),
            make_link("gone", "c", 1),
        ],
    )
    assert allocation.most_loaded_people(tables).collect() == [
        *((user_id, "N.I.", "A", 3) for user_id, _, _ in busy_groups),
        (None, "N.I.", "N.I.", 2),
        ("Z", "N.I.", "B", 2),
        ("y", "Yara", "A", 2),
    ]


def test_evaluation_audits_preserve_raw_labels(tables_of, spark, tmp_path):
    def make_evaluation(
        evaluation_id,
        type_id,
        grade_id,
        consolidation_id=None,
        delivery_plan_id=None,
        **overrides,
    ):
        catalog_keys = {
            "tipo_avaliacao_id": type_id,
            "tipo_avaliacao_nota_id": grade_id,
        }
        plan_keys = {
            "plano_trabalho_consolidacao_id": consolidation_id,
            "plano_entrega_id": delivery_plan_id,
        }
        return {"id": evaluation_id, **catalog_keys, **plan_keys, **overrides}

    # Values are (raw label, decoded text, numeric grade).
    scale = {
        "escaped": ('"N\\u00e3o executado"', "Não executado", 1),
        "twice": ('"\\"Adequado\\""', '"Adequado"', 3),
        "digit": ("3", "3", 3),
        "digit again": ("3", "3", 3),
        "lower": ('"adequado"', "adequado", None),
        "spaced": ("Adequado ", "Adequado ", None),
        "six": ("6", "6", None),
        "null": (None, None, None),
    }
    tables = tables_of(
        tipos_avaliacoes=[
            {"id": "work", "nome": "Trabalho"},
            {"id": "old", "nome": "Trabalho", **DELETED},
            {"id": "unused", "nome": "Entrega", "descricao": "Of a unit"},
            {"id": "unnamed"},
        ],
        tipos_avaliacoes_notas=[
            {"id": grade_id, "nota": row[0]} for grade_id, row in scale.items()
        ],
        avaliacoes=[
            make_evaluation("0", "work", "digit", "plan", "plan", **DELETED),
            make_evaluation("1", "unknown", "digit", "plan"),
            make_evaluation("2", "work", "unknown", "plan"),
            make_evaluation("b", "work", "digit", "plan"),
            make_evaluation(
                "a", "old", "digit again", "plan", "plan", created_at="2025-02-03"
            ),
            make_evaluation("C", "work", "lower", "plan"),
            make_evaluation("d", "work", "twice"),
            make_evaluation("e", "unnamed", "null", delivery_plan_id="plan"),
        ],
    )
    decoded = [
        (grade_id, text, None, grade) for grade_id, (_, text, grade) in scale.items()
    ]
    assert_same_rows(grading.grade_scale(tables).collect(), decoded)
    volume = grading.evaluation_volume(tables).collect()
    assert_same_rows(volume, [("Trabalho", 6, 5, 1), (None, 1, 1, 0)])
    assert_same_rows(
        grading.grade_distribution(tables).collect(),
        [
            ("Trabalho", "3", None, 2),
            ("Trabalho", '"adequado"', None, 1),
            ("Trabalho", scale["twice"][0], None, 1),
            (None, None, None, 1),
        ],
    )
    assert_same_rows(
        grading.evaluation_samples(tables, 2).collect(),
        [
            ("PT", "C", "Trabalho", '"adequado"', None, None),
            ("PT", "a", "Trabalho", "3", None, datetime(2025, 2, 3)),
            ("PE", "a", "Trabalho", "3", None, datetime(2025, 2, 3)),
            ("PE", "e", None, None, None, None),
        ],
    )

    axes.evaluation_axis(tables, DEFAULT_PARAMS, str(tmp_path))
    lines_sorted_by_name = ["unnamed,,", "unused,Entrega,Of a unit", "work,Trabalho,"]
    assert (
        read_exported_lines(spark, tmp_path, "evaluation_types") == lines_sorted_by_name
    )


def test_evaluation_backlog_reports_stage_and_delay_for_ended_plans(tables_of):
    def make_evaluation(
        parent_id, created_at, foreign_key="plano_trabalho_consolidacao_id", **overrides
    ):
        return {
            foreign_key: parent_id,
            "created_at": created_at,
            "tipo_avaliacao_nota_id": "3",
            **overrides,
        }

    consolidation_counts = {
        "waiting": 1,
        "partly": 2,
        "late": 2,
        "early": 1,
        "undated": 1,
        "open": 0,
    }
    ended_fields = {"unidade_id": "U", "data_fim": "2025-06-30 23:59:59"}
    tables = tables_of(
        unidades=make_units("U"),
        tipos_avaliacoes_notas=[{"id": "3"}],
        planos_trabalhos=[
            *({"id": plan_id, **ended_fields} for plan_id in consolidation_counts),
            {"id": "running", "unidade_id": "U", "data_fim": "2026-01-01"},
        ],
        planos_entregas=[
            {"id": "graded", **ended_fields},
            {"id": "lost", "data_fim": "2025-01-01"},
        ],
        planos_trabalhos_consolidacoes=[
            {"id": f"{plan_id} {i}", "plano_trabalho_id": plan_id}
            for plan_id, count in consolidation_counts.items()
            for i in range(count)
        ],
        avaliacoes=[
            make_evaluation("waiting 0", "2025-07-01", **DELETED),
            *(
                make_evaluation(parent_id, "2025-07-01")
                for parent_id in ("partly 0", "partly 0", "late 0")
            ),
            make_evaluation("late 1", "2025-07-10"),
            make_evaluation("early 0", "2025-06-27"),
            make_evaluation("undated 0", None),
            make_evaluation("graded", "2025-07-01", "plano_entrega_id"),
        ],
    )
    assert_same_rows(
        follow_up.evaluation_backlog(tables, DEFAULT_PARAMS).collect(),
        [
            ("PT", "U", 6, 1, 1, 1, 3, 50, 3.5),
            ("PE", "U", 1, 0, 0, 0, 1, 100, 1),
            ("PE", "N.I.", 1, 0, 1, 0, 0, 0, None),
        ],
    )


def test_reconciles_declared_progress_with_history(tables_of):
    # Values are (declared progress, ordered history, expected metrics), where the metrics are
    # (entry count, decrease count, declared progress, latest progress).
    cases = {
        "Conclusao sem respaldo": (10, [10, 9], (2, 1, 10, 9)),
        "Sem historico": (None, [None], (0, 0, 0, None)),
        "Conclusao nao declarada": (9, [3, 3, 10], (3, 0, 9, 10)),
        "Confere": (4, [5, 2, 6, 4], (4, 2, 4, 4)),
        "Divergente": (10, [11], (1, 0, 10, 11)),
    }
    entries = [
        {
            "id": f"{name} {9 - i}",
            "plano_entrega_entrega_id": name,
            "progresso_realizado": progress,
            "data_progresso": date(2025, 1, 1 + i // 2),
            "created_at": date(2025, 2, 9 - i // 2) if i % 2 else None,
        }
        for name, (_, history, _) in cases.items()
        for i, progress in enumerate(history)
    ]
    deleted_entry = {
        **entries[-1],
        "id": "withdrawn",
        "data_progresso": "2025-12-01",
        **DELETED,
    }
    common_fields = {"plano_entrega_id": "plan", "progresso_esperado": 10}
    tables = tables_of(
        unidades=make_units("U"),
        planos_entregas=[make_full_year_row(id="plan", unidade_id="U")],
        planos_entregas_entregas=[
            {"id": name, "progresso_realizado": case[0], **common_fields}
            for name, case in cases.items()
        ],
        planos_entregas_entregas_progressos=[*entries, *entries[::2], deleted_entry],
    )
    expected = [(name, "U", *metrics, name) for name, (_, _, metrics) in cases.items()]
    assert_same_rows(
        follow_up.progress_reconciliation(tables, DEFAULT_PARAMS).collect(), expected
    )


def test_work_plan_gaps_ignore_weekends_and_holidays(tables_of):
    def make_plan(user_id, start_date, end_date, **overrides):
        return {
            "usuario_id": user_id,
            "data_inicio": start_date,
            "data_fim": end_date,
            **overrides,
        }

    tables = tables_of(
        usuarios=[{"id": "ana", "situacao_funcional": "ATIVO"}, {"id": "rui"}, DELETED],
        planos_trabalhos=[
            make_plan("ana", "2025-01-06", "2025-04-18"),
            make_plan("ana", "2025-04-22", "2025-04-29"),
            make_plan("ana", "2025-05-06", "2025-12-23"),
            make_plan("ana", "2025-06-01", "2025-06-30"),
            make_plan("rui", "2025-01-01", "2025-12-31", **DELETED),
            make_plan("rui", "2025-12-31", "2025-01-01"),
        ],
    )
    assert_same_rows(
        follow_up.work_plan_gaps(tables, DEFAULT_PARAMS).collect(),
        [
            ("ana", "ATIVO", date(2025, 1, 2), date(2025, 1, 3), 2, "Inicial"),
            ("ana", "ATIVO", date(2025, 4, 30), date(2025, 5, 5), 3, "Entre planos"),
            ("ana", "ATIVO", date(2025, 12, 24), date(2025, 12, 31), 5, "Final"),
            ("rui", None, date(2025, 1, 2), date(2025, 12, 31), 256, "Sem plano"),
        ],
    )


def test_grade_trend_flags_leniency_when_top_share_rises_but_mean_does_not(tables_of):
    # Each case pairs the grades per half-year with the expected totals, means, and shares of
    # inadequate and exceptional grades.
    cases = {
        "Melhora genuina": (("23", "35"), (2, 2, 2.5, 4, 50, 0, 0, 50)),
        "Possivel leniencia": (("34", "25"), (2, 2, 3.5, 3.5, 0, 50, 0, 50)),
        "Sem alta": (("15?", "455444"), (3, 6, 3, 4.33, 0, 0, 33.33, 33.33)),
        "Sem comparacao": (("", "5"), (0, 1, None, 5, None, 0, None, 100)),
    }
    periods = half_years(DEFAULT_PARAMS.period)
    plans = {
        f"{unit} {period.label}": (unit, period, period_grades)
        for unit, (grades, _) in cases.items()
        for period, period_grades in zip(periods, grades)
    }
    tables = tables_of(
        unidades=make_units(*cases),
        planos_trabalhos=[
            {
                "id": plan_id,
                "unidade_id": unit,
                "data_inicio": period.start,
                "data_fim": period.end,
            }
            for plan_id, (unit, period, _) in plans.items()
        ],
        planos_trabalhos_consolidacoes=[
            {"id": plan_id, "plano_trabalho_id": plan_id} for plan_id in plans
        ],
        tipos_avaliacoes_notas=[{"id": grade, "nota": grade} for grade in "12345?"],
        avaliacoes=[
            {"plano_trabalho_consolidacao_id": plan_id, "tipo_avaliacao_nota_id": grade}
            for plan_id, (_, _, period_grades) in plans.items()
            for grade in period_grades
        ],
    )
    expected = [
        (unit, f"Unit {unit}", *metrics, unit) for unit, (_, metrics) in cases.items()
    ]
    assert_same_rows(grade_trend(tables, DEFAULT_PARAMS, *periods).collect(), expected)
