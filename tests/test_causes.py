"""Tests for the root-cause audits of anomalous metrics, using hand-calculated results."""

from datetime import date

import pytest

from plangauge.audits import causes
from plangauge.audits.consistency import execution_consistency
from plangauge.audits.listings import catalog_usage
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows
from tests.sample_data import (
    DELETED,
    make_link,
    make_units,
    make_one_week_plan,
    make_full_year_row,
)


def make_delivery(
    delivery_id, plan_id="p", deadline="2025-06-30", target=100, progress=0
):
    progress_fields = {"progresso_esperado": target, "progresso_realizado": progress}
    return {
        "id": delivery_id,
        "plano_entrega_id": plan_id,
        "data_fim": deadline,
        **progress_fields,
    }


def test_allocation_causes_splits_hours_into_four_components(tables_of):
    unit_by_plan = {
        "messy": "A",
        "unlinked": "A",
        "emptied": "A",
        "full": "B",
        "just over": "B",
    }
    tables = tables_of(
        unidades=make_units("A", "B"),
        planos_trabalhos=[
            make_one_week_plan(plan_id, unit) for plan_id, unit in unit_by_plan.items()
        ],
        planos_trabalhos_entregas=[
            make_link("messy", "x", 90, **DELETED),
            make_link("messy", "x", 70),
            make_link("messy", "x", 20),
            make_link("messy", "x", None),
            make_link("messy", "y", 40),
            make_link("messy", None, 99),
            make_link("emptied", "x", 10, **DELETED),
            make_link("full", "x", 100),
            make_link("just over", "x", "100.05"),
        ],
    )
    assert_same_rows(
        causes.allocation_causes(tables, DEFAULT_PARAMS).collect(),
        [
            ("A", 120, 92, 40, 8, 4, 40, 80, 76.67, 33.33),
            ("B", 80, 80.02, 0, 0, 0.02, 80, 0, 100.03, 100),
        ],
    )


def test_merged_delivery_names_are_classified_by_cause(tables_of):
    deliveries = {
        "blank": (" ", "p", 1),
        "first": ("Report", "p", 10),
        "again": (" Report ", "p", 30),
        "earlier": ("Census", "p", 5),
        "later": ("Census", "q", 15),
        "planless": ("Census", None, 5),
        "alone": ("report", "p", 20),
    }
    tables = tables_of(
        unidades=make_units("A", "B"),
        planos_trabalhos=[make_one_week_plan("a", "A"), make_one_week_plan("b", "B")],
        planos_entregas_entregas=[
            {"id": delivery_id, "descricao": description, "plano_entrega_id": plan_id}
            for delivery_id, (description, plan_id, _) in deliveries.items()
        ],
        planos_trabalhos_entregas=[
            *(
                make_link("a", delivery_id, share)
                for delivery_id, (_, _, share) in deliveries.items()
            ),
            make_link("a", "missing", 4),
            make_link("b", "first", 50),
            make_link("b", "first", 50),
        ],
    )
    assert_same_rows(
        causes.merged_delivery_names(tables, DEFAULT_PARAMS).collect(),
        [
            ("A", "N.I.", 2, 2, 5, 4, "Sem nome"),
            ("A", "Report", 2, 16, 40, 30, "Repetida no plano"),
            ("A", "Census", 3, 10, 25, 15, "Recorrente"),
        ],
    )


def test_deadline_mismatches_explain_count_differences(tables_of):
    tables = tables_of(
        unidades=make_units("A"),
        planos_entregas=[
            make_full_year_row(id="p", unidade_id="A"),
            make_full_year_row(id="undated", unidade_id="A", data_fim=None),
            make_full_year_row(id="next", unidade_id="A", data_inicio="2026-01-01"),
        ],
        planos_entregas_entregas=[
            make_delivery("first day", deadline="2025-01-01"),
            make_delivery("last day", deadline="2025-12-31 23:59:59"),
            make_delivery("early", deadline="2024-12-31 23:59:59"),
            make_delivery("late", deadline="2026-01-01"),
            make_delivery("open", deadline=None),
            make_delivery("no target", deadline=None, target=0),
            make_delivery("adrift", "undated"),
            make_delivery("ahead", "next"),
            make_delivery("neither", "next", deadline=None),
        ],
    )
    mismatches_df = causes.deadline_mismatches(tables, DEFAULT_PARAMS).select(
        "id_entrega", "motivo"
    )
    assert dict(mismatches_df.collect()) == {
        "early": "Prazo anterior",
        "late": "Prazo posterior",
        "open": "Sem prazo",
        "adrift": "Plano fora do periodo",
        "ahead": "Plano fora do periodo",
    }
    counts = execution_consistency(tables, DEFAULT_PARAMS).first()
    assert (
        counts.ciclo_i02 - counts.vence_i02,
        counts.linhas_i03 - counts.vence_i02,
    ) == (3, 2)


def test_status_threshold_reclassifies_only_partially_complete_deliveries(tables_of):
    progress_values = ("0", "0.01", "69.99", "70", "79.99", "80", "100", "120")
    tables = tables_of(
        unidades=make_units("A"),
        planos_entregas=[make_full_year_row(id="p", unidade_id="A")],
        planos_entregas_entregas=[
            make_delivery(value, progress=value) for value in progress_values
        ],
    )
    assert causes.status_sensitivity(
        tables, DEFAULT_PARAMS, (80, 0, 70, 80)
    ).collect() == [
        ("A", 8, 0, 5, 0, 2, 25),
        ("A", 8, 70, 3, 2, 0, 0),
        ("A", 8, 80, 1, 4, 2, 25),
    ]
    with pytest.raises(ValueError, match="at least one threshold"):
        causes.status_sensitivity(tables, DEFAULT_PARAMS, ())


def test_catalog_usage_reports_used_and_unused_entries(tables_of):
    regimes_table = "tipos_modalidades"
    types_table = "tipos_avaliacoes"
    tables = tables_of(
        tipos_modalidades=[
            {"id": "1", "nome": "Remoto"},
            {"id": "2", "nome": "Remoto", **DELETED},
            {"id": "3", "nome": "remoto"},
        ],
        tipos_avaliacoes=[{"id": "1", "nome": "Remoto", **DELETED}, {"id": "4"}],
        planos_trabalhos=[
            {"tipo_modalidade_id": "1", "created_at": "2024-03-01 23:59:59"},
            {"tipo_modalidade_id": "1", "created_at": "2025-02-01"},
            {"tipo_modalidade_id": "2"},
            {"tipo_modalidade_id": "3", **DELETED},
            {"tipo_modalidade_id": "unknown"},
        ],
        avaliacoes=[{"tipo_avaliacao_id": "4"}],
    )
    assert_same_rows(
        catalog_usage(tables).collect(),
        [
            (
                regimes_table,
                "1",
                "Remoto",
                2,
                date(2024, 3, 1),
                date(2025, 2, 1),
                1,
                "Em uso",
            ),
            (regimes_table, "2", "Remoto", 1, None, None, 1, "Excluido em uso"),
            (regimes_table, "3", "remoto", 0, None, None, 0, "Sem uso"),
            (types_table, "1", "Remoto", 0, None, None, 0, "Excluido"),
            (types_table, "4", None, 1, None, None, 0, "Em uso"),
        ],
    )
