"""Quarantine tests: boundary cases for each defect, cascading to child rows, and stored output."""

import pytest

from plangauge import Tables
from plangauge.jobs.quarantine import (
    VALIDATED_TABLES,
    QUARANTINE_TABLE,
    validate_split,
    filter_to_released,
    quarantine_records,
)
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows
from tests.sample_data import DELETED, make_full_year_row, write_tables

VALID_ROWS = {
    "planos_entregas": make_full_year_row(unidade_id="owner"),
    "planos_entregas_entregas": {
        "plano_entrega_id": "sound",
        "unidade_id": "executor",
        "descricao": "Report",
        "progresso_esperado": "0.01",
    },
    "planos_trabalhos": make_full_year_row(unidade_id="staff", usuario_id="ana"),
    "planos_trabalhos_entregas": {
        "plano_trabalho_id": "sound",
        "plano_entrega_entrega_id": "sound",
        "forca_trabalho": 100,
    },
}
# Keyed by table and row id: (overrides to the valid row, expected defects, unit to notify).
CASES = {
    "planos_entregas": {
        "sound": ({}, "", None),
        "one day": (
            {"data_inicio": "2025-01-01 18:00", "data_fim": "2025-01-01"},
            "",
            None,
        ),
        "reversed": ({"data_fim": "2024-12-31 23:59:59"}, "vigencia", "owner"),
        "lost": (
            {"unidade_id": "unknown", "data_inicio": None},
            "unidade vigencia",
            "unknown",
        ),
        "deleted": (DELETED, "", None),
    },
    "planos_entregas_entregas": {
        "sound": ({}, "", None),
        "tab": ({"descricao": None, "descricao_entrega": "\t"}, "", None),
        "blank": ({"descricao": "  ", "progresso_esperado": 0}, "nome meta", "owner"),
        "of held": ({"plano_entrega_id": "lost"}, "plano", "unknown"),
        "of deleted": ({"plano_entrega_id": "deleted"}, "plano", "owner"),
        "orphan": (
            {"plano_entrega_id": None, "progresso_esperado": None},
            "plano meta",
            None,
        ),
        "deleted": ({**DELETED, "progresso_esperado": -1}, "", None),
    },
    "planos_trabalhos": {
        "sound": ({}, "", None),
        "nobody": ({"usuario_id": "unknown"}, "servidor", "staff"),
        "empty": (
            dict.fromkeys(VALID_ROWS["planos_trabalhos"]),
            "unidade vigencia servidor",
            None,
        ),
    },
    "planos_trabalhos_entregas": {
        "sound": ({}, "", None),
        "repeated": ({}, "", None),
        "too much": ({"forca_trabalho": "100.01"}, "forca", "staff"),
        "of held": (
            {"plano_trabalho_id": "nobody", "forca_trabalho": 0},
            "plano forca",
            "staff",
        ),
        "to held": ({"plano_entrega_entrega_id": "of held"}, "entrega", "staff"),
        "to deleted": ({"plano_entrega_entrega_id": "deleted"}, "entrega", "staff"),
        "empty": (
            dict.fromkeys(VALID_ROWS["planos_trabalhos_entregas"]),
            "plano entrega forca",
            None,
        ),
    },
}
DEFECTS = [
    (name, row_id, defect, unit)
    for name, cases in CASES.items()
    for row_id, (_, defects, unit) in cases.items()
    for defect in defects.split()
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows_by_table = {
        name: [
            {"id": row_id, **VALID_ROWS[name], **case[0]}
            for row_id, case in cases.items()
        ]
        for name, cases in CASES.items()
    }
    rows_by_table["unidades"] = [{"id": "owner"}, {"id": "staff", **DELETED}]
    rows_by_table["usuarios"] = [{"id": "ana", **DELETED}]
    return Tables.read(
        spark, write_tables(tmp_path_factory.mktemp("rows"), **rows_by_table)
    )


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory):
    """Return a store where the job ran after one committed run and one killed mid-write."""
    store_dir = tmp_path_factory.mktemp("store")
    output_store = Store(spark, str(store_dir))
    with output_store.change() as draft:
        draft.replace_all({name: tables[name] for name in VALIDATED_TABLES})
    tables.links.write.parquet(
        str(store_dir / "v00000002-killed" / f"{QUARANTINE_TABLE}.parquet")
    )
    quarantine_records(output_store, tables)
    return output_store


def test_each_defect_is_reported_once_with_its_unit(store):
    assert_same_rows(store.latest().read(QUARANTINE_TABLE).collect(), DEFECTS)


@pytest.mark.parametrize("name", VALIDATED_TABLES)
def test_valid_active_rows_are_released_unchanged(tables, store, name):
    active_rows = (row for row in tables[name].collect() if not row.deleted_at)
    expected = [row for row in active_rows if not CASES[name][row.id][1]]
    assert_same_rows(filter_to_released(tables, store)[name].collect(), expected)


def test_split_that_drops_or_duplicates_rows_is_not_committed(tables, store):
    version_before = store.latest().number
    with pytest.raises(
        SourceError, match="once: 2 of planos_entregas, 2 of planos_trabalhos$"
    ):
        with store.change() as draft:
            draft.replace("planos_entregas", tables.delivery_plans.limit(0))
            draft.replace("planos_trabalhos", tables.work_plans)
            validate_split(tables, draft)
    assert store.latest().number == version_before
