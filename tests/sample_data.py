"""Small source tables for tests. All names and text values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plangauge.sources.schemas import (
    AMOUNT,
    CALENDAR_SCHEMAS,
    FOREIGN_KEYS,
    TIMESTAMP,
    SCHEMAS,
)

# Synthetic strings designed to expose trimming, quoting and escaping bugs.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "   ",
    "\t",
    "\n",
    "\r",
    "a\r\nb",
    " padded ",
    "\u00a0",
    "NULL",
    "null",
    "N.I.",
    '"',
    '""',
    "'",
    "''",
    "\\",
    "\\n",
    '\\"',
    "ends in \\",
    "\\/",
    "100\\%",
    'say "hi", then; go',
    "'),('",
    "');",
    "-- no comment /* nor this */",
    "#first",
    "\ufeffmarked",
    "nul\x00inside",
    "\x1a\x08",
    "line\u2028separator\x85",
    "Relatório 🚚",
    "Relato\u0301rio",
    "long, 'quoted' \\ text\n" * 2000,
)

DELETED = {"deleted_at": "2025-06-01"}

_TIMESTAMPS = (
    "2023-11-05 00:00:00",
    "2024-04-30 23:59:59",
    "2024-07-01 00:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-02-15 08:00:00",
    "2025-02-16 00:00:00",
    "2025-04-18 12:00:00",
    "2025-04-30 23:59:59",
    "2025-05-01 00:00:00",
    "2025-06-30 23:59:59",
    "2025-07-01 00:00:00",
    "2025-09-07 00:30:00",
    "2025-12-31 23:59:59",
    "2026-01-01 00:00:00",
    "2099-12-31 00:00:00",
)
_AMOUNTS = (
    "0",
    "-5",
    "0.01",
    "0.07",
    "3",
    "33.33",
    "50",
    "99.99",
    "100",
    "100.01",
    "999.99",
)
_SPELLINGS = ("CENTRAL", "central ", " CENTRAL", "SEÇ", "SEC", "sec\u0327")
_SIGLAS = (*_SPELLINGS, "N.I.", "", "POS-B", *"ACD")
_REGIMES = (
    "Remoto",
    "REMOTO ",
    "Híbrido",
    "hibrido",
    "Presencial",
    "Presencial",
    None,
    "N.I.",
)
_LABELS = (
    '"Não executado"',
    '"N\\u00e3o executado"',
    '"\\"Inadequado\\""',
    "Adequado",
    "3",
    '"4"',
    '"Excepcional"',
    "5",
    '"adequado"',
    "'Adequado'",
    "7",
    None,
)
_ROW_COUNTS = {
    "unidades": 24,
    "usuarios": 30,
    "tipos_modalidades": len(_REGIMES),
    "planos_entregas": 60,
    "planos_entregas_entregas": 240,
    "planos_entregas_entregas_progressos": 600,
    "planos_trabalhos": 200,
    "planos_trabalhos_entregas": 900,
    "planos_trabalhos_consolidacoes": 300,
    "avaliacoes": 1200,
    "tipos_avaliacoes": 4,
    "tipos_avaliacoes_notas": len(_LABELS),
}


def write_tables(directory: Path, **rows: Sequence[dict]) -> str:
    """Write all source tables to a directory; unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, rows.pop(name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(directory)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(make_typed_rows(table, rows), schema), path)


def make_typed_rows(table: str, rows: Sequence[dict]) -> list[dict]:
    """Fill in missing columns, generate missing IDs, and parse timestamps and amounts."""
    converters = {TIMESTAMP: datetime.fromisoformat, AMOUNT: Decimal}

    def conform_to_schema(index: int, row: dict) -> dict:
        assert set(row) <= set(SCHEMAS[table].names), f"unknown columns in {row}"
        default_id = index if table in CALENDAR_SCHEMAS else f"{index:04d}"
        values = {
            name: default_id if name == "id" else None for name in SCHEMAS[table].names
        } | row
        for field in SCHEMAS[table]:
            if values[field.name] is not None and field.dataType in converters:
                values[field.name] = converters[field.dataType](str(values[field.name]))
        return values

    return [conform_to_schema(index, row) for index, row in enumerate(rows)]


def make_full_year_row(**overrides: object) -> dict:
    """Build a plan or delivery row that spans all of 2025 unless its dates are overridden."""
    return {"data_inicio": "2025-01-01", "data_fim": "2025-12-31", **overrides}


def make_one_week_plan(
    name: str, unit_id: str | None, user_id: str | None = None, **overrides: object
) -> dict:
    """Build a work plan row covering five business days (40 hours)."""
    date_range = {"data_inicio": "2025-03-10", "data_fim": "2025-03-16"}
    return {
        "id": name,
        "unidade_id": unit_id,
        "usuario_id": user_id,
        **date_range,
        **overrides,
    }


def make_link(
    plan: str, delivery_id: str | None, allocation_pct: object, **overrides: object
) -> dict:
    """Build a link row that allocates a percentage of a work plan's time to a delivery."""
    foreign_keys = {"plano_trabalho_id": plan, "plano_entrega_entrega_id": delivery_id}
    return {**foreign_keys, "forca_trabalho": allocation_pct, **overrides}


def make_units(*siglas: str) -> list[dict]:
    """Build unit rows that use their sigla (acronym) as the ID."""
    return [{"id": sigla, "sigla": sigla, "nome": f"Unit {sigla}"} for sigla in siglas]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from a small set of boundary values to produce many ties and duplicates.

    Any column except the ID may be null, foreign keys may be orphaned or cyclic, and plans may end
    before they start. Foreign keys are skewed: a third of each table's references point to one row.
    """
    rng = random.Random(seed)
    fk_targets = {key.column: key.target for key in FOREIGN_KEYS}

    def generate_value(table: str, column: str, index: int) -> object:
        data_type = SCHEMAS[table][column].dataType
        if column == "id":
            return f"{index:04d}"
        if (table, column) == ("tipos_modalidades", "nome") or column == "nota":
            return (_LABELS if column == "nota" else _REGIMES)[index]
        if rng.random() < (0.88 if column == "deleted_at" else 0.08):
            return None
        if column in fk_targets:
            target_id = rng.randrange(_ROW_COUNTS[fk_targets[column]] + 2)
            return f"{0 if rng.random() < 1 / 3 else target_id:04d}"
        if column == "sigla":
            return _SIGLAS[index % len(_SIGLAS)]
        if data_type == TIMESTAMP:
            selector = {"data_inicio": min, "data_fim": max}.get(column, rng.choice)
            return selector(rng.choices(_TIMESTAMPS, k=2))
        column_choices = {
            "numero": [index],
            "homologado": [True, False],
            "matricula": "ABCDEFGH ",
        }
        return rng.choice(
            _AMOUNTS
            if data_type == AMOUNT
            else column_choices.get(column, EDGE_CASE_STRINGS)
        )

    def generate_row(table: str, index: int) -> dict:
        return {
            column: generate_value(table, column, index)
            for column in SCHEMAS[table].names
        }

    tables = {
        name: [generate_row(name, n) for n in range(count)]
        for name, count in _ROW_COUNTS.items()
    }
    progress_rows = tables["planos_entregas_entregas_progressos"]
    progress_rows += rng.choices(progress_rows, k=60) + progress_rows[:1] * 300
    return tables | _make_edge_case_calendars(rng)


def _make_edge_case_calendars(rng: random.Random) -> dict[str, list[dict]]:
    """Generate calendars with null states, unknown cities and overlapping or inapplicable holidays."""
    cities = (None, *range(7))
    states = (None, "AA", "BB", "aa")
    holiday_choices = {
        "data_feriado": (
            None,
            "2024-02-29",
            "2020-03-03 10:00",
            "2025-03-03",
            *_TIMESTAMPS,
        ),
        "feriado_movel": (None, True, False),
        "abrangencia": (None, "NACIONAL", "nacional", *["ESTADUAL", "MUNICIPAL"] * 5),
        "uf": states,
        "cidade_id": cities,
        "deleted_at": (*[None] * 5, "2025-01-01"),
    }
    return {
        "cidades": [{"uf": states[index % 4]} for index in range(6)],
        "unidades_cidades": [
            {"unidade_id": f"{index:04d}", "cidade_id": rng.choice(cities)}
            for index in (*range(20), 25)
        ],
        "feriados": [
            {name: rng.choice(values) for name, values in holiday_choices.items()}
            for _ in range(70)
        ],
    }
