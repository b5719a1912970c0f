"""Schemas and foreign keys of the source tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
SERIAL = LongType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(5, 2)
AUDIT_COLUMNS = {
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
    "deleted_at": TIMESTAMP,
}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in {"id": TEXT, **columns}.items()]
    )


# Unit locations and their holidays; only required for local calendars.
CALENDAR_SCHEMAS = {
    "cidades": _table(id=SERIAL, nome=TEXT, uf=TEXT),
    "unidades_cidades": StructType().add("unidade_id", TEXT).add("cidade_id", SERIAL),
    "feriados": _table(
        id=SERIAL,
        data_feriado=TIMESTAMP,
        feriado_movel=BooleanType(),
        descricao=TEXT,
        abrangencia=TEXT,
        uf=TEXT,
        cidade_id=SERIAL,
        deleted_at=TIMESTAMP,
    ),
}

SCHEMAS = {
    "unidades": _table(sigla=TEXT, nome=TEXT, unidade_pai_id=TEXT, **AUDIT_COLUMNS),
    "usuarios": _table(
        nome=TEXT, matricula=TEXT, situacao_funcional=TEXT, **AUDIT_COLUMNS
    ),
    "tipos_modalidades": _table(nome=TEXT, descricao=TEXT, deleted_at=TIMESTAMP),
    "planos_entregas": _table(
        numero=SERIAL,
        nome=TEXT,
        status=TEXT,
        unidade_id=TEXT,
        data_inicio=TIMESTAMP,
        data_fim=TIMESTAMP,
        **AUDIT_COLUMNS,
    ),
    "planos_entregas_entregas": _table(
        plano_entrega_id=TEXT,
        unidade_id=TEXT,
        entrega_pai_id=TEXT,
        descricao=TEXT,
        descricao_entrega=TEXT,
        progresso_esperado=AMOUNT,
        progresso_realizado=AMOUNT,
        homologado=BooleanType(),
        data_inicio=TIMESTAMP,
        data_fim=TIMESTAMP,
        **AUDIT_COLUMNS,
    ),
    "planos_entregas_entregas_progressos": _table(
        plano_entrega_entrega_id=TEXT,
        usuario_id=TEXT,
        progresso_realizado=AMOUNT,
        data_progresso=TIMESTAMP,
        created_at=TIMESTAMP,
        deleted_at=TIMESTAMP,
    ),
    "planos_trabalhos": _table(
        numero=SERIAL,
        usuario_id=TEXT,
        unidade_id=TEXT,
        tipo_modalidade_id=TEXT,
        status=TEXT,
        data_inicio=TIMESTAMP,
        data_fim=TIMESTAMP,
        **AUDIT_COLUMNS,
    ),
    "planos_trabalhos_entregas": _table(
        plano_trabalho_id=TEXT,
        plano_entrega_entrega_id=TEXT,
        forca_trabalho=AMOUNT,
        descricao=TEXT,
        **AUDIT_COLUMNS,
    ),
    "planos_trabalhos_consolidacoes": _table(plano_trabalho_id=TEXT, **AUDIT_COLUMNS),
    "avaliacoes": _table(
        plano_trabalho_consolidacao_id=TEXT,
        plano_entrega_id=TEXT,
        tipo_avaliacao_id=TEXT,
        tipo_avaliacao_nota_id=TEXT,
        avaliador_id=TEXT,
        **AUDIT_COLUMNS,
    ),
    "tipos_avaliacoes": _table(nome=TEXT, descricao=TEXT, deleted_at=TIMESTAMP),
    "tipos_avaliacoes_notas": _table(nota=TEXT, descricao=TEXT),
    **CALENDAR_SCHEMAS,
}

# Tables required by the execution and workload indicators.
CORE_TABLES = (
    "unidades",
    "usuarios",
    "planos_entregas",
    "planos_entregas_entregas",
    "planos_trabalhos",
    "planos_trabalhos_entregas",
)

# Tables required to run every indicator and audit: all except progress history and calendars.
SNAPSHOT_TABLES = tuple(
    name
    for name in SCHEMAS
    if name != "planos_entregas_entregas_progressos" and name not in CALENDAR_SCHEMAS
)

# Tables that timestamp every insert, update and delete, and so support incremental refresh.
TABLES_WITH_AUDIT_COLUMNS = tuple(
    name for name, schema in SCHEMAS.items() if set(AUDIT_COLUMNS) <= set(schema.names)
)


class ForeignKey(NamedTuple):
    """A reference from ``table.column`` to ``target.id``. Referential integrity is not enforced."""

    table: str
    column: str
    target: str


_FOREIGN_KEY_TARGETS = {
    "unidade_id": "unidades",
    "unidade_pai_id": "unidades",
    "usuario_id": "usuarios",
    "avaliador_id": "usuarios",
    "tipo_modalidade_id": "tipos_modalidades",
    "plano_entrega_id": "planos_entregas",
    "entrega_pai_id": "planos_entregas_entregas",
    "plano_entrega_entrega_id": "planos_entregas_entregas",
    "plano_trabalho_id": "planos_trabalhos",
    "plano_trabalho_consolidacao_id": "planos_trabalhos_consolidacoes",
    "tipo_avaliacao_id": "tipos_avaliacoes",
    "tipo_avaliacao_nota_id": "tipos_avaliacoes_notas",
}

FOREIGN_KEYS = tuple(
    ForeignKey(table, column, _FOREIGN_KEY_TARGETS[column])
    for table in SNAPSHOT_TABLES
    for column in SCHEMAS[table].names
    if column in _FOREIGN_KEY_TARGETS
)


class SourceError(ValueError):
    """Raised when source data is missing or invalid; the message describes the problem."""


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches against the declared schema; allow extra columns."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {table}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return errors
