"""Audits of referential integrity and of how deliveries are attributed to units and people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, posexplode

from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import (
    get_cycle_deliveries,
    delivery_plans,
    get_active_deliveries,
    with_plan,
)
from plangauge.plans.scope import apply_unit_filter, with_unit
from plangauge.plans.work import staffed_plans, with_links
from plangauge.sources.schemas import FOREIGN_KEYS, ForeignKey
from plangauge.sources.tables import Tables

# SQL predicate for each output count; ``excluido`` is null when the id is not in the target table.
_COUNT_CONDITIONS = {
    "total": "true",
    "nulos": "id IS NULL",
    "orfaos": "id IS NOT NULL AND excluido IS NULL",
    "para_excluidos": "excluido",
}


def broken_references(tables: Tables) -> DataFrame:
    """Count nulls, orphans and references to soft-deleted rows for every foreign key.

    These silently drop rows from the indicators or leave their names blank. Foreign keys are
    unioned with the target ids and aggregated by id, which takes one shuffle and no join.
    """
    keys_by_target: dict[str, list[ForeignKey]] = {}
    for key in FOREIGN_KEYS:
        keys_by_target.setdefault(key.target, []).append(key)
    return union_by_name(
        _audit_foreign_keys(target, keys, tables)
        for target, keys in keys_by_target.items()
    )


def owner_versus_executor(tables: Tables, params: Params) -> DataFrame:
    """Count the cycle's deliveries that each unit owns, executes, or both.

    Execution indicators attribute deliveries to the owner. This shows the impact on each unit.
    """
    plans = delivery_plans(tables, params)
    unit_roles = with_plan(get_active_deliveries(tables, params), plans).select(
        posexplode(array("unidade_id", "unidade_executora_id")).alias(
            "papel", "unidade"
        ),
        (col("unidade_id") == col("unidade_executora_id")).alias("mesma"),
    )
    is_owner = col("papel") == 0
    counts = unit_roles.groupBy(col("unidade").alias("unidade_id")).agg(
        count_if(is_owner).alias("como_dona"),
        count_if(~is_owner).alias("como_executora"),
        count_if(is_owner & col("mesma")).alias("em_ambos"),
    )
    return apply_unit_filter(with_unit(counts, tables, required=True), params).select(
        "unidade_id", "unidade_sigla", "como_dona", "como_executora", "em_ambos"
    )


def unstaffed_deliveries(tables: Tables, params: Params) -> DataFrame:
    """List the cycle's deliveries with no linked person, which all workload indicators omit."""
    staffed_ids = (
        with_links(staffed_plans(tables, params), tables)
        .select("id_entrega")
        .distinct()
    )
    unstaffed = get_cycle_deliveries(tables, params).join(
        staffed_ids, "id_entrega", "left_anti"
    )
    return unstaffed.select(
        "id_entrega", "unidade_sigla", "nome_entrega", col("prazo").cast("date")
    )


def _audit_foreign_keys(
    target: str, keys: Sequence[ForeignKey], tables: Tables
) -> DataFrame:
    """Return one row of integrity counts per foreign key that references the ``target`` table."""
    is_deleted_sql = (
        "deleted_at IS NOT NULL" if "deleted_at" in tables[target].columns else "false"
    )
    target_ids = tables[target].selectExpr("id", f"{is_deleted_sql} AS excluido")
    references = (
        tables[key.table].selectExpr(f"{key.column} AS id", f"true AS uso_{index}")
        for index, key in enumerate(keys)
    )
    count_exprs = (
        expr(f"count(uso_{index}) AS uso_{index}") for index in range(len(keys))
    )
    counts_by_id = (
        union_by_name([target_ids, *references])
        .groupBy("id")
        .agg(F.max("excluido").alias("excluido"), *count_exprs)
    )

    def build_summary_struct(index: int, key: ForeignKey) -> str:
        sum_exprs = (
            f"coalesce(sum(uso_{index}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        )
        return f"struct('{key.table}' AS tabela, '{key.column}' AS coluna, {', '.join(sum_exprs)})"

    structs_sql = ", ".join(
        build_summary_struct(index, key) for index, key in enumerate(keys)
    )
    return counts_by_id.selectExpr(f"array({structs_sql}) AS relacoes").select(
        inline("relacoes")
    )
