"""Work plans and their joins to people, units, work regimes and deliveries.

Plans are never filtered by status. Soft-deleted, duplicate and orphaned delivery links are all
included; see ``Tables.without_deleted`` for stricter filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from plangauge.functions.periods import overlaps
from plangauge.functions.text import MISSING_LABEL
from plangauge.operators.joins import join_hot, join_parents, lookup
from plangauge.operators.periods import explode_periods, period_key
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.scope import (
    NAME_RANK_COLUMN,
    UNIT_COLUMNS,
    apply_unit_filter,
    apply_soft_delete_filter,
    with_name_rank,
    with_unit,
)
from plangauge.sources.tables import Tables, exclude_deleted

PLAN_ID_COLUMN = "plano_trabalho_id"


def get_active_plans(tables: Tables) -> DataFrame:
    """Return all work plans that are not soft-deleted, regardless of date."""
    return _select_plan_columns(exclude_deleted(tables.work_plans))


def get_plans_in_period(tables: Tables, params: Params) -> DataFrame:
    """Return the work plans that overlap the period."""
    return _select_plan_columns(
        apply_soft_delete_filter(tables.work_plans, params).filter(
            overlaps(params.period)
        )
    )


def staffed_plans(tables: Tables, params: Params) -> DataFrame:
    """Return the work plans in the period that are assigned to a person."""
    return get_plans_in_period(tables, params).filter("id_servidor IS NOT NULL")


def join_selected_units(plans: DataFrame, tables: Tables, params: Params) -> DataFrame:
    """Add the unit's sigla and name to each plan and filter to the selected units."""
    return apply_unit_filter(with_unit(plans, tables, spread_by=PLAN_ID_COLUMN), params)


def with_regime(plans: DataFrame, tables: Tables) -> DataFrame:
    """Add the regime name as ``modalidade``, defaulting to ``N.I.`` if null or unmatched."""
    regimes = tables.regimes.selectExpr(
        "id AS tipo_modalidade_id", "nome AS modalidade"
    )
    joined = lookup(
        plans, regimes, "tipo_modalidade_id", "left", spread_by=PLAN_ID_COLUMN
    )
    return joined.fillna(MISSING_LABEL, "modalidade")


def with_person_name(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``nome_servidor``, defaulting to ``N.I.`` if null or unmatched."""
    people = tables.people.selectExpr("id AS id_servidor", "nome AS nome_servidor")
    return df.join(people, "id_servidor", "left").fillna(MISSING_LABEL, "nome_servidor")


def get_delivery_links(tables: Tables, *extra_exprs: str) -> DataFrame:
    """Return links with a non-null delivery ID, adding any SQL expressions over source columns."""
    links = tables.links.selectExpr(
        PLAN_ID_COLUMN,
        "plano_entrega_entrega_id AS id_entrega",
        "forca_trabalho",
        *extra_exprs,
    )
    return links.filter("id_entrega IS NOT NULL")


def with_links(
    plans: DataFrame, tables: Tables, keep_unlinked: bool = False
) -> DataFrame:
    """Join plans to their delivery links, returning one row per link.

    With ``keep_unlinked``, every plan also gets one row with a null delivery. This uses a union
    because an outer join could not split the skewed partition of a plan with very many links.
    """
    linked = join_parents(get_delivery_links(tables), plans, PLAN_ID_COLUMN)
    return union_by_name([linked, plans]) if keep_unlinked else linked


def with_delivery_facts(
    df: DataFrame, facts: DataFrame, tables: Tables, spread_by: str
) -> DataFrame:
    """Left join link-derived rows to narrow facts (one row per delivery), splitting hot keys."""
    join_options = {
        "spread_by": spread_by,
        "hot_in": get_delivery_links(tables),
        "short_values": True,
    }
    return join_hot(df, facts, "id_entrega", "left", **join_options)


def get_unit_links(
    tables: Tables, params: Params, keep_unlinked: bool = False
) -> DataFrame:
    """Apply ``with_links`` to the selected units' plans in the period, for workload and hours."""
    plans = apply_unit_filter(
        with_name_rank(get_plans_in_period(tables, params), tables, PLAN_ID_COLUMN),
        params,
    )
    return with_links(plans, tables, keep_unlinked).select(
        *UNIT_COLUMNS,
        NAME_RANK_COLUMN,
        "id_servidor",
        "id_entrega",
        "forca_trabalho",
        "data_inicio",
        "data_fim",
    )


def unit_assignments(
    tables: Tables, params: Params, keep_unlinked: bool = False
) -> DataFrame:
    """Return the distinct (sigla, person, delivery) assignments in each period.

    Each row has the minimum ``NAME_RANK_COLUMN`` of its source plans. Links are repartitioned by
    sigla and person before being exploded by period, so the exploded rows need no shuffle.
    """
    links = get_unit_links(tables, params, keep_unlinked).filter(
        "id_servidor IS NOT NULL"
    )
    if period_key(params):
        links = explode_periods(
            links.repartition("unidade_sigla", "id_servidor"), params
        )
    grouped = links.groupBy(
        *period_key(params), "unidade_sigla", "id_servidor", "id_entrega"
    )
    return grouped.agg(F.min(NAME_RANK_COLUMN).alias(NAME_RANK_COLUMN))


def compute_team_sizes(tables: Tables, params: Params) -> DataFrame:
    """Count the distinct people linked to each delivery in the period, across all units."""
    links = with_links(staffed_plans(tables, params), tables)
    return links.groupBy("id_entrega").agg(
        countDistinct("id_servidor").alias("qtd_servidores")
    )


def _select_plan_columns(plans: DataFrame) -> DataFrame:
    return plans.selectExpr(
        f"id AS {PLAN_ID_COLUMN}",
        "usuario_id AS id_servidor",
        "unidade_id",
        "tipo_modalidade_id",
        "data_inicio",
        "data_fim",
        "deleted_at IS NULL AS plano_ativo",
    )
