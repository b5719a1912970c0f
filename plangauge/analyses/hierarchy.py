"""Paths and rollups over the parent-child hierarchies of units and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, when

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.text import fill_missing_text
from plangauge.operators.hierarchy import sum_subtrees, resolve_roots
from plangauge.operators.joins import roll_up, sum_by
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import (
    DELIVERY_PLAN_KEY,
    delivery_plans,
    is_complete,
    is_eligible,
    get_active_deliveries,
)
from plangauge.plans.hours import compute_delivery_effort, effort_to_hours
from plangauge.plans.scope import apply_unit_filter, whole_organisation, with_unit
from plangauge.plans.work import staffed_plans
from plangauge.sources.tables import Tables

_DELIVERY_COUNTS = ("total_no_ciclo", "total_concluidas")


def unit_paths(tables: Tables) -> DataFrame:
    """Return each unit's root, depth and sigla path, or nulls for units in or below a cycle."""
    nodes = tables.units.select(
        "id",
        col("unidade_pai_id").alias("parent"),
        concat(fill_missing_text("sigla"), lit("/")).alias("label"),
    )
    return resolve_roots(nodes).select(
        col("id").alias("unidade_id"),
        col("root").alias("raiz_id"),
        col("depth").alias("nivel"),
        concat(lit("/"), "path").alias("caminho"),
        col("root").isNull().alias("em_ciclo"),
    )


def unit_rollup(tables: Tables, params: Params) -> DataFrame:
    """Compute the headcount and completion rate of each unit, including all its descendants.

    Deliveries and people are pre-aggregated per unit, and only the counts are rolled up. The few
    people who work in multiple units are propagated by id instead, so they count once per subtree.
    """
    nodes = tables.units.selectExpr("id", "unidade_pai_id AS parent")
    single_unit_counts, multi_unit_staff = _count_staff_per_unit(tables, params)
    unit_metric_dfs = [
        tables.units.selectExpr("id AS unidade_id", "1 AS total_unidades"),
        _count_deliveries_per_unit(tables, params),
        single_unit_counts,
        multi_unit_staff.withColumnRenamed("id_servidor", "member"),
    ]
    count_columns = ["total_unidades", "total_servidores", *_DELIVERY_COUNTS]
    totals = sum_subtrees(
        nodes,
        union_by_name(unit_metric_dfs).withColumnRenamed("unidade_id", "id"),
        count_columns,
    )
    totals = totals.withColumn("total_servidores", expr("total_servidores + members"))
    unit_totals = with_unit(
        totals.withColumnRenamed("id", "unidade_id"), tables, required=True
    )
    rate = percentage("total_concluidas", "total_no_ciclo").alias(
        "taxa_cumprimento_perc"
    )
    return apply_unit_filter(unit_totals, params).select(
        "unidade_id", "unidade_sigla", *count_columns, rate
    )


@whole_organisation
def cascade_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute each root delivery's own hours and its total hours including all descendants."""
    nodes = tables.deliveries.selectExpr("id", "entrega_pai_id AS parent")
    effort = compute_delivery_effort(tables, params).withColumnRenamed(
        "id_entrega", "id"
    )
    root_effort = when(col("depth") == 0, col("esforco")).otherwise(0)
    return (
        resolve_roots(nodes)
        .filter(col("root").isNotNull())
        .join(effort, "id", "left")
        .fillna(0, "esforco")
        .groupBy(col("root").alias("id_entrega"))
        .agg(
            count("*").alias("total_entregas"),
            F.max("depth").alias("profundidade"),
            round_half_up(effort_to_hours(F.sum(root_effort), params)).alias(
                "horas_proprias"
            ),
            round_half_up(effort_to_hours(F.sum("esforco"), params)).alias(
                "horas_cascata"
            ),
        )
    )


def _count_staff_per_unit(
    tables: Tables, params: Params
) -> tuple[DataFrame, DataFrame]:
    """Return per-unit counts of single-unit staff, and (unit, person) rows for multi-unit staff."""
    plans = staffed_plans(tables, params).filter("unidade_id IS NOT NULL")
    memberships = plans.select("unidade_id", "id_servidor").distinct()
    multi_unit_staff = memberships.groupBy("id_servidor").count().filter("count > 1")
    single_unit_staff = memberships.join(
        multi_unit_staff, "id_servidor", "left_anti"
    ).groupBy("unidade_id")
    single_unit_counts = single_unit_staff.agg(count("*").alias("total_servidores"))
    return single_unit_counts, memberships.join(
        multi_unit_staff, "id_servidor", "left_semi"
    )


def _count_deliveries_per_unit(tables: Tables, params: Params) -> DataFrame:
    eligible = get_active_deliveries(tables, params).filter(is_eligible())
    counts = eligible.select(DELIVERY_PLAN_KEY, lit(1), is_complete().cast("int"))
    plans = delivery_plans(tables, params).select(DELIVERY_PLAN_KEY, "unidade_id")
    counts_with_unit = roll_up(
        counts.toDF(DELIVERY_PLAN_KEY, *_DELIVERY_COUNTS),
        plans,
        DELIVERY_PLAN_KEY,
        _DELIVERY_COUNTS,
    )
    return sum_by(counts_with_unit, ["unidade_id"], _DELIVERY_COUNTS)
