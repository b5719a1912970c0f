"""Impact of soft-deleted rows on each unit's metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from plangauge.functions.arithmetic import safe_divide
from plangauge.indicators.regime import regime_share_by_unit
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import get_rated_units
from plangauge.plans.evaluations import (
    TOTAL,
    get_graded_evaluations,
    merge_unit_histograms,
    sum_over_work_plans,
)
from plangauge.plans.hours import effort_to_hours, build_workload_facts
from plangauge.plans.work import PLAN_ID_COLUMN, get_plans_in_period
from plangauge.sources.tables import Tables

_WITHOUT = "valor_ativos"
_WITH = "valor_com_excluidos"


def deleted_rows_effect(tables: Tables, params: Params) -> DataFrame:
    """Compute six metrics per sigla, both excluding and including soft-deleted rows.

    The metrics are headcount summed over regimes (i01), completion rate (i02), attainment score
    (i04), mean load (i05), planned hours (i07) and work-plan evaluations (i09). The active-only
    value is null for a sigla that has only deleted rows. The large tables (links and evaluations)
    are joined once and aggregated for both cases.
    """
    params_by_column = {
        _WITHOUT: replace(params, include_deleted=False),
        _WITH: replace(params, include_deleted=True),
    }
    metric_dfs = [
        _compare_workload_metrics(tables, params_by_column[_WITH]),
        _count_evaluations(tables, params_by_column[_WITH]).withColumn(
            "indicador", lit("i09")
        ),
    ]
    for name, run_params in params_by_column.items():
        headcount_expr = f"stack(1, 'i01', total_servidores) AS (indicador, {name})"
        rates_expr = (
            "stack(2, 'i02', taxa_cumprimento_perc, 'i04', score_atingimento_perc)"
        )
        metric_dfs += [
            regime_share_by_unit(tables, run_params).selectExpr(
                "unidade_sigla", headcount_expr
            ),
            get_rated_units(tables, run_params).selectExpr(
                "unidade_sigla", f"{rates_expr} AS (indicador, {name})"
            ),
        ]
    exact_sums = (
        expr(f"double(sum({name}::DECIMAL(24, 2))) AS {name}")
        for name in params_by_column
    )
    return (
        union_by_name(metric_dfs).groupBy("indicador", "unidade_sigla").agg(*exact_sums)
    )


def _compare_workload_metrics(tables: Tables, params_with_deleted: Params) -> DataFrame:
    def mean_load(condition: Column) -> Column:
        return safe_divide(
            *(F.sum(when(condition, col(name))) for name in ("atribuicao", "servidor"))
        )

    def total_hours(effort_column: str) -> Column:
        return F.sum(
            F.round(effort_to_hours(effort_column, params_with_deleted), 2)
        ).cast("double")

    metrics = {
        "i05": (mean_load(col("ativo")), mean_load(lit(True))),
        "i07": (total_hours("esforco_ativo"), total_hours("esforco")),
    }
    metric_structs = (
        struct(
            lit(code).alias("indicador"),
            active_only.alias(_WITHOUT),
            with_deleted.alias(_WITH),
        )
        for code, (active_only, with_deleted) in metrics.items()
    )
    per_sigla = build_workload_facts(tables, params_with_deleted).groupBy(
        "unidade_sigla"
    )
    aggregated = per_sigla.agg(array(*metric_structs).alias("figuras"))
    return aggregated.select("unidade_sigla", inline("figuras")).filter(
        col(_WITH).isNotNull()
    )


def _count_evaluations(tables: Tables, params_with_deleted: Params) -> DataFrame:
    plans = get_plans_in_period(tables, params_with_deleted).select(
        PLAN_ID_COLUMN, "unidade_id", "plano_ativo"
    )
    evaluations = get_graded_evaluations(tables, params_with_deleted)
    counts = sum_over_work_plans(evaluations, plans, tables, keys=["avaliacao_ativa"])
    keys = ["unidade_sigla", "plano_ativo", "avaliacao_ativa"]
    return merge_unit_histograms(counts, tables, params_with_deleted, keys).select(
        "unidade_sigla",
        when(col("plano_ativo") & col("avaliacao_ativa"), col(TOTAL)).alias(_WITHOUT),
        col(TOTAL).alias(_WITH),
    )
