"""Summary panel combining indicators from all axes, with one row per unit acronym (sigla)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from plangauge.functions.arithmetic import rounded_difference, percentage, safe_divide
from plangauge.functions.text import MISSING_LABEL
from plangauge.indicators.regime import regime_share_by_unit
from plangauge.indicators.workload import (
    UNIT_MEAN,
    compute_mean_loads,
    compute_person_loads,
)
from plangauge.operators.correlation import compute_correlations
from plangauge.operators.joins import sum_by
from plangauge.operators.periods import (
    change_from_previous,
    with_period_label,
    period_key,
    with_periods,
)
from plangauge.params import Params, Period
from plangauge.plans.deliveries import select_reporting_columns, get_rated_units
from plangauge.plans.evaluations import (
    get_delivery_plan_grades,
    exceptional_percentage,
    inadequate_percentage,
    mean_grade,
    merge_unit_histograms,
    work_plan_grades,
)
from plangauge.plans.hours import (
    effort_to_hours,
    compute_unit_capacity,
    build_workload_facts,
)
from plangauge.plans.work import unit_assignments
from plangauge.sources.tables import Tables

_SIGLA = "unidade_sigla"

CORRELATION_METRICS = (
    "concentracao_horas",
    "media_entregas",
    "media_nota_pe",
    "media_nota_pt",
    "score_atingimento_perc",
    "taxa_cumprimento_perc",
)

# Maps each period-over-period delta column to its source metric.
_DELTA_COLUMNS = {
    "variacao_cumprimento": "taxa_cumprimento_perc",
    "variacao_entregas": "media_entregas",
    "variacao_nota_pt": "media_nota_pt",
}


def unit_panel(tables: Tables, params: Params) -> DataFrame:
    """Return the dominant regime and the execution, workload and grade metrics per unit acronym.

    Covers every acronym with staff or deliveries. Metrics without data are null, never 0.
    Each input is aggregated to one row per acronym before joining.
    """
    period_keys = period_key(params)
    mean_loads = compute_mean_loads(
        compute_person_loads(unit_assignments(tables, params), period_keys), period_keys
    )
    return _build_panel(
        tables, params, mean_loads.withColumnRenamed(UNIT_MEAN, "media_entregas")
    )


def unit_panel_by_period(
    tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Return the panel for consecutive periods, with completion, workload and grade deltas.

    A delta is null unless the unit acronym has the metric in both the current and previous period.
    """
    deltas = {
        name: change_from_previous(metric, _SIGLA)
        for name, metric in _DELTA_COLUMNS.items()
    }
    return with_period_label(
        unit_panel(tables, with_periods(params, periods)).withColumns(deltas), periods
    )


def _build_panel(tables: Tables, params: Params, workload: DataFrame) -> DataFrame:
    """Join regime, execution and grade metrics with the given workload metrics by unit acronym."""
    join_keys = [*period_key(params), _SIGLA]
    execution = get_rated_units(tables, params).select(
        *join_keys, "taxa_cumprimento_perc", "score_atingimento_perc"
    )
    work_plan_metrics = merge_unit_histograms(
        work_plan_grades(tables, params), tables, params, [_SIGLA]
    ).select(
        *join_keys,
        mean_grade().alias("media_nota_pt"),
        inadequate_percentage().alias("perc_inadequado"),
        exceptional_percentage().alias("perc_excepcional"),
    )
    delivery_plan_metrics = merge_unit_histograms(
        get_delivery_plan_grades(tables, params), tables, params, [_SIGLA]
    ).select(*join_keys, mean_grade().alias("media_nota_pe"))
    return (
        _get_dominant_regimes(tables, params)
        .join(execution, join_keys, "full")
        .filter(col(_SIGLA) != MISSING_LABEL)
        .join(workload, join_keys, "left")
        .join(work_plan_metrics, join_keys, "left")
        .join(delivery_plan_metrics, join_keys, "left")
        .withColumn(
            "diferenca_direcional", rounded_difference("media_nota_pt", "media_nota_pe")
        )
    )


def regime_performance(tables: Tables, params: Params) -> DataFrame:
    """Average the panel metrics by dominant regime, weighting every unit acronym equally."""
    staffed_units = unit_panel(tables, params).filter(
        col("regime_predominante").isNotNull()
    )
    return staffed_units.groupBy(*period_key(params), "regime_predominante").agg(
        count("*").alias("total_unidades"),
        _decimal_mean("taxa_cumprimento_perc").alias("media_cumprimento"),
        _decimal_mean("score_atingimento_perc").alias("media_score"),
        _decimal_mean("media_entregas").alias("media_carga"),
        _decimal_mean("media_nota_pt").alias("media_nota"),
    )


def figure_correlations(tables: Tables, params: Params) -> DataFrame:
    """Compute pairwise Pearson correlations of ``CORRELATION_METRICS`` across unit acronyms.

    A correlation is null if either metric is constant. ``concentracao_horas`` is the largest share
    of an acronym's available hours allocated to a single delivery name.
    """
    metrics = _build_panel(
        tables, params, _compute_load_and_concentration(tables, params)
    )
    return compute_correlations(metrics, CORRELATION_METRICS, places=2).toDF(
        "indicador_a", "indicador_b", "total_unidades", "correlacao"
    )


def _compute_load_and_concentration(tables: Tables, params: Params) -> DataFrame:
    """Compute ``media_entregas`` and ``concentracao_horas`` per unit acronym in one scan of the links."""
    sum_columns = ["esforco", "atribuicao", "servidor"]
    per_delivery = sum_by(
        build_workload_facts(tables, params), [_SIGLA, "id_entrega"], sum_columns
    )
    named_deliveries = per_delivery.join(
        select_reporting_columns(tables.deliveries), "id_entrega", "left"
    )
    per_name = sum_by(
        named_deliveries.fillna(MISSING_LABEL, "nome_entrega"),
        [_SIGLA, "nome_entrega"],
        sum_columns,
    )
    per_unit = per_name.groupBy(_SIGLA).agg(
        safe_divide(F.sum("atribuicao"), F.sum("servidor")).alias("media_entregas"),
        effort_to_hours(F.max("esforco"), params).alias("maior"),
    )
    return per_unit.join(compute_unit_capacity(tables, params), _SIGLA, "left").select(
        _SIGLA,
        "media_entregas",
        percentage("maior", "horas_disponiveis").alias("concentracao_horas"),
    )


def _get_dominant_regimes(tables: Tables, params: Params) -> DataFrame:
    """Return each unit acronym's largest regime by headcount and its share, breaking ties by name."""
    headcount = col("total_servidores")
    return (
        regime_share_by_unit(tables, params)
        .groupBy(*period_key(params), _SIGLA)
        .agg(
            F.min(struct(-headcount, "modalidade"))["modalidade"].alias(
                "regime_predominante"
            ),
            percentage(F.max(headcount), F.sum(headcount)).alias(
                "regime_predominante_perc"
            ),
        )
    )


def _decimal_mean(metric: str) -> Column:
    """Average a rounded metric, summing as decimals so the result is independent of row order."""
    return expr(f"try_divide(double(sum({metric}::DECIMAL(18, 2))), count({metric}))")
