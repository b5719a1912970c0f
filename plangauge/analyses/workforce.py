"""Workforce headcount and capacity over time, and transitions between work regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from plangauge.functions.arithmetic import percentage, safe_divide, round_half_up
from plangauge.functions.periods import month_at, month_offset
from plangauge.operators.ordering import find_value_changes
from plangauge.params import Params, Period
from plangauge.plans.hours import (
    build_business_calendar,
    effort_to_hours,
    compute_link_effort,
    get_unit_plans_with_business_days,
    with_daily_effort,
)
from plangauge.plans.scope import whole_organisation
from plangauge.plans.work import PLAN_ID_COLUMN, staffed_plans, with_links, with_regime
from plangauge.sources.tables import Tables

# Each HyperLogLog sketch has 2^14 registers, for a standard error of 0.8 percent.
HEADCOUNT_SKETCH_BITS = 14


def monthly_capacity(tables: Tables, params: Params) -> DataFrame:
    """Compute monthly headcount, available and allocated hours per unit acronym for workforce sizing."""
    calendar = build_business_calendar(params)
    period = params.period
    plans = _with_month_range(
        with_daily_effort(get_unit_plans_with_business_days(tables, params), tables),
        period,
    )
    start_day = greatest("dia_inicial", calendar.days_before("mes"))
    end_day_exclusive = least("dia_limite", calendar.days_through("last_day(mes)"))
    effort = F.sum(col("dias") * col("esforco_diario"))
    return (
        _explode_months(plans, period)
        .withColumn("dias", end_day_exclusive - start_day)
        .filter(col("dias") > 0)
        .groupBy("mes", "unidade_sigla")
        .agg(
            countDistinct("id_servidor").alias("total_servidores"),
            (F.sum("dias") * params.hours_per_day).alias("horas_disponiveis"),
            round_half_up(effort_to_hours(effort, params)).alias("horas_alocadas"),
        )
    )


@whole_organisation
def monthly_headcount(tables: Tables, params: Params) -> DataFrame:
    """Estimate distinct headcount per month and regime; a null regime marks the overall total.

    HyperLogLog sketches are built per regime and plan month range, then merged per month. This
    avoids shuffling person ids and exploding individual plans by month.
    """
    plans = _with_month_range(
        with_regime(staffed_plans(tables, params), tables), params.period
    )
    headcount_sketch = hll_sketch_agg(xxhash64("id_servidor"), HEADCOUNT_SKETCH_BITS)
    sketches = plans.groupBy("modalidade", "primeiro_mes", "ultimo_mes").agg(
        count("*").alias("planos"), headcount_sketch.alias("pessoas")
    )
    return (
        _explode_months(sketches, params.period)
        .groupingSets([["mes", "modalidade"], ["mes"]], "mes", "modalidade")
        .agg(
            F.sum("planos").alias("total_planos"),
            hll_sketch_estimate(hll_union_agg("pessoas")).alias("servidores_aprox"),
        )
    )


def person_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute available hours, allocated hours and delivery count per person and unit acronym.

    A high delivery count indicates overload only if the hours per delivery are low.
    """
    plans = get_unit_plans_with_business_days(tables, params).filter(
        col("id_servidor").isNotNull()
    )
    is_plan_row = col("id_entrega").isNull()
    business_days = F.sum(when(is_plan_row, col("dias_uteis")))
    totals = (
        compute_link_effort(plans, tables, keep_unlinked=True)
        .groupBy("unidade_sigla", "id_servidor")
        .agg(
            countDistinct("id_entrega").alias("qtd_entregas"),
            (business_days * params.hours_per_day).alias("horas_disponiveis"),
            effort_to_hours(F.sum("esforco"), params).alias("horas"),
        )
    )
    metrics = {
        "horas_alocadas": round_half_up("horas"),
        "perc_alocado": percentage("horas", "horas_disponiveis"),
        "horas_por_entrega": safe_divide("horas", "qtd_entregas"),
    }
    return totals.withColumns(metrics).drop("horas")


@whole_organisation
def load_by_regime(tables: Tables, params: Params) -> DataFrame:
    """Compute deliveries per person for each regime, and count the people with no deliveries."""
    plans = with_regime(staffed_plans(tables, params), tables)
    person_loads = (
        with_links(plans, tables, keep_unlinked=True)
        .groupBy("modalidade", "id_servidor")
        .agg(countDistinct("id_entrega").alias("carga"))
    )
    return person_loads.groupBy("modalidade").agg(
        count("*").alias("total_servidores"),
        count_if(col("carga") == 0).alias("sem_entregas"),
        safe_divide(F.sum("carga"), count("*")).alias("media_entregas"),
        F.max("carga").alias("max_entregas"),
    )


@whole_organisation
def regime_transitions(tables: Tables, params: Params) -> DataFrame:
    """Count regime transitions between consecutive plans, which double-count people in regime shares."""
    plans = with_regime(staffed_plans(tables, params), tables)
    transitions = find_value_changes(
        plans, "id_servidor", ["data_inicio", PLAN_ID_COLUMN], "modalidade"
    )
    return transitions.groupBy(
        col("before").alias("modalidade_origem"),
        col("after").alias("modalidade_destino"),
    ).agg(
        count("*").alias("total_mudancas"),
        countDistinct("id_servidor").alias("total_servidores"),
    )


def _with_month_range(plans: DataFrame, period: Period) -> DataFrame:
    """Add first and last month offsets, clamped to the period, and drop plans with an empty range."""
    bounds = {
        "primeiro_mes": greatest(month_offset("data_inicio", period), lit(0)),
        "ultimo_mes": least(
            month_offset("data_fim", period), lit(len(period.months()) - 1)
        ),
    }
    return plans.withColumns(bounds).filter(col("primeiro_mes") <= col("ultimo_mes"))


def _explode_months(df: DataFrame, period: Period) -> DataFrame:
    exploded = df.withColumn("mes", explode(sequence("primeiro_mes", "ultimo_mes")))
    return exploded.withColumn("mes", month_at("mes", period))
