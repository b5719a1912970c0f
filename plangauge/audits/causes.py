"""Root-cause audits that trace anomalous metrics to the records and choices a unit can correct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.bands import first_match
from plangauge.functions.periods import before, overlaps, within
from plangauge.functions.text import MISSING_LABEL
from plangauge.indicators.execution import PARTIAL_THRESHOLD
from plangauge.operators.joins import sum_by
from plangauge.operators.periods import period_key
from plangauge.params import Params
from plangauge.plans.deliveries import (
    DELIVERY_PLAN_KEY,
    select_reporting_columns,
    get_due_deliveries,
    is_eligible,
    get_active_deliveries,
    get_owned_plans,
    with_plan,
)
from plangauge.plans.hours import (
    EFFORT_PER_DAY,
    daily_effort,
    effort_to_hours,
    compute_unit_capacity,
    unit_delivery_effort,
    get_unit_plans_with_business_days,
    explode_plans_by_period,
)
from plangauge.plans.scope import with_unit_metrics
from plangauge.plans.work import PLAN_ID_COLUMN, get_delivery_links
from plangauge.sources.tables import Tables

_SIGLA = "unidade_sigla"


def allocation_causes(tables: Tables, params: Params) -> DataFrame:
    """Break down each unit acronym's allocated hours by the cleaning step that would remove them.

    The steps run in order: drop soft-deleted links, deduplicate links per plan and delivery by
    keeping the largest, then cap each plan at 100 percent. The remainder, ``horas_corrigidas``, never
    exceeds the available hours, and the four components sum to ``horas_alocadas`` before rounding.
    ``horas_sem_alocacao`` explains under-allocation instead: it holds the available hours of plans
    with no positive share after cleaning.
    """
    group_keys = [*period_key(params), _SIGLA]
    plans = get_unit_plans_with_business_days(tables, params).join(
        _compute_effort_by_cleaning_step(tables), PLAN_ID_COLUMN, "left"
    )
    plans = explode_plans_by_period(
        plans.fillna(0, ["todos", "ativos", "distintos"]), params
    )
    raw_effort, active_effort, deduplicated_effort = map(
        col, ("todos", "ativos", "distintos")
    )
    daily_capacity = lit(EFFORT_PER_DAY)
    capped_effort = least(deduplicated_effort, daily_capacity)
    daily_exprs = {
        "horas_disponiveis": daily_capacity,
        "horas_alocadas": raw_effort,
        "horas_vinculos_excluidos": raw_effort - active_effort,
        "horas_vinculos_repetidos": active_effort - deduplicated_effort,
        "horas_acima_do_plano": deduplicated_effort - capped_effort,
        "horas_corrigidas": capped_effort,
        "horas_sem_alocacao": when(deduplicated_effort <= 0, daily_capacity).otherwise(
            0
        ),
    }
    sum_exprs = (
        effort_to_hours(F.sum(col("dias_uteis") * daily_exprs[name]), params).alias(
            name
        )
        for name in daily_exprs
    )
    totals = plans.groupBy(*group_keys).agg(*sum_exprs)
    return totals.select(
        *group_keys,
        *(round_half_up(name).alias(name) for name in daily_exprs),
        percentage("horas_alocadas", "horas_disponiveis").alias("perc_alocado"),
        percentage("horas_corrigidas", "horas_disponiveis").alias("perc_corrigido"),
    )


def merged_delivery_names(tables: Tables, params: Params) -> DataFrame:
    """Find capacity-share rows that merge multiple deliveries under one name, with the reason.

    ``motivo`` is the first reason that applies: the deliveries are unnamed or missing, the name is
    duplicated within a delivery plan, or it recurs across plans. The largest single delivery's share
    shows how much of the apparent concentration is real.
    """
    group_keys = [*period_key(params), _SIGLA, "nome_entrega"]
    effort = unit_delivery_effort(tables, params, [_SIGLA])
    named_deliveries = effort.join(
        select_reporting_columns(tables.deliveries), "id_entrega", "left"
    )
    grouped_by_name = named_deliveries.fillna(MISSING_LABEL, "nome_entrega").groupBy(
        *group_keys
    )
    merged = grouped_by_name.agg(
        count("*").alias("total_entregas"),
        (count(DELIVERY_PLAN_KEY) > countDistinct(DELIVERY_PLAN_KEY)).alias("repetida"),
        effort_to_hours(F.sum("esforco"), params).alias("horas"),
        effort_to_hours(F.max("esforco"), params).alias("maior"),
    ).filter("total_entregas > 1")
    reasons = {
        "Sem nome": col("nome_entrega") == MISSING_LABEL,
        "Repetida no plano": col("repetida"),
    }
    capacity = compute_unit_capacity(tables, params)
    return with_unit_metrics(
        merged, capacity, tables, params, spread_by="nome_entrega"
    ).select(
        *group_keys,
        "total_entregas",
        round_half_up("horas").alias("horas_planejadas"),
        percentage("horas", "horas_disponiveis").alias("proporcao_horas_perc"),
        percentage("maior", "horas_disponiveis").alias("maior_proporcao_perc"),
        first_match(reasons, "Recorrente").alias("motivo"),
    )


def deadline_mismatches(tables: Tables, params: Params) -> DataFrame:
    """Find eligible deliveries where either the plan or the deadline is in the period, but not both.

    Those with only the plan in the period lower a unit acronym's share of due deliveries. Those with
    only the deadline in it (``Plano fora do periodo``) have an attainment row but are excluded from
    the completion rate, which is why the two counts can differ.
    """
    plan_in_period, due_in_period = (
        coalesce(condition, lit(False))
        for condition in (overlaps(params.period), within("prazo", params.period))
    )
    reasons = {
        "Plano fora do periodo": due_in_period,
        "Sem prazo": isnull("prazo"),
        "Prazo anterior": before("prazo", params.period.start),
    }
    eligible = get_active_deliveries(tables, params).filter(is_eligible())
    deliveries_with_plans = with_plan(
        eligible, get_owned_plans(tables, params, any_date=True)
    )
    return deliveries_with_plans.filter(plan_in_period != due_in_period).select(
        "id_entrega",
        _SIGLA,
        "nome_entrega",
        col("prazo").cast("date"),
        col("data_inicio").cast("date").alias("inicio_plano"),
        col("data_fim").cast("date").alias("fim_plano"),
        first_match(reasons, "Prazo posterior").alias("motivo"),
    )


def status_sensitivity(
    tables: Tables, params: Params, thresholds: Sequence[float] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Count each unit acronym's started but incomplete deliveries by status at each threshold.

    A delivery is partially met at or above ``limiar`` and in progress below it.
    ``total_reclassificadas`` counts those whose status would differ from the official one, and its
    percentage is relative to all due deliveries. Deliveries are read and joined once, regardless of
    the number of thresholds.
    """
    if not thresholds:
        raise ValueError("give at least one threshold")
    group_keys = [*period_key(params), _SIGLA]
    attainment = col("taxa_atingimento_perc")
    is_incomplete = (attainment > 0) & (attainment < 100)

    def count_statuses(threshold: float) -> Column:
        is_partial = attainment >= threshold
        is_baseline_partial = attainment >= PARTIAL_THRESHOLD
        return struct(
            lit(float(threshold)).alias("limiar"),
            count_if(is_incomplete & is_partial).alias("total_parciais"),
            count_if(is_incomplete & ~is_partial).alias("total_em_andamento"),
            count_if(is_incomplete & (is_partial != is_baseline_partial)).alias(
                "total_reclassificadas"
            ),
        )

    threshold_counts = array(*map(count_statuses, sorted(set(thresholds)))).alias(
        "trials"
    )
    grouped_by_unit = get_due_deliveries(tables, params).groupBy(*group_keys)
    unit_counts = grouped_by_unit.agg(
        count("*").alias("total_entregas"), threshold_counts
    )
    return unit_counts.select(
        *group_keys, "total_entregas", inline("trials")
    ).withColumn(
        "perc_reclassificadas", percentage("total_reclassificadas", "total_entregas")
    )


def _compute_effort_by_cleaning_step(tables: Tables) -> DataFrame:
    """Sum each plan's daily effort over all links, non-deleted links and deduplicated links."""
    active_effort = when(col("vinculo_ativo"), daily_effort())
    links = get_delivery_links(tables, "deleted_at IS NULL AS vinculo_ativo")
    per_delivery = links.groupBy(PLAN_ID_COLUMN, "id_entrega").agg(
        F.sum(daily_effort()).alias("todos"),
        F.sum(active_effort).alias("ativos"),
        F.max(active_effort).alias("distintos"),
    )
    return sum_by(per_delivery, [PLAN_ID_COLUMN], ["todos", "ativos", "distintos"])
