"""Audits for overstated, understated or misallocated planned hours."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.bands import first_match
from plangauge.functions.periods import before
from plangauge.operators.periods import period_key
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY, with_plan
from plangauge.plans.hours import (
    build_business_calendar,
    effort_to_hours,
    unit_delivery_effort,
    get_unit_plans_with_business_days,
    with_daily_effort,
    explode_plans_by_period,
    get_plans_with_business_days,
)
from plangauge.plans.scope import whole_organisation, with_unit
from plangauge.plans.work import (
    PLAN_ID_COLUMN,
    get_active_plans,
    with_links,
    with_person_name,
)
from plangauge.sources.tables import Tables

_DAYS_PER_WORD = 62


def most_loaded_people(tables: Tables, top_n: int = 20) -> DataFrame:
    """Return the top people by all-time linked deliveries, a sign of overload or bulk-created links."""
    links = with_links(
        with_unit(get_active_plans(tables), tables, spread_by=PLAN_ID_COLUMN), tables
    )
    person_loads = links.groupBy("id_servidor", "unidade_sigla").agg(
        countDistinct("id_entrega").alias("qtd_entregas_vinculadas")
    )
    sorted_loads = person_loads.orderBy(
        desc("qtd_entregas_vinculadas"), "id_servidor", "unidade_sigla"
    )
    return with_person_name(sorted_loads.limit(top_n), tables).select(
        "id_servidor", "nome_servidor", "unidade_sigla", "qtd_entregas_vinculadas"
    )


def capacity_balance(
    tables: Tables, params: Params, low_below: float = 40
) -> DataFrame:
    """Compare allocated hours with available hours per unit acronym.

    Allocation above 100 percent means effort shares are overcommitted. Allocation far below it
    means many shares are missing.
    """
    group_keys = [*period_key(params), "unidade_sigla"]
    plans = with_daily_effort(get_unit_plans_with_business_days(tables, params), tables)
    totals = (
        explode_plans_by_period(plans, params)
        .groupBy(*group_keys)
        .agg(
            (F.sum("dias_uteis") * params.hours_per_day).alias("horas_disponiveis"),
            effort_to_hours(
                F.sum(col("dias_uteis") * col("esforco_diario")), params
            ).alias("horas"),
        )
    )
    allocated_pct = col("perc_alocado")
    status_conditions = {
        "Acima da capacidade": allocated_pct > 100,
        "Baixa alocacao": allocated_pct < low_below,
    }
    return totals.select(
        *group_keys,
        "horas_disponiveis",
        round_half_up("horas").alias("horas_alocadas"),
        percentage("horas", "horas_disponiveis").alias("perc_alocado"),
    ).withColumn("situacao", first_match(status_conditions, "Regular"))


def overcommitted_plans(tables: Tables) -> DataFrame:
    """Find active work plans whose effort shares sum to more than 100 percent.

    The sum over non-deleted links and the duplicate count show whether soft-deleted or duplicate
    links are the cause.
    """
    effort_share = coalesce("forca_trabalho", lit(0).cast("decimal(5,2)"))
    delivery_key = "plano_entrega_entrega_id"
    link_totals = tables.links.groupBy(PLAN_ID_COLUMN).agg(
        count("*").alias("total_vinculos"),
        round_half_up(F.sum(effort_share)).alias("soma_forca"),
        round_half_up(F.sum(when(col("deleted_at").isNull(), effort_share))).alias(
            "soma_forca_ativos"
        ),
        (count(delivery_key) - countDistinct(delivery_key)).alias("vinculos_repetidos"),
    )
    plans = get_active_plans(tables).select(
        PLAN_ID_COLUMN, col("id_servidor").alias("usuario_id")
    )
    return plans.join(
        link_totals.filter(col("soma_forca") > 100), PLAN_ID_COLUMN
    ).fillna(0, "soma_forca_ativos")


@whole_organisation
def overlapping_plans(tables: Tables, params: Params) -> DataFrame:
    """Find people with overlapping work plans and the hours double-counted in unit capacity.

    Each plan's business days are encoded as a bitmask spanning a few 64-bit words. A person's plans
    are merged with a bitwise OR, which Spark partially aggregates before the shuffle, so no
    self-join or sort is needed.
    """
    offsets = range(0, max(build_business_calendar(params).total, 1), _DAYS_PER_WORD)
    distinct_days = reduce(
        add, (bit_count(bit_or(_business_day_bitmask(offset))) for offset in offsets)
    )
    plans = get_plans_with_business_days(tables, params).filter(
        col("id_servidor").isNotNull()
    )
    per_person = plans.groupBy("id_servidor").agg(
        count("*").alias("total_planos"),
        F.sum("dias_uteis").alias("dias_somados"),
        distinct_days.cast("long").alias("dias_distintos"),
    )
    duplicate_days = col("dias_somados") - col("dias_distintos")
    return per_person.filter(duplicate_days > 0).withColumn(
        "horas_duplicadas", duplicate_days * params.hours_per_day
    )


def hours_on_closed_plans(tables: Tables, params: Params) -> DataFrame:
    """Compute hours per unit acronym allocated to deliveries whose plan ended before the period."""
    closed_plans = tables.delivery_plans.filter(before("data_fim", params.period.start))
    deliveries = tables.deliveries.selectExpr("id AS id_entrega", DELIVERY_PLAN_KEY)
    closed_deliveries = with_plan(
        deliveries, closed_plans.selectExpr(f"id AS {DELIVERY_PLAN_KEY}")
    )
    effort = unit_delivery_effort(tables, params, ["unidade_sigla"]).join(
        closed_deliveries.selectExpr("id_entrega", "true AS encerrada"),
        "id_entrega",
        "left",
    )
    closed_effort = when(col("encerrada"), col("esforco")).otherwise(0)
    totals = effort.groupBy("unidade_sigla").agg(
        count("encerrada").alias("entregas_encerradas"),
        effort_to_hours(F.sum("esforco"), params).alias("todas"),
        effort_to_hours(F.sum(closed_effort), params).alias("encerradas"),
    )
    return totals.select(
        "unidade_sigla",
        "entregas_encerradas",
        round_half_up("todas").alias("horas_alocadas"),
        round_half_up("encerradas").alias("horas_encerradas"),
        percentage("encerradas", "todas").alias("perc_encerradas"),
    )


def zero_hour_deliveries(tables: Tables, params: Params) -> DataFrame:
    """Find linked deliveries with no positive effort share, per unit acronym.

    They count towards the workload indicators but contribute no planned hours.
    """
    links = with_links(get_unit_plans_with_business_days(tables, params), tables)
    per_delivery = links.groupBy("unidade_sigla", "id_entrega").agg(
        count("*").alias("total_vinculos"),
        count_if(col("forca_trabalho").isNull()).alias("sem_forca_trabalho"),
        count_if(col("forca_trabalho") > 0).alias("positivos"),
    )
    return per_delivery.filter(col("positivos") == 0).drop("positivos")


def _business_day_bitmask(offset: int) -> Column:
    """Build a bitmask of a plan's business days within ``_DAYS_PER_WORD`` days starting at ``offset``."""

    def bit_at(day_column: str) -> str:
        return f"shiftleft(1L, least(greatest({day_column} - {offset}, 0), {_DAYS_PER_WORD}))"

    return expr(f"{bit_at('dia_limite')} - {bit_at('dia_inicial')}")
