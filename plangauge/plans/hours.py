"""Planned working time per work plan and its allocation to linked deliveries.

A link's ``esforco`` is its plan's business days times its allocation in basis points. This is an
integer, so sums are exact and cheap; ``effort_to_hours`` converts to hours after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least, lit, when

from plangauge.functions.arithmetic import as_column
from plangauge.functions.business_days import BusinessCalendar
from plangauge.operators.periods import (
    explode_periods,
    row_period_value,
    aggregate_per_period,
    period_key,
)
from plangauge.params import Params
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.plans.work import (
    PLAN_ID_COLUMN,
    join_selected_units,
    get_delivery_links,
    get_plans_in_period,
    get_unit_links,
    with_links,
)
from plangauge.sources.tables import Tables

EFFORT_PER_DAY = 10_000


def effort_to_hours(effort: Column | str, params: Params) -> Column:
    """Convert ``esforco`` to exact decimal hours."""
    return as_column(effort) * lit(Decimal(params.hours_per_day) / EFFORT_PER_DAY)


def daily_effort() -> Column:
    """Return a link's ``esforco`` per business day. Null allocations are 0; outliers are kept."""
    return expr("coalesce(bigint(forca_trabalho * 100), 0)")


def build_business_calendar(params: Params) -> BusinessCalendar:
    """Build the business day calendar for the run's period."""
    return BusinessCalendar(params.period, params.extra_holidays)


def get_plans_with_business_days(tables: Tables, params: Params) -> DataFrame:
    """Return the work plans that have business days in the period, counted in ``dias_uteis``.

    With the period's business days indexed from 0, a plan covers ``dia_inicial`` (inclusive)
    to ``dia_limite`` (exclusive).
    """
    return _with_business_days(get_plans_in_period(tables, params), params).filter(
        "dias_uteis > 0"
    )


def get_unit_plans_with_business_days(tables: Tables, params: Params) -> DataFrame:
    """Return ``get_plans_with_business_days`` for the selected units, with unit sigla and name."""
    return join_selected_units(
        get_plans_with_business_days(tables, params), tables, params
    )


def explode_plans_by_period(df: DataFrame, params: Params) -> DataFrame:
    """Emit each plan row once per period in which it has business days (``dias_uteis``).

    Periods and plans are both ranges of business day indices within the run's overall date range.
    """
    if not period_key(params):
        return df
    calendar = build_business_calendar(params)
    start = row_period_value(
        params, lambda period: calendar.numbers_in(period).start, "int"
    )
    stop = row_period_value(
        params, lambda period: calendar.numbers_in(period).stop, "int"
    )
    overlap_days = least("dia_limite", stop) - greatest("dia_inicial", start)
    exploded = explode_periods(df, params).withColumn(
        "dias_uteis", overlap_days.cast("long")
    )
    return exploded.filter("dias_uteis > 0")


def compute_link_effort(
    plans: DataFrame, tables: Tables, keep_unlinked: bool = False
) -> DataFrame:
    """Apply ``with_links`` to plans with business days and compute each link's ``esforco``."""
    return with_links(plans, tables, keep_unlinked).withColumn(
        "esforco", _effort_expr()
    )


def with_daily_effort(plans: DataFrame, tables: Tables) -> DataFrame:
    """Add ``esforco_diario``: the total effort per business day of a plan's links, or 0 if none."""
    links = (
        get_delivery_links(tables)
        .groupBy(PLAN_ID_COLUMN)
        .agg(F.sum(daily_effort()).alias("esforco_diario"))
    )
    return plans.join(links, PLAN_ID_COLUMN, "left").fillna(0, "esforco_diario")


def unit_delivery_effort(
    tables: Tables, params: Params, unit: Sequence[str] = UNIT_COLUMNS
) -> DataFrame:
    """Sum ``esforco`` per delivery and work plan unit, keyed by sigla and name by default."""
    unit_links = _with_business_days(get_unit_links(tables, params), params).filter(
        "dias_uteis > 0"
    )
    links = explode_plans_by_period(unit_links, params)
    keys = [*period_key(params), *unit, "id_entrega"]
    return aggregate_per_period(
        links.withColumn("esforco", _effort_expr()), keys, esforco="sum(esforco)"
    )


def compute_delivery_effort(tables: Tables, params: Params) -> DataFrame:
    """Compute ``esforco`` and ``total_vinculos`` per delivery across all units."""
    return aggregate_effort_by_delivery(
        get_plans_with_business_days(tables, params), tables
    )


def aggregate_effort_by_delivery(plans: DataFrame, tables: Tables) -> DataFrame:
    """Count links and sum ``esforco`` per delivery for the given plans with business days."""
    return (
        compute_link_effort(plans, tables)
        .groupBy("id_entrega")
        .agg(count("*").alias("total_vinculos"), F.sum("esforco").alias("esforco"))
    )


def compute_unit_capacity(tables: Tables, params: Params) -> DataFrame:
    """Compute ``horas_disponiveis`` per sigla from all its plans, linked to deliveries or not."""
    keys = [*period_key(params), "unidade_sigla"]
    plans = explode_plans_by_period(
        get_unit_plans_with_business_days(tables, params), params
    )
    capacity = (col("dias_uteis") * params.hours_per_day).alias("horas_disponiveis")
    return aggregate_per_period(plans, keys, dias_uteis="sum(dias_uteis)").select(
        *keys, capacity
    )


def build_workload_facts(tables: Tables, params: Params) -> DataFrame:
    """Build the fact table for workload and hours metrics from a single join of links and plans.

    Each sigla has rows at three grains. Rows with a ``unidade_nome`` hold a delivery's ``esforco``
    and its ``esforco_ativo`` from non-deleted plans, both null if there are no business days.
    ``atribuicao`` flags person-delivery rows and ``servidor`` flags person rows. ``ativo``
    indicates whether any non-deleted plan contributes to the row.
    """
    plans = join_selected_units(
        _with_business_days(get_plans_in_period(tables, params), params), tables, params
    )
    effort = when(col("dias_uteis") > 0, _effort_expr())
    person_keys = ["unidade_sigla", "id_servidor"]
    grouping_sets = [
        [*UNIT_COLUMNS, "id_entrega"],
        [*person_keys, "id_entrega"],
        person_keys,
    ]
    return (
        with_links(plans, tables)
        .groupingSets(grouping_sets, *UNIT_COLUMNS, "id_servidor", "id_entrega")
        .agg(
            F.sum(effort).alias("esforco"),
            F.sum(when(col("plano_ativo"), effort)).alias("esforco_ativo"),
            bool_or("plano_ativo").alias("ativo"),
        )
        .selectExpr(
            *UNIT_COLUMNS,
            "id_entrega",
            "IF(unidade_nome IS NULL, NULL, esforco) AS esforco",
            "IF(unidade_nome IS NULL, NULL, esforco_ativo) AS esforco_ativo",
            "int(id_servidor IS NOT NULL AND id_entrega IS NOT NULL) AS atribuicao",
            "int(id_servidor IS NOT NULL AND id_entrega IS NULL) AS servidor",
            "ativo",
        )
    )


def _effort_expr() -> Column:
    return col("dias_uteis") * daily_effort()


def _with_business_days(plans: DataFrame, params: Params) -> DataFrame:
    calendar = build_business_calendar(params)
    bounds = {
        "dia_inicial": calendar.days_before("data_inicio"),
        "dia_limite": calendar.days_through("data_fim"),
    }
    business_days = expr("bigint(dia_limite - dia_inicial)")
    return plans.withColumns(bounds).withColumn("dias_uteis", business_days)
