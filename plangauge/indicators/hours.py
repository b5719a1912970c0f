"""Indicators for the allocation of planned working hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.text import MISSING_LABEL
from plangauge.operators.periods import aggregate_per_period, period_key
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY, select_reporting_columns
from plangauge.plans.hours import (
    effort_to_hours,
    compute_unit_capacity,
    unit_delivery_effort,
    get_unit_plans_with_business_days,
    explode_plans_by_period,
    get_plans_with_business_days,
)
from plangauge.plans.scope import UNIT_COLUMNS, with_unit_metrics
from plangauge.plans.work import PLAN_ID_COLUMN
from plangauge.sources.tables import Tables

_DELIVERY_TEXT_COLUMNS = ("nome_entrega", "descricao_entrega")
_SHARE_COLUMNS = (
    "horas_planejadas_entrega",
    "total_horas_disponiveis_unidade",
    "proporcao_horas_perc",
)


def plan_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute the business days and hours of each work plan within the period."""
    plans_df = (
        get_unit_plans_with_business_days(tables, params)
        if params.siglas
        else get_plans_with_business_days(tables, params)
    )
    return explode_plans_by_period(plans_df, params).select(
        *period_key(params),
        PLAN_ID_COLUMN,
        "unidade_id",
        "dias_uteis",
        (col("dias_uteis") * params.hours_per_day).alias("horas_planejadas"),
    )


def planned_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute planned staff hours per unit and delivery.

    The delivery plan's dates are included because staff continue to link work plans to deliveries
    from past cycles.
    """
    delivery_plans_df = tables.delivery_plans.select(
        col("id").alias("id_plano_entrega"),
        col("data_inicio").cast("date").alias("inicio_vigencia_plano_entrega"),
        col("data_fim").cast("date").alias("fim_vigencia_plano_entrega"),
    )
    return (
        _with_delivery_names(unit_delivery_effort(tables, params), tables)
        .join(
            delivery_plans_df, col(DELIVERY_PLAN_KEY) == col("id_plano_entrega"), "left"
        )
        .select(
            *period_key(params),
            *UNIT_COLUMNS,
            "id_entrega",
            "nome_entrega",
            *delivery_plans_df.columns,
            round_half_up(effort_to_hours("esforco", params)).alias(
                "total_horas_planejadas_entrega"
            ),
        )
    )


def hours_share(tables: Tables, params: Params) -> DataFrame:
    """Compute the share of available hours allocated to each delivery name, per unit acronym.

    Grouping by name merges the copies of a delivery that recurs across cycles.
    """
    effort_df = _with_delivery_names(unit_delivery_effort(tables, params), tables)
    effort_by_name_df = aggregate_per_period(
        effort_df,
        [*period_key(params), "unidade_sigla", "nome_entrega"],
        unidade_nome="min(unidade_nome)",
        descricao_entrega="min(descricao_entrega)",
        esforco="sum(esforco)",
    )
    shares_df = _with_capacity_share(effort_by_name_df, "nome_entrega", tables, params)
    return shares_df.select(
        *period_key(params), *UNIT_COLUMNS, *_DELIVERY_TEXT_COLUMNS, *_SHARE_COLUMNS
    )


def hours_share_by_delivery(tables: Tables, params: Params) -> DataFrame:
    """Compute ``hours_share`` per delivery id, so duplicate or missing names are not merged."""
    effort_df = _with_delivery_names(
        unit_delivery_effort(tables, params, ["unidade_sigla"]), tables
    )
    shares_df = _with_capacity_share(effort_df, "id_entrega", tables, params)
    key_columns = [*period_key(params), "unidade_sigla", "id_entrega"]
    return shares_df.select(*key_columns, "nome_entrega", *_SHARE_COLUMNS)


def _with_delivery_names(effort_df: DataFrame, tables: Tables) -> DataFrame:
    """Join delivery names and descriptions, including those of soft-deleted deliveries.

    These wide text columns are joined only after the links have been aggregated.
    """
    joined_df = effort_df.join(
        select_reporting_columns(tables.deliveries), "id_entrega", "left"
    )
    return joined_df.fillna(MISSING_LABEL, _DELIVERY_TEXT_COLUMNS)


def _with_capacity_share(
    effort_df: DataFrame, item_column: str, tables: Tables, params: Params
) -> DataFrame:
    delivery_hours = effort_to_hours("esforco", params)
    metrics = (
        round_half_up(delivery_hours),
        round_half_up("horas_disponiveis"),
        percentage(delivery_hours, "horas_disponiveis"),
    )
    capacity_df = compute_unit_capacity(tables, params)
    joined_df = with_unit_metrics(
        effort_df, capacity_df, tables, params, spread_by=item_column
    )
    return joined_df.withColumns(dict(zip(_SHARE_COLUMNS, metrics)))
