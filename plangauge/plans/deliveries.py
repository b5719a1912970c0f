"""Datasets and metrics for deliveries and delivery plans.

A delivery is attributed to the unit that owns its plan, not to the unit that executes it. It is
*eligible* when its target is above zero. A period's *cycle* contains the deliveries of the plans
that overlap it; *due* deliveries have their own deadline in the period, regardless of plan dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from plangauge.functions.arithmetic import percentage
from plangauge.functions.periods import overlaps, within
from plangauge.functions.text import delivery_name, fill_missing_text, trimmed_or_null
from plangauge.operators.joins import join_hot, roll_up, sum_by
from plangauge.operators.periods import explode_periods, period_key, overlaps_row_period
from plangauge.params import Params
from plangauge.plans.scope import apply_unit_filter, apply_soft_delete_filter, with_unit
from plangauge.sources.tables import Tables

DELIVERY_PLAN_KEY = "plano_entrega_id"


def is_eligible() -> Column:
    """Check whether the delivery has a positive target."""
    return expr("meta_planejada > 0")


def is_complete() -> Column:
    """Check whether the delivery's progress meets or exceeds its target."""
    return expr("meta_executada >= meta_planejada")


def attainment_percentage() -> Column:
    """Return progress as a signed, uncapped percentage of the target."""
    return percentage("meta_executada", "meta_planejada")


def attainment_ratio() -> Column:
    """Return an eligible delivery's score: absolute progress over target, to 8 decimal places."""
    return expr(
        "CAST(try_divide(abs(meta_executada), meta_planejada) AS DECIMAL(13, 8))"
    )


def select_reporting_columns(deliveries: DataFrame) -> DataFrame:
    """Project the delivery table onto the reporting schema. Null progress defaults to 0."""
    text_columns = {
        "nome_entrega": fill_missing_text(delivery_name()),
        "descricao_entrega": fill_missing_text(trimmed_or_null("descricao_entrega")),
    }
    return deliveries.withColumns(text_columns).selectExpr(
        "id AS id_entrega",
        DELIVERY_PLAN_KEY,
        "unidade_id AS unidade_executora_id",
        *text_columns,
        "progresso_esperado AS meta_planejada",
        "coalesce(progresso_realizado, 0.00) AS meta_executada",
        "data_inicio AS inicio",
        "data_fim AS prazo",
    )


def get_active_deliveries(tables: Tables, params: Params) -> DataFrame:
    """Return the deliveries that pass the soft-delete filter, regardless of date."""
    return select_reporting_columns(apply_soft_delete_filter(tables.deliveries, params))


def delivery_plans(tables: Tables, params: Params, any_date: bool = False) -> DataFrame:
    """Return the delivery plans that overlap the period; ``any_date`` skips the date filter."""
    plans = apply_soft_delete_filter(tables.delivery_plans, params).selectExpr(
        f"id AS {DELIVERY_PLAN_KEY}", "unidade_id", "data_inicio", "data_fim"
    )
    return plans if any_date else plans.filter(overlaps(params.period))


def get_owned_plans(
    tables: Tables, params: Params, any_date: bool = False
) -> DataFrame:
    """Return the selected units' ``delivery_plans``. The unit must exist; its sigla may be null."""
    plans = delivery_plans(tables, params, any_date)
    return apply_unit_filter(
        with_unit(plans, tables, DELIVERY_PLAN_KEY, required=True), params
    )


def with_plan(deliveries: DataFrame, plans: DataFrame, how: str = "inner") -> DataFrame:
    """Join deliveries to their delivery plans, splitting hot plan keys to mitigate skew."""
    return join_hot(
        deliveries,
        plans,
        DELIVERY_PLAN_KEY,
        how,
        spread_by="id_entrega",
        short_values=True,
    )


def get_cycle_deliveries(tables: Tables, params: Params) -> DataFrame:
    """Return all deliveries in the period's cycle, eligible or not, with the owning unit."""
    return with_plan(
        get_active_deliveries(tables, params), get_owned_plans(tables, params)
    )


def get_eligible_deliveries(tables: Tables, params: Params) -> DataFrame:
    """Return the eligible deliveries in the period's cycle, with the owning unit."""
    return get_cycle_deliveries(tables, params).filter(is_eligible())


def get_due_deliveries(tables: Tables, params: Params) -> DataFrame:
    """The eligible deliveries due in the period, with owning unit and ``taxa_atingimento_perc``."""
    due = get_active_deliveries(tables, params).filter(
        is_eligible() & within("prazo", params.period)
    )
    joined = with_plan(due, get_owned_plans(tables, params, any_date=True))
    with_attainment = joined.withColumn(
        "taxa_atingimento_perc", attainment_percentage()
    )
    return explode_periods(with_attainment, params, "prazo", "prazo")


def cycle_totals(tables: Tables, params: Params) -> DataFrame:
    """Compute cycle counts, sums, completion rate and attainment score per sigla in one pass.

    A sigla with no eligible deliveries still gets a row, with a null rate and score.
    """
    deliveries = get_active_deliveries(tables, params)
    plans = delivery_plans(tables, params)
    if period_key(params):
        # Due status varies by period, so deliveries cannot be pre-aggregated by plan.
        measures = _build_measures(is_due=overlaps_row_period(params, "prazo", "prazo"))
        df = explode_periods(with_plan(deliveries, plans), params).withColumns(measures)
    else:
        measures = _build_measures(is_due=within("prazo", params.period))
        df = deliveries.withColumns(measures).select(DELIVERY_PLAN_KEY, *measures)
        df = roll_up(df, plans, DELIVERY_PLAN_KEY, list(measures))
    return _aggregate_by_sigla(df, list(measures), tables, params)


def get_rated_units(tables: Tables, params: Params) -> DataFrame:
    """Return ``cycle_totals`` for the siglas that have eligible deliveries."""
    return cycle_totals(tables, params).filter(col("total_no_ciclo") > 0)


def _build_measures(is_due: Column) -> dict[str, Column]:
    """Build the per-delivery expressions that are summed into each sigla's totals."""
    eligible = is_eligible()

    def flag_eligible(condition: Column) -> Column:
        return when(eligible & condition, 1).otherwise(0)

    return {
        "total_cadastradas": lit(1),
        "total_no_ciclo": flag_eligible(lit(True)),
        "total_vence_no_periodo": flag_eligible(is_due),
        "total_concluidas": flag_eligible(is_complete()),
        "soma_razoes": when(eligible, attainment_ratio()),
        "soma_planejada": when(eligible, col("meta_planejada")),
        "soma_executada": when(eligible, col("meta_executada")),
    }


def _aggregate_by_sigla(
    df: DataFrame, measures: Sequence[str], tables: Tables, params: Params
) -> DataFrame:
    keys = period_key(params)
    unit_totals = with_unit(
        sum_by(df, [*keys, "unidade_id"], measures), tables, required=True
    )
    min_name = expr(
        "min(unidade_nome) FILTER (WHERE total_no_ciclo > 0) AS unidade_nome"
    )
    filtered = apply_unit_filter(unit_totals, params)
    return sum_by(filtered, [*keys, "unidade_sigla"], measures, min_name).withColumns(
        {
            "taxa_cumprimento_perc": percentage("total_concluidas", "total_no_ciclo"),
            "score_atingimento_perc": percentage("soma_razoes", "total_no_ciclo"),
            "proporcao_vence_no_periodo_perc": percentage(
                "total_vence_no_periodo", "total_no_ciclo", places=1
            ),
        }
    )
