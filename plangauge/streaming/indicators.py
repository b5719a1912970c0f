"""Streaming grades and planned hours. Inputs are append-only; the other tables are static."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plangauge.functions.arithmetic import round_half_up
from plangauge.operators.joins import join_parents, roll_up, sum_by
from plangauge.params import Params
from plangauge.plans.evaluations import (
    CONSOLIDATION_KEY,
    HISTOGRAM_COLUMNS,
    exceptional_percentage,
    get_graded_evaluations,
    inadequate_percentage,
    mean_grade,
)
from plangauge.plans.hours import (
    aggregate_effort_by_delivery,
    effort_to_hours,
    get_plans_with_business_days,
)
from plangauge.plans.scope import UNIT_COLUMNS, require_no_unit_filter
from plangauge.plans.work import (
    PLAN_ID_COLUMN,
    join_selected_units,
    get_plans_in_period,
)
from plangauge.sources.tables import Tables
from plangauge.streaming.runner import LiveTable, build_running_totals_table


def live_unit_grades(
    evaluations: DataFrame, tables: Tables, params: Params
) -> LiveTable:
    """Build a live table of each unit's grade histogram, mean and inadequate/exceptional rates."""
    plans_df = join_selected_units(
        get_plans_in_period(tables, params), tables, params
    ).select(PLAN_ID_COLUMN, *UNIT_COLUMNS)
    consolidations_df = tables.consolidations.selectExpr(
        f"id AS {CONSOLIDATION_KEY}", PLAN_ID_COLUMN
    )

    def aggregate_batch(batch_df: DataFrame, units_df: DataFrame) -> DataFrame:
        graded_df = get_graded_evaluations(
            tables.replacing({"avaliacoes": batch_df}), params
        )
        counts_df = graded_df.select(CONSOLIDATION_KEY, *HISTOGRAM_COLUMNS)
        return sum_by(
            roll_up(counts_df, units_df, CONSOLIDATION_KEY, HISTOGRAM_COLUMNS),
            UNIT_COLUMNS,
            HISTOGRAM_COLUMNS,
        )

    return build_running_totals_table(
        "unit_grades",
        evaluations.drop("tipo_avaliacao_id", "updated_at"),
        join_parents(consolidations_df, plans_df, PLAN_ID_COLUMN).select(
            CONSOLIDATION_KEY, *UNIT_COLUMNS
        ),
        aggregate_batch,
        key=UNIT_COLUMNS,
        figures={
            "media_nota_pt": mean_grade(),
            "perc_inadequado": inadequate_percentage(),
            "perc_excepcional": exceptional_percentage(),
        },
        params=params,
    )


def live_delivery_hours(links: DataFrame, tables: Tables, params: Params) -> LiveTable:
    """Build a live table of each delivery's work plan link count and planned hours.

    The exact effort is stored alongside the rounded hours, so rounding errors do not accumulate.
    """
    require_no_unit_filter("delivery_hours", params)

    def aggregate_batch(batch_df: DataFrame, plans_df: DataFrame) -> DataFrame:
        return aggregate_effort_by_delivery(
            plans_df, tables.replacing({"planos_trabalhos_entregas": batch_df})
        )

    return build_running_totals_table(
        "delivery_hours",
        links.select(PLAN_ID_COLUMN, "plano_entrega_entrega_id", "forca_trabalho"),
        get_plans_with_business_days(tables, params).select(
            PLAN_ID_COLUMN, "dias_uteis"
        ),
        aggregate_batch,
        key=["id_entrega"],
        figures={"total_horas": round_half_up(effort_to_hours("esforco", params))},
        params=params,
    )
