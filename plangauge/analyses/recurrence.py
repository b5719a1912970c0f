"""Recurring deliveries and their target revisions across planning cycles.

A recurring delivery gets a new id in each cycle, so deliveries are matched by name, ignoring case
and accents. A *series* groups the deliveries with the same name and owning unit. An *occurrence*
groups the deliveries in a series whose plans share a start date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, when

from plangauge.functions.text import delivery_name, normalize_text
from plangauge.indicators.execution import compare_to_target
from plangauge.plans.deliveries import (
    DELIVERY_PLAN_KEY,
    select_reporting_columns,
    is_eligible,
    with_plan,
)
from plangauge.sources.tables import Tables, exclude_deleted

_SERIES_KEYS = ("unidade_id", "serie")
_AMOUNT_COLUMNS = ("meta_planejada", "meta_executada")


def recurring_targets(tables: Tables) -> DataFrame:
    """Return the total target and progress per occurrence, for series with multiple occurrences.

    ``sequencia`` counts consecutive occurrences with the same ``resultado``, up to and including
    the current one. ``meta_anterior`` is the previous occurrence's target. A long streak of
    exceeding or missing an unchanged target indicates that it is not being revised. Time gaps
    between occurrences do not reset a streak.
    """
    # Window partitions hold one row per start date, regardless of the number of deliveries.
    series_window = Window.partitionBy(*_SERIES_KEYS)
    ordered_window = series_window.orderBy("inicio")
    occurrences = _aggregate_occurrences(tables).withColumns(
        {
            "nome_entrega": F.min("nome_entrega").over(series_window),
            "edicoes": count("*").over(series_window),
            "numero": row_number().over(ordered_window).cast("long"),
            "repete": col("resultado").eqNullSafe(
                lag("resultado").over(ordered_window)
            ),
            "meta_anterior": lag("meta_planejada").over(ordered_window),
        }
    )
    streak_start = F.max(when(~col("repete"), col("numero"))).over(ordered_window)
    return occurrences.filter("edicoes > 1").select(
        "unidade_id",
        "nome_entrega",
        "inicio",
        "total_entregas",
        *_AMOUNT_COLUMNS,
        "resultado",
        (col("numero") - streak_start + 1).alias("sequencia"),
        "meta_anterior",
    )


def _aggregate_occurrences(tables: Tables) -> DataFrame:
    """Aggregate non-deleted, named, eligible deliveries whose plans have a unit and a start date."""
    named_deliveries = exclude_deleted(tables.deliveries).filter(
        delivery_name().isNotNull()
    )
    plans = exclude_deleted(tables.delivery_plans).selectExpr(
        f"id AS {DELIVERY_PLAN_KEY}", "unidade_id", "date(data_inicio) AS inicio"
    )
    deliveries = with_plan(
        select_reporting_columns(named_deliveries).filter(is_eligible()).drop("inicio"),
        plans.dropna(),
    )
    sum_exprs = (
        F.sum(name).cast("decimal(18, 2)").alias(name) for name in _AMOUNT_COLUMNS
    )
    min_name = F.min("nome_entrega").alias("nome_entrega")
    return (
        deliveries.withColumn("serie", normalize_text("nome_entrega"))
        .groupBy(*_SERIES_KEYS, "inicio")
        .agg(min_name, count("*").alias("total_entregas"), *sum_exprs)
        .withColumn("resultado", compare_to_target())
    )
