"""History table of each person's unit and work regime, as non-overlapping date intervals.

Work plans can be duplicated or overlap, so counting them overstates headcount. Each person has one
effective plan per day: of the plans covering that day, the one with the latest start timestamp,
with ties broken by the lowest id. An earlier plan resumes when a later one ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from plangauge.functions.bands import first_match
from plangauge.operators.intervals import resolve_overlaps
from plangauge.plans.work import PLAN_ID_COLUMN, get_active_plans
from plangauge.runtime.workspace import temporary_stages
from plangauge.sources.store import Store
from plangauge.sources.tables import Tables

ASSIGNMENT_HISTORY_TABLE = "assignment_history"

_ASSIGNMENT_COLUMNS = ("unidade_id", "tipo_modalidade_id")


def write_assignment_history(store: Store, tables: Tables) -> DataFrame:
    """Overwrite the history table with ``build_assignment_intervals`` output and read it back."""
    with temporary_stages(store.spark), store.change() as transaction:
        transaction.replace(
            ASSIGNMENT_HISTORY_TABLE, build_assignment_intervals(tables)
        )
    return transaction.read(ASSIGNMENT_HISTORY_TABLE)


def build_assignment_intervals(tables: Tables) -> DataFrame:
    """Merge each person's consecutive days with the same effective unit and regime into intervals.

    Includes all non-deleted plans, regardless of date or status. Unit and regime comparisons are
    null-safe. ``mudanca`` records why an interval started: ``Entrada`` (the person's first),
    ``Retorno`` (after a gap), ``Unidade`` (unit change), or else ``Modalidade`` (regime change).
    """
    effective_plans = resolve_overlaps(
        _build_ranked_plan_intervals(tables), "id_servidor"
    )
    states = effective_plans.select(
        "id_servidor", "start", col("claim.post").alias("post")
    )
    # Each window partition has at most one row per day, regardless of the person's plan count.
    window = Window.partitionBy("id_servidor").orderBy("start")
    changes = states.withColumn("before", lag("post").over(window)).filter(
        "NOT post <=> before"
    )
    window_columns = {
        "stop": lead("start").over(window),
        "number": row_number().over(window),
    }
    change_reasons = {
        "Entrada": col("number") == 1,
        "Retorno": col("before").isNull(),
        "Unidade": ~col("before.unidade_id").eqNullSafe(col("post.unidade_id")),
    }
    intervals = changes.withColumns(window_columns).filter("post IS NOT NULL")
    return intervals.select(
        "id_servidor",
        date_from_unix_date("start").alias("inicio"),
        date_from_unix_date(col("stop") - 1).alias("fim"),
        "post.*",
        first_match(change_reasons, "Modalidade").alias("mudanca"),
    )


def _build_ranked_plan_intervals(tables: Tables) -> DataFrame:
    """Convert plans to half-open epoch-day intervals; the lowest ``claim`` takes precedence."""
    age = expr("TIMESTAMP_NTZ '1970-01-01' - data_inicio AS age")
    return get_active_plans(tables).select(
        "id_servidor",
        expr("unix_date(date(data_inicio)) AS start"),
        expr("unix_date(date(data_fim)) + 1 AS stop"),
        struct(age, PLAN_ID_COLUMN, struct(*_ASSIGNMENT_COLUMNS).alias("post")).alias(
            "claim"
        ),
    )
