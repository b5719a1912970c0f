"""Work plan and delivery plan evaluations, aggregated into grade histograms.

Every grade metric derives from six counts: the total number of evaluations and one count for each
of the five grades. The counts are additive, so they roll up from evaluation to plan to unit. An
evaluation whose label is not on the grade scale counts toward the total only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from plangauge.functions.arithmetic import percentage, safe_divide
from plangauge.functions.grades import GRADES, parse_grade
from plangauge.operators.joins import lookup, roll_up, sum_by
from plangauge.operators.periods import explode_periods, period_key
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY, delivery_plans
from plangauge.plans.scope import (
    UNIT_COLUMNS,
    apply_unit_filter,
    apply_soft_delete_filter,
    with_unit,
)
from plangauge.plans.work import PLAN_ID_COLUMN, get_plans_in_period
from plangauge.sources.tables import Tables

CONSOLIDATION_KEY = "plano_trabalho_consolidacao_id"
GRADE_KEY = "tipo_avaliacao_nota_id"
TOTAL = "total_avaliacoes"
GRADE_COUNTS = {grade: f"qtd_nota_{grade}" for grade in GRADES}
HISTOGRAM_COLUMNS = (TOTAL, *GRADE_COUNTS.values())


def graded_total() -> Column:
    """Return the number of evaluations in a histogram that have a valid grade."""
    return expr(" + ".join(GRADE_COUNTS.values()))


def mean_grade() -> Column:
    """Return the mean grade of a histogram, or null if it has no valid grades."""
    weighted_sum = " + ".join(
        f"{grade} * {column}" for grade, column in GRADE_COUNTS.items()
    )
    return safe_divide(expr(weighted_sum), graded_total())


def inadequate_percentage() -> Column:
    """Return the percentage of all evaluations graded 2. Grade 1 means an unexecuted plan."""
    return percentage(GRADE_COUNTS[2], TOTAL)


def exceptional_percentage() -> Column:
    """Return the percentage of all evaluations graded 5."""
    return percentage(GRADE_COUNTS[5], TOTAL)


def get_graded_evaluations(tables: Tables, params: Params) -> DataFrame:
    """Return evaluations matching a grade row, with ``valor_nota`` and per-row histogram counts."""
    scale = tables.grade_rows.select(
        col("id").alias(GRADE_KEY), parse_grade(col("nota")).alias("valor_nota")
    )
    graded = lookup(
        apply_soft_delete_filter(tables.evaluations, params),
        scale,
        GRADE_KEY,
        "inner",
        spread_by="id",
    )
    counts = (
        f"IF(valor_nota = {grade}, 1, 0) AS {name}"
        for grade, name in GRADE_COUNTS.items()
    )
    return graded.selectExpr(
        CONSOLIDATION_KEY,
        DELIVERY_PLAN_KEY,
        GRADE_KEY,
        "avaliador_id",
        "created_at",
        "deleted_at IS NULL AS avaliacao_ativa",
        "valor_nota",
        f"1 AS {TOTAL}",
        *counts,
    )


def sum_over_work_plans(
    evaluations: DataFrame, plans: DataFrame, tables: Tables, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum histograms by the evaluation ``keys`` and every ``plans`` column except the plan id."""
    df = _join_work_plans(evaluations, plans, tables, keys)
    return sum_by(
        df,
        [name for name in df.columns if name not in HISTOGRAM_COLUMNS],
        HISTOGRAM_COLUMNS,
    )


def sum_over_units(
    evaluations: DataFrame, tables: Tables, params: Params, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum histograms of the period's work plans by ``unidade_id`` and the evaluation ``keys``."""
    plan_grades = _join_work_plans(
        evaluations, get_plans_in_period(tables, params), tables, keys
    )
    return _aggregate_by_unit(plan_grades, params, keys)


def work_plan_grades(tables: Tables, params: Params) -> DataFrame:
    """Return the histogram of the period's work plans per ``unidade_id``, including null."""
    return sum_over_units(get_graded_evaluations(tables, params), tables, params)


def get_delivery_plan_grades(tables: Tables, params: Params) -> DataFrame:
    """Return the histogram of the period's delivery plans per ``unidade_id``, including null."""
    grades = get_graded_evaluations(tables, params).select(
        DELIVERY_PLAN_KEY, *HISTOGRAM_COLUMNS
    )
    plans = delivery_plans(tables, params)
    return _aggregate_by_unit(
        roll_up(grades, plans, DELIVERY_PLAN_KEY, HISTOGRAM_COLUMNS), params
    )


def merge_unit_histograms(
    grades: DataFrame,
    tables: Tables,
    params: Params,
    keys: Sequence[str] = UNIT_COLUMNS,
) -> DataFrame:
    """Merge the histograms of unit ids that share the ``keys``, by default sigla and name."""
    filtered = apply_unit_filter(with_unit(grades, tables), params)
    return sum_by(filtered, [*period_key(params), *keys], HISTOGRAM_COLUMNS)


def unit_grades(tables: Tables, params: Params) -> DataFrame:
    """Return the histogram of the period's work plans per unit sigla and name."""
    return merge_unit_histograms(work_plan_grades(tables, params), tables, params)


def _join_work_plans(
    evaluations: DataFrame, plans: DataFrame, tables: Tables, keys: Sequence[str] = ()
) -> DataFrame:
    """Join histograms to work plans through consolidations, including soft-deleted ones."""
    consolidations = tables.consolidations.selectExpr(
        f"id AS {CONSOLIDATION_KEY}", PLAN_ID_COLUMN
    )
    grades = evaluations.select(CONSOLIDATION_KEY, *keys, *HISTOGRAM_COLUMNS)
    grades = roll_up(grades, consolidations, CONSOLIDATION_KEY, HISTOGRAM_COLUMNS)
    return roll_up(grades, plans, PLAN_ID_COLUMN, HISTOGRAM_COLUMNS)


def _aggregate_by_unit(
    plan_grades: DataFrame, params: Params, keys: Sequence[str] = ()
) -> DataFrame:
    group_keys = [*period_key(params), "unidade_id", *keys]
    return sum_by(explode_periods(plan_grades, params), group_keys, HISTOGRAM_COLUMNS)
