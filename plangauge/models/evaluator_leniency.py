"""Evaluator leniency estimates, controlling for the people each evaluator graded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from plangauge.functions.arithmetic import safe_divide
from plangauge.operators.joins import roll_up, sum_by
from plangauge.operators.linear_systems import solve_symmetric
from plangauge.params import Params
from plangauge.plans.evaluations import CONSOLIDATION_KEY, get_graded_evaluations
from plangauge.plans.scope import whole_organisation
from plangauge.plans.work import PLAN_ID_COLUMN, staffed_plans
from plangauge.runtime.workspace import materialize
from plangauge.sources.tables import Tables

_SUM_COLUMNS = ("weight", "points")


@whole_organisation
def evaluator_leniency(
    tables: Tables, params: Params, shrinkage: float = 5, precision: float = 5e-4
) -> DataFrame:
    """Return each evaluator's raw mean grade and ``nota_ajustada``, their grade for an average person.

    A grade is modelled as the overall mean plus an evaluator effect and a person effect. The fit
    is a ridge regression with L2 penalty ``shrinkage``, which keeps effects with few grades near
    zero. The normal equations are diagonally dominant by a margin of ``shrinkage``, so the
    residuals guarantee that every effect is accurate to within ``precision``.
    """
    symmetric_pairs_expr = (
        "stack(2, evaluator, person, person, evaluator) AS (id, other)"
    )
    couplings = materialize(
        _sum_grades_per_pair(tables, params).selectExpr(
            symmetric_pairs_expr, *_SUM_COLUMNS
        )
    )
    totals_by_id = materialize(
        sum_by(couplings, ["id"], _SUM_COLUMNS, count("*").alias("partners"))
    )
    overall_mean = totals_by_id.agg(F.sum("points") / F.sum("weight")).first()[0] or 0.0
    unknowns = totals_by_id.select(
        "id",
        (col("weight") + shrinkage).alias("diagonal"),
        (col("points") - overall_mean * col("weight")).alias("target"),
    )
    effects = solve_symmetric(unknowns, couplings, tolerance=precision * shrinkage)
    return (
        totals_by_id.filter("startswith(id, 'E')")
        .join(effects, "id")
        .select(
            expr("substring(id, 2) AS avaliador_id"),
            col("weight").alias("total_avaliacoes"),
            col("partners").alias("total_avaliados"),
            safe_divide("points", "weight").alias("media_nota"),
            (overall_mean + col("value")).alias("nota_ajustada"),
        )
    )


def _sum_grades_per_pair(tables: Tables, params: Params) -> DataFrame:
    """Count and sum the grades per ``evaluator`` and ``person``, prefixing ids by role."""
    grades = get_graded_evaluations(tables, params).dropna(
        subset=["avaliador_id", "valor_nota"]
    )
    df = grades.selectExpr(
        CONSOLIDATION_KEY, "avaliador_id", "1 AS weight", "valor_nota AS points"
    )
    consolidations = tables.consolidations.selectExpr(
        f"id AS {CONSOLIDATION_KEY}", PLAN_ID_COLUMN
    )
    df = roll_up(df, consolidations, CONSOLIDATION_KEY, _SUM_COLUMNS)
    df = roll_up(
        df,
        staffed_plans(tables, params).select(PLAN_ID_COLUMN, "id_servidor"),
        PLAN_ID_COLUMN,
        _SUM_COLUMNS,
    )
    pair_totals = sum_by(df, ["avaliador_id", "id_servidor"], _SUM_COLUMNS)
    prefixed_ids = "'E' || avaliador_id AS evaluator", "'P' || id_servidor AS person"
    return pair_totals.selectExpr(*prefixed_ids, *_SUM_COLUMNS)
