"""Completion probabilities for upcoming deliveries, so that managers can intervene early.

The owning unit's history sets the baseline log odds. A logistic regression adjusts them using
features known at planning time: target size, duration, and whether the deadline falls after the
plan's end date. An upcoming delivery's own progress is never used as a feature.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log2,
    when,
)

from plangauge.functions.periods import before, within
from plangauge.operators.joins import lookup, sum_by
from plangauge.params import Params
from plangauge.plans.deliveries import (
    delivery_plans,
    is_complete,
    is_eligible,
    get_active_deliveries,
    with_plan,
)
from plangauge.plans.scope import whole_organisation
from plangauge.runtime.workspace import cached, materialize
from plangauge.sources.tables import Tables

# Pseudo-count that smooths each unit's completion rate towards the overall rate, reducing
# noise for units with few deliveries.
PRIOR_DELIVERIES = 5
_PENALTY = 0.01
_COUNT_COLUMNS = ("entregas", "concluidas")


@whole_organisation
def completion_risk(tables: Tables, params: Params) -> DataFrame:
    """Train on deliveries due before the period and score those due within it.

    Returns ``id_entrega``, the actual ``concluida`` status to date, and ``prob_conclusao``.
    """
    features = _build_features()
    eligible = get_active_deliveries(tables, params).filter(is_eligible())
    planned = with_plan(eligible, delivery_plans(tables, params, any_date=True))
    deliveries = planned.withColumns({**features, "concluida": is_complete()})
    history = materialize(
        deliveries.filter(before("prazo", params.period.start))
        .groupBy("unidade_id", *features)
        .agg(F.count("*").alias("entregas"), count_if("concluida").alias("concluidas"))
    )
    total, completed = (
        count or 0 for count in sum_by(history, [], _COUNT_COLUMNS).first()
    )
    overall_rate = (completed + 1) / (total + 2)
    adjustment = (
        _fit_adjustment(history, list(features), overall_rate)
        if 0 < completed < total
        else 0.0
    )

    baseline = _unit_log_odds(F.sum("entregas"), F.sum("concluidas"), overall_rate)
    unit_baselines = history.groupBy("unidade_id").agg(baseline.alias("historico"))
    upcoming = deliveries.filter(within("prazo", params.period))
    log_odds = (
        coalesce("historico", lit(math.log(overall_rate / (1 - overall_rate))))
        + adjustment
    )
    return lookup(
        upcoming, unit_baselines, "unidade_id", "left", spread_by="id_entrega"
    ).select(
        "id_entrega", "concluida", (1 / (1 + exp(-log_odds))).alias("prob_conclusao")
    )


def _build_features() -> dict[str, Column]:
    """Build non-null features, bucketed so that any input reduces to a few hundred combinations."""
    duration_days = datediff("prazo", coalesce("inicio", "data_inicio"))
    return {
        "tamanho_da_meta": F.round(log2("meta_planejada")),
        "duracao": F.round(log2(greatest(duration_days, lit(1)))),
        "apos_o_plano": when(datediff("prazo", "data_fim") > 0, 1.0).otherwise(0.0),
    }


def _unit_log_odds(total: Column, completed: Column, overall_rate: float) -> Column:
    successes = completed + PRIOR_DELIVERIES * overall_rate
    return log(successes / (total + PRIOR_DELIVERIES - successes))


def _fit_adjustment(
    history: DataFrame, features: list[str], overall_rate: float
) -> Column:
    """Fit the regression and return the feature-based adjustment to the unit's log odds.

    Similar deliveries are aggregated into weighted rows, so iteration cost does not grow with the data.
    """
    unit_window = Window.partitionBy("unidade_id")
    baseline = _unit_log_odds(
        *(F.sum(name).over(unit_window) for name in _COUNT_COLUMNS), overall_rate
    )
    buckets = sum_by(
        history.withColumn("base", F.round(baseline, 1)),
        ["base", *features],
        _COUNT_COLUMNS,
    )
    training_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        buckets.withColumn("label", col("concluidas") / col("entregas"))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="entregas", offsetCol="base", regParam=_PENALTY
    )
    with cached(training_df):
        model = regression.fit(training_df)
    # Round for reproducibility: the last digits depend on task completion order.
    terms = (
        col(name) * round(float(coef), 6)
        for name, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 6)))
