"""Sensitivity of a unit's performance group to one or two outlier deliveries.

Subsets are not enumerated. The rate changes most when the excluded deliveries are all completed or
all incomplete, and the score changes most when the highest or lowest ratios are excluded. The
bounds therefore depend only on each unit acronym's totals and its few most extreme deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from plangauge.functions.arithmetic import percentage
from plangauge.indicators.execution import performance_group
from plangauge.params import Params
from plangauge.plans.deliveries import (
    attainment_ratio,
    get_eligible_deliveries,
    get_rated_units,
)
from plangauge.plans.scope import with_unit_metrics
from plangauge.sources.tables import Tables


def group_robustness(
    tables: Tables, params: Params, max_excluded: int = 2
) -> DataFrame:
    """Compute rate and score bounds per unit acronym, excluding up to ``max_excluded`` deliveries.

    At least one delivery is always retained. A metric is flagged as sensitive if its bounds fall in
    different performance groups. ``id_entrega_atipica`` is the delivery whose ratio is farthest from
    the acronym's exact mean, with ties broken by the lowest id.
    """
    if max_excluded < 1:
        raise ValueError("leave out at least one delivery")
    total, completed, ratio_sum = map(
        col, ("total_no_ciclo", "total_concluidas", "soma_razoes")
    )
    excluded_count = least(lit(max_excluded), total - 1)
    excluded_completed = least(excluded_count, completed)
    excluded_incomplete = least(excluded_count, total - completed)
    bound_exprs = {
        "taxa_minima": percentage(
            completed - excluded_completed, total - excluded_completed
        ),
        "taxa_maxima": percentage(completed, total - excluded_incomplete),
        "score_minimo": percentage(
            ratio_sum - zeroifnull("soma_maiores"), total - excluded_count
        ),
        "score_maximo": percentage(
            ratio_sum - zeroifnull("soma_menores"), total - excluded_count
        ),
    }
    unit_bounds = _aggregate_totals_and_extremes(
        tables, params, max_excluded
    ).withColumns(bound_exprs)
    return unit_bounds.select(
        "unidade_sigla",
        "total_no_ciclo",
        *_bounds_with_sensitivity_flag("taxa_minima", "taxa_maxima", "taxa_fragil"),
        *_bounds_with_sensitivity_flag("score_minimo", "score_maximo", "score_fragil"),
        "id_entrega_atipica",
    )


def _aggregate_totals_and_extremes(
    tables: Tables, params: Params, max_excluded: int
) -> DataFrame:
    """Return totals, sums of excludable top and bottom ratios, and the outlier id per unit acronym."""
    ratio = attainment_ratio().alias("razao")
    ratios_by_direction = get_eligible_deliveries(tables, params).select(
        "unidade_sigla",
        "id_entrega",
        ratio,
        explode(lit([True, False])).alias("maiores"),
    )
    # Spark applies the rank limit within each task, so even large units shuffle few rows.
    rank_window = Window.partitionBy("unidade_sigla", "maiores").orderBy(
        expr("IF(maiores, -razao, razao)"), "id_entrega"
    )
    ranked = ratios_by_direction.withColumn("lugar", row_number().over(rank_window))
    extremes = ranked.filter(col("lugar") <= max_excluded)
    # At maximum decimal precision, subtraction would round off the last decimal place.
    exact_sum = col("soma_razoes").cast("decimal(30, 8)")
    totals = get_rated_units(tables, params).select(
        "unidade_sigla", "total_no_ciclo", "total_concluidas", exact_sum
    )
    is_excludable = "lugar < total_no_ciclo"
    negated_deviation = expr("-abs(razao * total_no_ciclo - soma_razoes)")
    return (
        with_unit_metrics(extremes, totals, tables, params, spread_by="id_entrega")
        .groupBy(*totals.columns)
        .agg(
            expr(
                f"sum(razao) FILTER (WHERE {is_excludable} AND maiores) AS soma_maiores"
            ),
            expr(
                f"sum(razao) FILTER (WHERE {is_excludable} AND NOT maiores) AS soma_menores"
            ),
            F.min(struct(negated_deviation, "id_entrega"))["id_entrega"].alias(
                "id_entrega_atipica"
            ),
        )
    )


def _bounds_with_sensitivity_flag(
    min_column: str, max_column: str, flag_name: str
) -> tuple[str, str, Column]:
    return (
        min_column,
        max_column,
        (performance_group(min_column) != performance_group(max_column)).alias(
            flag_name
        ),
    )
