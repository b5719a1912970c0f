"""Delivery outcomes by team size, individual workload and planned hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from plangauge.functions.arithmetic import percentage
from plangauge.functions.bands import band_by_upper_bound
from plangauge.functions.periods import within
from plangauge.indicators.workload import (
    LOAD,
    compare_to_unit_mean,
    compute_mean_loads,
    compute_person_loads,
    team_size_band,
)
from plangauge.operators.joins import sum_by
from plangauge.params import Params
from plangauge.plans.deliveries import (
    attainment_ratio,
    get_eligible_deliveries,
    is_complete,
    is_eligible,
    get_active_deliveries,
)
from plangauge.plans.hours import compute_delivery_effort, effort_to_hours
from plangauge.plans.work import (
    compute_team_sizes,
    unit_assignments,
    with_delivery_facts,
)
from plangauge.sources.tables import Tables

# Upper bounds of the hour bands: zero, then roughly one person-day, -week, -month and -year.
HOUR_BANDS = (0, 8, 40, 160, 1920)


def completion_by_team_size(tables: Tables, params: Params) -> DataFrame:
    """Compute the cycle's completion rate by delivery team size, counting people from any unit."""
    team_sizes = compute_team_sizes(tables, params)
    deliveries = get_eligible_deliveries(tables, params).join(
        team_sizes, "id_entrega", "left"
    )
    per_band = deliveries.fillna(0, "qtd_servidores").groupBy(team_size_band())
    counts = per_band.agg(
        count("*").alias("total_entregas"),
        count_if(is_complete()).alias("total_concluidas"),
    )
    return _with_completion_rate(counts, "total_entregas")


def completion_by_person_load(tables: Tables, params: Params) -> DataFrame:
    """Compute the completion rate of due deliveries by assignee load relative to the unit mean.

    A person's load includes all their deliveries, while the rate includes only those that are due
    and have a target. A shared delivery counts once per assignee.
    """
    due_deliveries = get_active_deliveries(tables, params).filter(
        is_eligible() & within("prazo", params.period)
    )
    outcomes = due_deliveries.select("id_entrega", is_complete().alias("concluida"))
    assignments = unit_assignments(tables, params)
    means = compute_mean_loads(compute_person_loads(assignments))
    loads = (
        with_delivery_facts(assignments, outcomes, tables, spread_by="id_servidor")
        .groupBy("unidade_sigla", "id_servidor")
        .agg(
            count("*").alias(LOAD),
            count("concluida").alias("total_atribuicoes"),
            count_if("concluida").alias("total_concluidas"),
        )
    )
    due_assignees = compare_to_unit_mean(loads, means, tables, params).filter(
        "total_atribuicoes > 0"
    )
    counts = sum_by(
        due_assignees,
        ["posicao_relativa_media"],
        ["total_atribuicoes", "total_concluidas"],
    )
    return _with_completion_rate(counts, "total_atribuicoes")


def attainment_by_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute the attainment score of the cycle's deliveries by planned-hours band."""
    upper_bounds = {f"ate_{bound}": bound for bound in HOUR_BANDS}
    band = band_by_upper_bound(
        effort_to_hours("esforco", params), upper_bounds, f"acima_{HOUR_BANDS[-1]}"
    )
    score = percentage(F.sum(attainment_ratio()), count("*"))
    return (
        get_eligible_deliveries(tables, params)
        .join(compute_delivery_effort(tables, params), "id_entrega", "left")
        .fillna(0, "esforco")
        .groupBy(band.alias("faixa_horas"))
        .agg(count("*").alias("total_entregas"), score.alias("score_atingimento_perc"))
    )


def _with_completion_rate(counts: DataFrame, total_column: str) -> DataFrame:
    return counts.withColumn(
        "taxa_cumprimento_perc", percentage("total_concluidas", total_column)
    )
