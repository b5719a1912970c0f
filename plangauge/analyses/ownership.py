"""Concentration risk: how much of a unit's work depends on a single person or delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, struct, when

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.periods import label_at
from plangauge.indicators.workload import (
    LOAD,
    UNIT_MEAN,
    compare_to_unit_mean,
    compute_mean_loads,
    compute_person_loads,
    compute_team_sizes,
)
from plangauge.operators.components import find_connected_components
from plangauge.operators.joins import lookup
from plangauge.operators.periods import (
    POSITION,
    change_from_previous,
    period_key,
    with_periods,
)
from plangauge.params import Params, Period
from plangauge.plans.deliveries import (
    attainment_percentage,
    select_reporting_columns,
    is_eligible,
)
from plangauge.plans.hours import (
    effort_to_hours,
    compute_link_effort,
    compute_unit_capacity,
    get_unit_plans_with_business_days,
)
from plangauge.plans.scope import (
    without_unit_filter,
    apply_unit_filter,
    whole_organisation,
)
from plangauge.plans.work import (
    staffed_plans,
    unit_assignments,
    with_links,
    with_person_name,
)
from plangauge.runtime.workspace import materialize
from plangauge.sources.tables import Tables


def single_owner_share(tables: Tables, params: Params) -> DataFrame:
    """Compute the share of each sigla's deliveries that have only one assignee from that sigla."""
    return _count_single_owner_deliveries(
        unit_assignments(tables, params), period_key(params)
    )


def single_owner_trend(
    tables: Tables, params: Params, cycles: Sequence[Period]
) -> DataFrame:
    """Compute ``single_owner_share`` for each cycle, with the change from the previous cycle."""
    return single_owner_share(tables, with_periods(params, cycles)).select(
        label_at(POSITION, cycles).alias("ciclo"),
        "unidade_sigla",
        "total_entregas",
        "responsavel_unico",
        "perc_responsavel_unico",
        change_from_previous("perc_responsavel_unico", "unidade_sigla").alias(
            "variacao_pp"
        ),
    )


def single_owner_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute the share of each sigla's hours that is allocated to single-owner deliveries.

    An unweighted count overstates the risk when these deliveries are small and understates it
    when they are large.
    """
    has_single_owner = col("qtd_servidores") == 1
    totals = (
        _aggregate_effort_and_headcount(tables, params)
        .groupBy("unidade_sigla")
        .agg(
            count_if(has_single_owner).alias("responsavel_unico"),
            effort_to_hours(F.sum("esforco"), params).alias("todas"),
            effort_to_hours(
                F.sum(when(has_single_owner, col("esforco")).otherwise(0)), params
            ).alias("sozinhas"),
        )
    )
    return totals.select(
        "unidade_sigla",
        "responsavel_unico",
        round_half_up("todas").alias("horas_alocadas"),
        round_half_up("sozinhas").alias("horas_responsavel_unico"),
        percentage("sozinhas", "todas").alias("perc_horas_responsavel_unico"),
    )


def overloaded_sole_owners(tables: Tables, params: Params) -> DataFrame:
    """Return people above their sigla's mean load who are also the sole owner of a delivery.

    ``entregas_exclusivas`` counts deliveries with no other assignee in the sigla, and
    ``entregas_sem_cobertura`` those with no other assignee in any unit. These people pose the
    highest key-person risk.
    """
    person_keys = ["unidade_sigla", "id_servidor"]
    assignments = unit_assignments(tables, without_unit_filter(params))
    global_sole_owners = _find_single_owner_groups(
        assignments, ["id_entrega"]
    ).withColumn("sem_cobertura", lit(True))
    sole_owner_counts = (
        _find_single_owner_groups(assignments, ["unidade_sigla", "id_entrega"])
        .join(global_sole_owners, ["id_entrega", "id_servidor"], "left")
        .groupBy(*person_keys)
        .agg(
            count("*").alias("entregas_exclusivas"),
            count("sem_cobertura").alias("entregas_sem_cobertura"),
        )
    )
    loads = compute_person_loads(assignments)
    loads_with_mean = compare_to_unit_mean(
        loads, compute_mean_loads(loads), tables, params
    )
    overloaded = apply_unit_filter(
        loads_with_mean.filter(col(LOAD) > col(UNIT_MEAN)), params
    )
    return with_person_name(
        overloaded.join(sole_owner_counts, person_keys), tables
    ).select(
        *person_keys,
        "nome_servidor",
        LOAD,
        UNIT_MEAN,
        "entregas_exclusivas",
        "entregas_sem_cobertura",
    )


def dominant_deliveries(
    tables: Tables, params: Params, dominance_threshold: float = 50
) -> DataFrame:
    """Return each sigla's top delivery by hours, with its capacity share, headcount and attainment."""
    per_delivery = _aggregate_effort_and_headcount(tables, params)
    sort_key = struct(-col("esforco"), "id_entrega", "esforco", "qtd_servidores")
    top_deliveries = per_delivery.groupBy("unidade_sigla").agg(
        F.min(sort_key).alias("entrega")
    )
    share = percentage(effort_to_hours("esforco", params), "horas_disponiveis")
    return (
        top_deliveries.select("unidade_sigla", "entrega.*")
        .join(compute_unit_capacity(tables, params), "unidade_sigla")
        .join(
            select_reporting_columns(tables.deliveries).filter(is_eligible()),
            "id_entrega",
            "left",
        )
        .select(
            "unidade_sigla",
            "id_entrega",
            share.alias("proporcao_horas_perc"),
            (share > dominance_threshold).alias("dominante"),
            "qtd_servidores",
            attainment_percentage().alias("taxa_atingimento_perc"),
        )
    )


@whole_organisation
def collaboration_groups(tables: Tables, params: Params) -> DataFrame:
    """Find the connected components of people linked by shared deliveries.

    A group of size 1 is a person who works alone.
    """
    links = with_links(staffed_plans(tables, params), tables)
    components = find_connected_components(
        links.selectExpr("id_servidor AS member", "id_entrega AS item")
    )
    members = materialize(components.toDF("id_servidor", "grupo_id"))
    group_sizes = members.groupBy("grupo_id").agg(count("*").alias("tamanho_grupo"))
    multi_member_groups = group_sizes.filter(col("tamanho_grupo") > 1)
    members_with_size = lookup(
        members, multi_member_groups, "grupo_id", "left", spread_by="id_servidor"
    )
    return members_with_size.select("id_servidor", "grupo_id", "tamanho_grupo").fillna(
        1
    )


def _aggregate_effort_and_headcount(tables: Tables, params: Params) -> DataFrame:
    """Sum ``esforco`` and count distinct people per sigla and delivery."""
    links = compute_link_effort(
        get_unit_plans_with_business_days(tables, params), tables
    )
    return links.groupBy("unidade_sigla", "id_entrega").agg(
        F.sum("esforco").alias("esforco"),
        countDistinct("id_servidor").alias("qtd_servidores"),
    )


def _count_single_owner_deliveries(
    assignments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    counts = (
        compute_team_sizes(assignments, keys)
        .groupBy(*keys, "unidade_sigla")
        .agg(
            count("*").alias("total_entregas"),
            count_if(col("qtd_servidores") == 1).alias("responsavel_unico"),
        )
    )
    share = percentage("responsavel_unico", "total_entregas")
    return counts.withColumn("perc_responsavel_unico", share)


def _find_single_owner_groups(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups that have exactly one distinct person, along with that person's id."""
    id_bounds = assignments.groupBy(*keys).agg(
        F.min("id_servidor").alias("id_servidor"), F.max("id_servidor").alias("ultimo")
    )
    return id_bounds.filter(col("id_servidor") == col("ultimo")).drop("ultimo")
