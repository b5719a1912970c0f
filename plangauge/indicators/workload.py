"""Distribution of deliveries across each unit's staff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from plangauge.functions.arithmetic import safe_divide
from plangauge.functions.bands import band_by_upper_bound, first_match
from plangauge.operators.periods import aggregate_per_period, period_key
from plangauge.params import Params
from plangauge.plans.scope import (
    NAME_RANK_COLUMN,
    UNIT_COLUMNS,
    with_name_from_rank,
    with_unit_metrics,
)
from plangauge.plans.work import unit_assignments, with_person_name
from plangauge.sources.tables import Tables

LOAD = "qtd_entregas_por_servidor"
UNIT_MEAN = "media_entregas_por_servidor_unidade"
_PERSON_COLUMNS = (
    "id_servidor",
    "nome_servidor",
    LOAD,
    UNIT_MEAN,
    "posicao_relativa_media",
)
_MIN_NAME_RANK_AGG = {NAME_RANK_COLUMN: f"min({NAME_RANK_COLUMN})"}

# Team size bands and their inclusive upper bounds.
TEAM_SIZE_BANDS = {
    "0 servidores": 0,
    "1 servidor": 1,
    "2 servidores": 2,
    "3 servidores": 3,
}
LARGEST_TEAM_BAND = "4+ servidores"


def deliveries_per_person(tables: Tables, params: Params) -> DataFrame:
    """Count distinct deliveries per person and unit acronym, and compare to the acronym's mean."""
    keys = period_key(params)
    loads = compute_person_loads(unit_assignments(tables, params), keys)
    # The means read the same columns as the result, so Spark computes the loads only once.
    comparison = compare_to_unit_mean(
        loads,
        compute_mean_loads(loads, keys, counting=NAME_RANK_COLUMN),
        tables,
        params,
    )
    with_unit_names = with_name_from_rank(comparison, tables, spread_by="id_servidor")
    return with_person_name(with_unit_names, tables).select(
        *keys, *UNIT_COLUMNS, *_PERSON_COLUMNS
    )


def deliveries_per_person_with_unlinked(tables: Tables, params: Params) -> DataFrame:
    """Count deliveries per person, including people with none linked as 0, which lowers the mean."""
    keys = period_key(params)
    loads = compute_person_loads(
        unit_assignments(tables, params, keep_unlinked=True), keys
    )
    comparison = compare_to_unit_mean(
        loads, compute_mean_loads(loads, keys), tables, params
    )
    return with_person_name(comparison, tables).select(
        *keys, "unidade_sigla", *_PERSON_COLUMNS
    )


def responsibility_size(tables: Tables, params: Params) -> DataFrame:
    """Count deliveries per unit acronym and team size band.

    A delivery shared by several acronyms is counted in each, using only that acronym's staff.
    """
    keys = period_key(params)
    team_sizes = compute_team_sizes(unit_assignments(tables, params), keys)
    band_counts = aggregate_per_period(
        team_sizes.select("*", team_size_band()),
        [*keys, "unidade_sigla", "tamanho_grupo_responsavel"],
        **_MIN_NAME_RANK_AGG,
        total_entregas_na_categoria="count(*)",
    )
    with_unit_names = with_name_from_rank(
        band_counts, tables, spread_by="tamanho_grupo_responsavel"
    )
    return with_unit_names.select(
        *keys, *UNIT_COLUMNS, "tamanho_grupo_responsavel", "total_entregas_na_categoria"
    )


def compute_person_loads(assignments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count assigned deliveries per ``keys``, unit acronym and person."""
    group_keys = [*keys, "unidade_sigla", "id_servidor"]
    return aggregate_per_period(
        assignments, group_keys, **_MIN_NAME_RANK_AGG, **{LOAD: "count(id_entrega)"}
    )


def compute_mean_loads(
    loads: DataFrame, keys: Sequence[str] = (), counting: str = "*"
) -> DataFrame:
    """Compute the mean load per ``keys`` and unit acronym.

    People are counted with ``counting``, which must be ``*`` or a column without nulls.
    """
    group_keys = [*keys, "unidade_sigla"]
    totals = aggregate_per_period(
        loads, group_keys, carried=f"sum({LOAD})", people=f"count({counting})"
    )
    return totals.select(
        *group_keys, safe_divide(col("carried"), col("people")).alias(UNIT_MEAN)
    )


def compare_to_unit_mean(
    loads: DataFrame, means: DataFrame, tables: Tables, params: Params
) -> DataFrame:
    """Add the unit acronym's rounded mean load and label each person as above, below or at it."""
    load, mean = col(LOAD), col(UNIT_MEAN)
    conditions = {"Acima da media": load > mean, "Abaixo da media": load < mean}
    joined = with_unit_metrics(loads, means, tables, params, spread_by="id_servidor")
    return joined.withColumn(
        "posicao_relativa_media", first_match(conditions, "Na media")
    )


def compute_team_sizes(assignments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count assigned people (``qtd_servidores``) per ``keys``, unit acronym and delivery."""
    group_keys = [*keys, "unidade_sigla", "id_entrega"]
    return aggregate_per_period(
        assignments, group_keys, **_MIN_NAME_RANK_AGG, qtd_servidores="count(*)"
    )


def team_size_band() -> Column:
    """Return the team size band for ``qtd_servidores``."""
    return band_by_upper_bound(
        "qtd_servidores", TEAM_SIZE_BANDS, LARGEST_TEAM_BAND
    ).alias("tamanho_grupo_responsavel")
