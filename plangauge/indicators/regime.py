"""Staff distribution across work regimes (on-site, hybrid, remote, etc.)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    countDistinct,
    lit,
    struct,
)

from plangauge.functions.arithmetic import percentage
from plangauge.functions.periods import label_at
from plangauge.functions.regimes import normalize_regime
from plangauge.operators.periods import (
    POSITION,
    change_from_previous,
    explode_periods,
    aggregate_per_period,
    period_key,
    with_periods,
)
from plangauge.operators.reshape import with_global_aggregate
from plangauge.operators.spelling import normalize_spelling
from plangauge.params import Params, Period
from plangauge.plans.scope import (
    without_unit_filter,
    apply_unit_filter,
    whole_organisation,
)
from plangauge.plans.work import (
    PLAN_ID_COLUMN,
    join_selected_units,
    staffed_plans,
    with_regime,
)
from plangauge.sources.tables import Tables


@whole_organisation
def regime_share(tables: Tables, params: Params) -> DataFrame:
    """Return the organisation-wide headcount and share of each regime.

    A person who changed regime during the period is counted in both. The denominator is the sum
    of the per-regime counts, so shares add up to 100.
    """
    keys = period_key(params)
    plans = explode_periods(with_regime(staffed_plans(tables, params), tables), params)
    people = aggregate_per_period(plans, [*keys, "modalidade", "id_servidor"])
    counts = people.groupBy(*keys, "modalidade").agg(
        count("*").alias("total_servidores")
    )
    return _with_overall_share(counts, keys)


def regime_share_by_unit(tables: Tables, params: Params) -> DataFrame:
    """Return regime headcounts and shares per unit acronym, to help identify outlier units."""
    keys = [*period_key(params), "unidade_sigla"]
    plans = with_regime(
        join_selected_units(staffed_plans(tables, params), tables, params), tables
    )
    regime_keys = [*keys, "modalidade"]
    name_agg = {"unidade_nome": "min(unidade_nome)"}
    people = aggregate_per_period(
        explode_periods(plans, params), [*regime_keys, "id_servidor"], **name_agg
    )
    counts = aggregate_per_period(
        people, regime_keys, **name_agg, total_servidores="count(*)"
    )
    return counts.select(
        *keys,
        "unidade_nome",
        "modalidade",
        "total_servidores",
        _share_within_group(*keys).alias("proporcao_na_unidade_perc"),
    )


def regime_share_ignoring_spelling(tables: Tables, params: Params) -> DataFrame:
    """Return regime shares per unit acronym, ignoring case, accents and trailing spaces.

    This matches the operational database's collation. Each merged acronym or regime is labelled
    with the spelling that sorts first among the period's plans.
    """
    assigned_plans = staffed_plans(tables, params)
    plans_with_units = join_selected_units(
        assigned_plans, tables, without_unit_filter(params)
    )
    plans = with_regime(plans_with_units, tables)
    for column, candidates, dimension in (
        ("unidade_sigla", plans_with_units, tables.units),
        ("modalidade", with_regime(assigned_plans, tables), tables.regimes),
    ):
        plans = normalize_spelling(
            plans,
            column,
            among=candidates,
            spread_by=PLAN_ID_COLUMN,
            no_larger_than=dimension,
        )
    counts = (
        apply_unit_filter(plans, params)
        .groupBy("unidade_sigla", "modalidade")
        .agg(_count_distinct_people())
    )
    return counts.withColumn(
        "proporcao_na_unidade_perc", _share_within_group("unidade_sigla")
    )


@whole_organisation
def latest_regime_share(tables: Tables, params: Params) -> DataFrame:
    """Return regime shares counting each person once, using their latest plan by start time.

    Ties are broken by the lowest plan id.
    """
    keys = period_key(params)
    age = lit("9999-12-31").cast("timestamp_ntz") - col("data_inicio")
    latest_plans = (
        explode_periods(staffed_plans(tables, params), params)
        .groupBy(*keys, "id_servidor")
        .agg(
            F.min(
                struct(age.alias("idade"), PLAN_ID_COLUMN, "tipo_modalidade_id")
            ).alias("plano")
        )
        .select(*keys, "plano.*")
    )
    grouped = with_regime(latest_plans, tables).groupBy(*keys, "modalidade")
    return _with_overall_share(grouped.agg(count("*").alias("total_servidores")), keys)


@whole_organisation
def regime_share_of_headcount(tables: Tables, params: Params) -> DataFrame:
    """Return regime shares of distinct headcount; they sum to over 100 if anyone changed regime."""
    keys = period_key(params)
    plans = explode_periods(with_regime(staffed_plans(tables, params), tables), params)
    counts = plans.groupingSets([[*keys, "modalidade"], keys], *keys, "modalidade").agg(
        _count_distinct_people()
    )
    return (
        _with_overall_total(counts, keys, "total_distintos", F.max("total_servidores"))
        .filter(col("modalidade").isNotNull())
        .withColumn("proporcao_perc", percentage("total_servidores", "total_distintos"))
    )


@whole_organisation
def regime_share_by_period(
    tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Return regime shares per period, with the period-over-period change in percentage points."""
    return regime_share(tables, with_periods(params, periods)).select(
        label_at(POSITION, periods).alias("periodo"),
        "modalidade",
        "total_servidores",
        "proporcao_perc",
        change_from_previous("proporcao_perc", "modalidade").alias("variacao_pp"),
    )


@whole_organisation
def standard_regime_share(
    tables: Tables, params: Params, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return shares of the three standard regimes, so that installations can be compared.

    Regime names are free text in each installation; see ``normalize_regime`` for the mapping and
    overrides. ``nomes_de_origem`` lists the source catalog names for each row, for review.
    """
    normalized_name = normalize_regime(col("nome"), overrides)
    normalized_tables = tables.replacing(
        {"tipos_modalidades": tables.regimes.withColumn("nome", normalized_name)}
    )
    source_names = tables.regimes.groupBy(normalized_name.alias("modalidade")).agg(
        array_join(array_sort(collect_set("nome")), " | ").alias("nomes_de_origem")
    )
    shares = regime_share(normalized_tables, params).join(
        source_names, "modalidade", "left"
    )
    return shares.fillna("", "nomes_de_origem")


def _count_distinct_people() -> Column:
    return countDistinct("id_servidor").alias("total_servidores")


def _share_within_group(*keys: str) -> Column:
    """Return a regime's share of its group. Window partitions hold only one row per regime."""
    return percentage(
        "total_servidores", F.sum("total_servidores").over(Window.partitionBy(*keys))
    )


def _with_overall_total(
    counts: DataFrame, keys: Sequence[str], output_column: str, total: Column
) -> DataFrame:
    """Add a column with the total across all regimes, per period if period ``keys`` are given."""
    if keys:
        return counts.withColumn(output_column, total.over(Window.partitionBy(*keys)))
    return with_global_aggregate(counts, output_column, total)


def _with_overall_share(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_overall_total(counts, keys, "soma", F.sum("total_servidores")).select(
        *counts.columns, percentage("total_servidores", "soma").alias("proporcao_perc")
    )
