"""Consistency checks that explain apparent discrepancies between a unit's indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit

from plangauge.functions.bands import first_match
from plangauge.functions.text import normalize_text
from plangauge.indicators.catalog import EXECUTION_AXIS
from plangauge.operators.joins import sum_by
from plangauge.operators.periods import explode_periods, period_key
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import get_cycle_deliveries
from plangauge.sources.tables import Tables


def execution_consistency(tables: Tables, params: Params) -> DataFrame:
    """Compute the execution indicators and run ``reconcile_execution`` without exporting them."""
    results = (indicator.compute(tables, params) for indicator in EXECUTION_AXIS)
    return reconcile_execution(*results, keys=period_key(params))


def reconcile_execution(
    rates: DataFrame, deliveries: DataFrame, scores: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare completion rates, delivery attainments and attainment scores per ``keys`` and unit acronym.

    Rate and score must cover the same deliveries, and the score can never be below the rate. The
    due counts can legitimately differ when a delivery's deadline is outside its plan's date range.
    """
    count_columns = ["ciclo_i02", "ciclo_i04", "vence_i02", "linhas_i03"]
    rate_column = "taxa_cumprimento_perc"
    score_column = "score_atingimento_perc"
    column_renames = {
        "total_no_ciclo": "ciclo_i02",
        "total_vence_no_periodo": "vence_i02",
    }
    indicator_dfs = [
        rates.withColumnsRenamed(column_renames),
        scores.withColumnRenamed("total_no_ciclo", "ciclo_i04"),
        deliveries.select(*keys, "unidade_sigla", lit(1).alias("linhas_i03")),
    ]
    # Union and group instead of joining so that null unit acronyms match each other.
    per_unit = sum_by(
        union_by_name(indicator_dfs),
        [*keys, "unidade_sigla"],
        [*count_columns, rate_column, score_column],
    )
    return per_unit.fillna(0, count_columns).withColumns(
        {
            "ciclo_confere": col("ciclo_i02") == col("ciclo_i04"),
            "score_confere": col(score_column) >= col(rate_column),
            "prazo_confere": col("vence_i02") == col("linhas_i03"),
        }
    )


def deliveries_without_target(tables: Tables, params: Params) -> DataFrame:
    """List deliveries with a missing, zero or negative target.

    These account for the difference between a unit acronym's registered and eligible counts.
    """
    target = col("meta_planejada")
    reason = first_match(
        {"Meta negativa": target < 0, "Meta zero": target == 0}, "Meta ausente"
    )
    ineligible = get_cycle_deliveries(tables, params).filter(
        target.isNull() | (target <= 0)
    )
    output_columns = (
        "id_entrega",
        "unidade_sigla",
        "nome_entrega",
        "meta_executada",
        reason.alias("motivo"),
    )
    return explode_periods(ineligible, params).select(
        *period_key(params), *output_columns
    )


def shared_siglas(tables: Tables) -> DataFrame:
    """Find acronyms (siglas) shared by multiple units, ignoring case, accents and trailing spaces.

    Units with identical acronyms are merged in the per-acronym indicators, but stay separate in the
    grade indicators if their names differ. Spelling variants are merged only when spelling
    differences are ignored.
    """
    units_with_acronym = tables.units.filter(col("sigla").isNotNull())
    acronym_counts = units_with_acronym.groupBy(
        normalize_text("sigla").alias("classe")
    ).agg(
        F.min("sigla").alias("unidade_sigla"),
        count("*").alias("total_unidades"),
        countDistinct("sigla").alias("total_grafias"),
        countDistinct("nome").alias("total_nomes"),
    )
    return acronym_counts.filter(col("total_unidades") > 1).drop("classe")
