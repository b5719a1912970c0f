"""Execution indicators: delivery completion and target attainment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.functions.bands import band_by_lower_bound, first_match
from plangauge.operators.periods import period_key
from plangauge.params import Params
from plangauge.plans.deliveries import get_due_deliveries, get_rated_units
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.sources.tables import Tables

# Minimum percentage for each performance group.
PERFORMANCE_GROUPS = {
    "A - Alto desempenho": 90,
    "B - Bom desempenho": 70,
    "C - Desempenho intermediario": 50,
}
LOWEST_GROUP = "D - Baixo desempenho"

# Official minimum attainment percentage for a delivery to count as partially completed.
PARTIAL_THRESHOLD = 70


def completion_rate(tables: Tables, params: Params) -> DataFrame:
    """Compute the share of eligible deliveries that reached their target, per unit acronym.

    The registered and due delivery counts show the sample size behind the rate. Units with a null
    acronym are grouped into one row, for which the official report omits the registered count.
    """
    has_sigla = col("unidade_sigla").isNotNull()
    return get_rated_units(tables, params).select(
        *period_key(params),
        *UNIT_COLUMNS,
        when(has_sigla, col("total_cadastradas")).alias("total_cadastradas"),
        "total_no_ciclo",
        "total_vence_no_periodo",
        "proporcao_vence_no_periodo_perc",
        "total_concluidas",
        "taxa_cumprimento_perc",
        performance_group("taxa_cumprimento_perc"),
    )


def attainment_index(tables: Tables, params: Params) -> DataFrame:
    """Compute mean attainment per unit acronym. Unlike the completion rate, partial progress counts."""
    return get_rated_units(tables, params).select(
        *period_key(params),
        *UNIT_COLUMNS,
        "total_no_ciclo",
        "score_atingimento_perc",
        performance_group("score_atingimento_perc"),
    )


def weighted_attainment(tables: Tables, params: Params) -> DataFrame:
    """Compute target-weighted attainment (total progress / total target) per unit acronym."""
    return get_rated_units(tables, params).select(
        *period_key(params),
        *UNIT_COLUMNS,
        "total_no_ciclo",
        round_half_up("soma_planejada").alias("soma_planejada"),
        round_half_up("soma_executada").alias("soma_executada"),
        percentage("soma_executada", "soma_planejada").alias("score_ponderado_perc"),
    )


def delivery_attainment(
    tables: Tables, params: Params, partial_from: float = PARTIAL_THRESHOLD
) -> DataFrame:
    """Compute the attainment and status of every eligible delivery due in the period."""
    return get_due_deliveries(tables, params).select(
        *period_key(params),
        "unidade_sigla",
        "id_entrega",
        "nome_entrega",
        "descricao_entrega",
        "meta_planejada",
        "meta_executada",
        "taxa_atingimento_perc",
        _classify_delivery_status(partial_from).alias("status_entrega"),
    )


def alternative_statuses(tables: Tables, params: Params) -> DataFrame:
    """Classify each due delivery on alternative three-level and five-level scales.

    The three-level scale compares progress directly with the target, not the rounded percentage.
    The five-level scale uses an 80% threshold for partial completion.
    """
    return get_due_deliveries(tables, params).select(
        *period_key(params),
        "id_entrega",
        "unidade_sigla",
        "taxa_atingimento_perc",
        compare_to_target().alias("status_tres_faixas"),
        _classify_delivery_status(partial_from=80).alias("status_limiar_80"),
    )


def compare_to_target() -> Column:
    """Classify ``meta_executada`` as above, equal to or below ``meta_planejada``."""
    progress = col("meta_executada")
    target = col("meta_planejada")
    status_rules = {"Superexecutada": progress > target, "No alvo": progress == target}
    return first_match(status_rules, "Subexecutada")


def performance_group(metric_column: str) -> Column:
    """Map a rounded rate or score to a performance group from A to D."""
    return band_by_lower_bound(metric_column, PERFORMANCE_GROUPS, LOWEST_GROUP).alias(
        "grupo_performance"
    )


def _classify_delivery_status(partial_from: float) -> Column:
    attainment_pct = col("taxa_atingimento_perc")
    status_rules = {
        "Superexecutada": attainment_pct > 100,
        "Concluida": attainment_pct == 100,
        "Parcialmente cumprida": attainment_pct >= partial_from,
        "Em andamento": attainment_pct > 0,
    }
    return first_match(status_rules, "Nao executada")
