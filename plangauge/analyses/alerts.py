"""Unit alerts across all four indicator axes, and their persistence over consecutive periods.

A single bad cycle may be due to chance, late data entry or staff turnover. The same alert in
consecutive cycles suggests a problem with how the unit plans, allocates or grades its work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from plangauge.analyses.execution import (
    MISSING_TARGET_LEVELS,
    missing_target_percentage,
)
from plangauge.analyses.ownership import single_owner_share
from plangauge.audits.allocation import capacity_balance
from plangauge.functions.periods import label_at
from plangauge.functions.text import MISSING_LABEL
from plangauge.indicators.evaluation import ALERT_LEVELS
from plangauge.indicators.execution import PERFORMANCE_GROUPS
from plangauge.operators.periods import (
    POSITION,
    period_key,
    with_periods,
    find_consecutive_runs,
)
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params, Period
from plangauge.plans.deliveries import cycle_totals
from plangauge.plans.evaluations import (
    inadequate_percentage,
    merge_unit_histograms,
    work_plan_grades,
)
from plangauge.sources.tables import Tables

_SIGLA = "unidade_sigla"


@dataclass(frozen=True)
class AlertThresholds:
    """Percentage thresholds that trigger alerts. Most default to the indicators' band boundaries."""

    completion_below: float = min(PERFORMANCE_GROUPS.values())
    missing_targets_above: float = MISSING_TARGET_LEVELS["Atencao"]
    allocation_above: float = 100
    allocation_below: float = 40
    single_owner_from: float = 60
    inadequate_from: float = ALERT_LEVELS["Atencao moderada"]


def unit_alerts(
    tables: Tables, params: Params, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return each sigla's alerts for the period, with the rounded percentage in ``valor``.

    Null metrics trigger no alert. Rows without a sigla are excluded, as no unit is responsible
    for them.
    """
    completion_rate = col("taxa_cumprimento_perc")
    missing_target_pct = missing_target_percentage()
    allocated_pct = col("perc_alocado")
    single_owner_pct = col("perc_responsavel_unico")
    inadequate_pct = inadequate_percentage()

    def explode_alerts(metrics: DataFrame, *alerts: Column) -> DataFrame:
        return metrics.select(*period_key(params), _SIGLA, inline(array(*alerts)))

    alert_dfs = [
        explode_alerts(
            cycle_totals(tables, params),
            _build_alert_struct(
                "Baixo cumprimento",
                completion_rate,
                completion_rate < thresholds.completion_below,
            ),
            _build_alert_struct(
                "Metas ausentes",
                missing_target_pct,
                missing_target_pct > thresholds.missing_targets_above,
            ),
        ),
        explode_alerts(
            capacity_balance(tables, params),
            _build_alert_struct(
                "Acima da capacidade",
                allocated_pct,
                allocated_pct > thresholds.allocation_above,
            ),
            _build_alert_struct(
                "Baixa alocacao",
                allocated_pct,
                allocated_pct < thresholds.allocation_below,
            ),
        ),
        explode_alerts(
            single_owner_share(tables, params),
            _build_alert_struct(
                "Responsavel unico",
                single_owner_pct,
                single_owner_pct >= thresholds.single_owner_from,
            ),
        ),
        explode_alerts(
            merge_unit_histograms(
                work_plan_grades(tables, params), tables, params, [_SIGLA]
            ),
            _build_alert_struct(
                "Notas inadequadas",
                inadequate_pct,
                inadequate_pct >= thresholds.inadequate_from,
            ),
        ),
    ]
    return union_by_name(alert_dfs).filter(
        col("valor").isNotNull() & (col(_SIGLA) != MISSING_LABEL)
    )


def persistent_alerts(
    tables: Tables,
    params: Params,
    periods: Sequence[Period],
    thresholds: AlertThresholds = AlertThresholds(),
    at_least: int = 2,
) -> DataFrame:
    """Return one row per sigla, alert and run of ``at_least`` or more consecutive periods.

    The first and last values show whether the metric improved during the run. A run is
    ``em_aberto`` if it includes the last period. It ends at any period where the alert is not
    triggered or the metric is missing.
    """
    runs = find_consecutive_runs(
        unit_alerts(tables, with_periods(params, periods), thresholds),
        [_SIGLA, "alerta"],
        count("*").alias("total_periodos"),
        min_by("valor", POSITION).alias("valor_inicial"),
        max_by("valor", POSITION).alias("valor_final"),
    )
    return runs.filter(col("total_periodos") >= at_least).select(
        _SIGLA,
        "alerta",
        label_at("first", periods).alias("primeiro_periodo"),
        label_at("last", periods).alias("ultimo_periodo"),
        "total_periodos",
        "valor_inicial",
        "valor_final",
        (col("last") == len(periods) - 1).alias("em_aberto"),
    )


def _build_alert_struct(name: str, metric: Column, condition: Column) -> Column:
    return struct(lit(name).alias("alerta"), when(condition, metric).alias("valor"))
