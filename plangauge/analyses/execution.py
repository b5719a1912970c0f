"""Diagnostics and breakdowns of each unit's completion rate and attainment score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
)

from plangauge.functions.arithmetic import percentage
from plangauge.functions.bands import band_by_upper_bound, first_match
from plangauge.functions.periods import label_at, month_offset, on_or_before
from plangauge.operators.periods import POSITION, period_key, with_periods
from plangauge.params import Params, Period
from plangauge.plans.deliveries import (
    cycle_totals,
    get_due_deliveries,
    get_eligible_deliveries,
    get_rated_units,
)
from plangauge.plans.progress import latest_entry, progress_entries
from plangauge.plans.scope import apply_soft_delete_filter, with_unit_metrics
from plangauge.sources.tables import Tables

_RATE = "taxa_cumprimento_perc"
_SCORE = "score_atingimento_perc"

# Maximum percentage of deliveries without a target for each severity level.
MISSING_TARGET_LEVELS = {"Toleravel": 10, "Atencao": 20}


def execution_diagnosis(tables: Tables, params: Params) -> DataFrame:
    """Classify each sigla's execution pattern by its completion rate and attainment score.

    For example, a low completion rate with a high score means most deliveries narrowly miss
    their targets.
    """
    rate, score = col(_RATE), col(_SCORE)
    patterns = {
        "Metas subestimadas": _has_low_targets(),
        "Execucao consistente": (rate >= 90) & (score >= 90),
        "Execucao parcial generalizada": _has_low_completion_rate() & (score >= 70),
        "Subexecucao real": _has_low_completion_rate() & (score < 50),
        "Distribuicao bimodal": (rate >= 50) & (rate < 70) & (score >= 90),
    }
    diagnosis = first_match(patterns, "Sem padrao").alias("diagnostico")
    return get_rated_units(tables, params).select(
        *period_key(params), "unidade_sigla", "total_no_ciclo", _RATE, _SCORE, diagnosis
    )


def coverage_alerts(
    tables: Tables, params: Params, due_at_least: float = 60, small_below: int = 10
) -> DataFrame:
    """Flag completion rates affected by missing targets, later deadlines or a small sample size."""
    registered_count = col("total_cadastradas")
    eligible_count = col("total_no_ciclo")
    due_share = col("proporcao_vence_no_periodo_perc")
    totals = cycle_totals(tables, params)
    return totals.withColumn("perc_sem_meta", missing_target_percentage()).select(
        *period_key(params),
        "unidade_sigla",
        registered_count,
        eligible_count,
        "perc_sem_meta",
        due_share,
        band_by_upper_bound("perc_sem_meta", MISSING_TARGET_LEVELS, "Alerta").alias(
            "nivel_meta"
        ),
        coalesce(due_share < due_at_least, lit(False)).alias("ciclo_incompleto"),
        (eligible_count < small_below).alias("base_pequena"),
    )


def missing_target_percentage() -> Column:
    """Return the percentage of a sigla's registered deliveries that have no measurable target."""
    return percentage(expr("total_cadastradas - total_no_ciclo"), "total_cadastradas")


def execution_drilldown(tables: Tables, params: Params) -> DataFrame:
    """Return the due deliveries that need review.

    These are below target in units with low completion, or above target in units with low targets.
    """
    flagged_units = get_rated_units(tables, params).filter(
        _has_low_completion_rate() | _has_low_targets()
    )
    metrics = flagged_units.select(*period_key(params), "unidade_sigla", _RATE, _SCORE)
    attainment_pct = col("taxa_atingimento_perc")
    reasons = {
        "Nao cumprida": _has_low_completion_rate() & (attainment_pct < 100),
        "Rever meta": _has_low_targets() & (attainment_pct > 100),
    }
    return (
        with_unit_metrics(
            get_due_deliveries(tables, params), metrics, tables, params, "id_entrega"
        )
        .withColumn("motivo", first_match(reasons, None))
        .filter(col("motivo").isNotNull())
        .select(
            *period_key(params),
            "id_entrega",
            "unidade_sigla",
            attainment_pct,
            _RATE,
            _SCORE,
            "motivo",
        )
    )


def attainment_percentiles(
    tables: Tables, params: Params, accuracy: int = 1000
) -> DataFrame:
    """Compute the 10th, 50th and 90th attainment percentiles per sigla to show the spread.

    Percentiles are approximated with a mergeable sketch, with a relative rank error of at most
    ``1 / accuracy``.
    """
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "taxa_atingimento_perc", list(quantiles.values()), accuracy
    )
    percentiles = (estimates[index].alias(name) for index, name in enumerate(quantiles))
    per_sigla = get_due_deliveries(tables, params).groupBy("unidade_sigla")
    return per_sigla.agg(count("*").alias("total_entregas"), *percentiles)


def completion_by_cycle(
    tables: Tables, params: Params, cycles: Sequence[Period]
) -> DataFrame:
    """Compute the completion rate per sigla and cycle in a single pass over the deliveries."""
    totals = get_rated_units(tables, with_periods(params, cycles))
    cycle = label_at(POSITION, cycles).alias("ciclo")
    return totals.select(
        cycle, "unidade_sigla", "total_no_ciclo", "total_concluidas", _RATE
    )


def completion_at_month_ends(tables: Tables, params: Params) -> DataFrame:
    """Compute each sigla's completion rate as of every month end from the progress history.

    Progress can decrease, so a delivery may be complete at one month end and not at the next.
    """
    months = params.period.months()
    intervals = _build_progress_intervals(tables, params, len(months))
    delivery_intervals = get_eligible_deliveries(tables, params).join(
        intervals, "id_entrega", "left"
    )
    month_ends = (
        struct(
            lit(month.end).alias("data_referencia"),
            expr(
                "count_if(progresso_realizado >= meta_planejada"
                f" AND desde <= {index} AND {index} < ate)"
            ).alias("total_concluidas"),
        )
        for index, month in enumerate(months)
    )
    # Count each delivery once: by its last interval, or its unmatched row if it has no intervals.
    is_last_row = col("ate").isNull() | (col("ate") == len(months))
    totals = delivery_intervals.groupBy("unidade_sigla").agg(
        count_if(is_last_row).alias("total_no_ciclo"), array(*month_ends).alias("meses")
    )
    return totals.select("*", inline("meses")).select(
        "unidade_sigla",
        "data_referencia",
        "total_no_ciclo",
        "total_concluidas",
        percentage("total_concluidas", "total_no_ciclo").alias(_RATE),
    )


def _build_progress_intervals(
    tables: Tables, params: Params, month_count: int
) -> DataFrame:
    """Return each delivery's progress over half-open month intervals ``[desde, ate)``.

    Entries are first reduced to the latest per month, so a window partition has at most one row
    per month regardless of how often progress is reported.
    """
    period = params.period
    entries = progress_entries(
        apply_soft_delete_filter(tables.progress_entries, params)
    ).filter(
        col("progresso_realizado").isNotNull()
        & on_or_before("data_progresso", period.end)
    )
    month = greatest(month_offset("data_progresso", period), lit(0)).alias("desde")
    monthly = entries.groupBy("id_entrega", month).agg(latest_entry().alias("registro"))
    delivery_window = Window.partitionBy("id_entrega").orderBy("desde")
    end_month = lead("desde", default=month_count).over(delivery_window).alias("ate")
    return monthly.select(
        "id_entrega", "desde", end_month, "registro.progresso_realizado"
    )


def _has_low_completion_rate() -> Column:
    return col(_RATE) < 50


def _has_low_targets() -> Column:
    return (col(_RATE) >= 90) & (col(_SCORE) > 110)
