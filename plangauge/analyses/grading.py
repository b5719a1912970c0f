"""Analyses of whether a unit's grades reflect performance or grading bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest

from plangauge.functions.bands import first_match
from plangauge.functions.periods import label_at
from plangauge.indicators.evaluation import join_work_and_delivery_grades
from plangauge.operators.periods import (
    POSITION,
    change_from_previous,
    period_key,
    with_periods,
)
from plangauge.params import Params, Period
from plangauge.plans.evaluations import (
    GRADE_COUNTS,
    TOTAL,
    exceptional_percentage,
    graded_total,
    inadequate_percentage,
    mean_grade,
    unit_grades,
)
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.sources.tables import Tables


def scale_profiles(
    tables: Tables,
    params: Params,
    inadequate_from: float = 15,
    exceptional_from: float = 20,
    fragile_below: int = 5,
) -> DataFrame:
    """Classify units by their share of extreme grades, flagging uniform grades and small samples."""
    is_harsh = col("perc_inadequado") >= inadequate_from
    is_generous = col("perc_excepcional") >= exceptional_from
    profiles = {
        "Polarizado": is_harsh & is_generous,
        "Problematico": is_harsh,
        "Diferenciado": is_generous,
    }
    mode_count = greatest(*GRADE_COUNTS.values())
    shares = unit_grades(tables, params).withColumns(
        {
            "perc_inadequado": inadequate_percentage(),
            "perc_excepcional": exceptional_percentage(),
        }
    )
    return shares.select(
        *period_key(params),
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        "perc_inadequado",
        "perc_excepcional",
        first_match(profiles, "Conservador").alias("perfil"),
        ((mode_count > 0) & (mode_count == graded_total())).alias("nota_unica"),
        (col(TOTAL) < fragile_below).alias("base_fragil"),
    )


def grading_diagnosis(tables: Tables, params: Params) -> DataFrame:
    """Distinguish excellence from lenient or pro forma grading, using the unit's grade as a check."""
    mean, exceptional_pct, grade_gap = map(
        col, ("media_nota_pt", "perc_excepcional", "diferenca_direcional")
    )
    is_consistent = grade_gap.between(-1, 1)
    has_high_grades = (mean >= 3.5) & (exceptional_pct >= 20)
    patterns = {
        "Excelencia genuina": has_high_grades & is_consistent,
        "Avaliacao por cordialidade": has_high_grades & (grade_gap > 2),
        "Uso pro forma": (col(GRADE_COUNTS[3]) == graded_total()) & is_consistent,
        "Desempenho consistente medio": (mean >= 2.5)
        & (mean < 3.5)
        & (exceptional_pct < 20)
        & is_consistent,
        "Problemas reconhecidos": (mean < 2.5)
        & (exceptional_pct == 0)
        & (grade_gap <= 1),
    }
    diagnosis = first_match(patterns, "Sem padrao").alias("diagnostico")
    joined_grades = join_work_and_delivery_grades(tables, params).withColumn(
        "perc_excepcional", exceptional_percentage()
    )
    key_columns = [*period_key(params), "unidade_id"]
    return joined_grades.select(
        *key_columns, "unidade_sigla", mean, exceptional_pct, grade_gap, diagnosis
    )


def grades_by_period(
    tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Return the mean grade, its change and the extreme-grade shares per unit and period."""
    metrics = _compute_period_metrics(tables, params, periods)
    return metrics.select(
        label_at(POSITION, periods).alias("periodo"),
        *UNIT_COLUMNS,
        col("total").alias("total_avaliacoes_pt"),
        col("media").alias("media_nota_pt"),
        col("inadequado").alias("perc_inadequado"),
        col("excepcional").alias("perc_excepcional"),
        change_from_previous("media", *UNIT_COLUMNS).alias("variacao_media"),
    )


def grade_trend(
    tables: Tables, params: Params, earlier: Period, later: Period
) -> DataFrame:
    """Compare each unit's grades across two periods (column suffixes ``_s1`` and ``_s2``).

    A larger share of top grades indicates improvement if the mean also rose, and possible
    leniency otherwise.
    """
    pivot_columns = (
        expr(
            f"max({metric}) FILTER (WHERE {POSITION} = {index}) AS {metric}_s{index + 1}"
        )
        for metric in ("total", "media", "inadequado", "excepcional")
        for index in (0, 1)
    )
    units = (
        _compute_period_metrics(tables, params, [earlier, later])
        .groupBy(*UNIT_COLUMNS)
        .agg(*pivot_columns)
    )
    has_more_top_grades = col("excepcional_s2") > col("excepcional_s1")
    trends = {
        "Sem comparacao": col("media_s1").isNull() | col("media_s2").isNull(),
        "Melhora genuina": has_more_top_grades & (col("media_s2") > col("media_s1")),
        "Possivel leniencia": has_more_top_grades,
    }
    zero_filled = units.fillna(0, ["total_s1", "total_s2"])
    return zero_filled.withColumn("leitura", first_match(trends, "Sem alta"))


def _compute_period_metrics(
    tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Compute grade metrics per unit and period. A plan counts in every period it overlaps."""
    metrics = {
        "total": col(TOTAL),
        "media": mean_grade(),
        "inadequado": inadequate_percentage(),
        "excepcional": exceptional_percentage(),
    }
    return unit_grades(tables, with_periods(params, periods)).withColumns(metrics)
