"""Evaluation indicators: work-plan grades and their coherence with delivery-plan grades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from plangauge.functions.arithmetic import rounded_difference
from plangauge.functions.bands import (
    band_by_lower_bound,
    band_by_upper_bound,
    first_match,
)
from plangauge.operators.periods import period_key
from plangauge.params import Params
from plangauge.plans.evaluations import (
    GRADE_COUNTS,
    TOTAL,
    get_delivery_plan_grades,
    exceptional_percentage,
    inadequate_percentage,
    mean_grade,
    unit_grades,
    work_plan_grades,
)
from plangauge.plans.scope import UNIT_COLUMNS, apply_unit_filter, with_unit
from plangauge.sources.tables import Tables

# Lower bound of each band for the mean grade, inadequate share and exceptional share.
MEAN_GRADE_BANDS = {
    "Excepcional": 4.5,
    "Alto desempenho": 3.5,
    "Adequado": 2.5,
    "Inadequado": 1.5,
}
ALERT_LEVELS = {"Atencao critica": 30, "Atencao moderada": 15, "Observacao": 5}
RECOGNITION_LEVELS = {
    "Reconhecimento elevado": 40,
    "Desempenho diferenciado": 20,
    "Destaque pontual": 5,
}

# Maximum absolute difference between the two mean grades for each coherence class.
COHERENCE_CLASSES = {"Coerente": 1, "Divergencia moderada": 2}


def mean_grades(tables: Tables, params: Params) -> DataFrame:
    """Compute each unit's mean work-plan grade, with its range, histogram and band."""
    observed_grades = [
        when(col(count_column) > 0, grade)
        for grade, count_column in GRADE_COUNTS.items()
    ]
    grades_df = unit_grades(tables, params).withColumn("media_nota_pt", mean_grade())
    return grades_df.select(
        *period_key(params),
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        "media_nota_pt",
        least(*observed_grades).alias("nota_minima"),
        greatest(*observed_grades).alias("nota_maxima"),
        *GRADE_COUNTS.values(),
        band_by_lower_bound("media_nota_pt", MEAN_GRADE_BANDS, "Nao executado").alias(
            "faixa_desempenho"
        ),
    )


def inadequate_share(tables: Tables, params: Params) -> DataFrame:
    """Compute each unit's share of inadequate work-plan grades and its alert level."""
    shares_df = unit_grades(tables, params).select(
        *period_key(params),
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        col(GRADE_COUNTS[2]).alias("qtd_inadequado"),
        inadequate_percentage().alias("perc_inadequado"),
    )
    alert_level = band_by_lower_bound(
        "perc_inadequado", ALERT_LEVELS, "Baixa prevalencia"
    )
    return shares_df.withColumn("nivel_alerta", alert_level)


def exceptional_share(tables: Tables, params: Params) -> DataFrame:
    """Compute each unit's share of exceptional work-plan grades and its recognition level."""
    shares_df = unit_grades(tables, params).select(
        *period_key(params),
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        col(GRADE_COUNTS[5]).alias("qtd_excepcional"),
        exceptional_percentage().alias("perc_excepcional"),
    )
    recognition_level = band_by_lower_bound(
        "perc_excepcional", RECOGNITION_LEVELS, "Escala subutilizada"
    )
    return shares_df.withColumn("nivel_reconhecimento", recognition_level)


def grade_coherence(tables: Tables, params: Params) -> DataFrame:
    """Compare each unit's mean work-plan (PT) and delivery-plan (PE) grades.

    Individual grades well above the unit's results suggest grade inflation. If either plan type has
    only unrecognised labels, its mean is null and the unit is flagged as highly divergent for review.
    """
    grade_diff = col("diferenca_direcional")
    coherence = band_by_upper_bound(
        F.abs(grade_diff), COHERENCE_CLASSES, "Alta divergencia"
    )
    direction = first_match(
        {"PT > PE": grade_diff > 0, "PE > PT": grade_diff < 0}, "Sem diferenca"
    )
    return join_work_and_delivery_grades(tables, params).select(
        *period_key(params),
        "unidade_id",
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        "media_nota_pt",
        "total_avaliacoes_pe",
        "media_nota_pe",
        F.abs(grade_diff).alias("diferenca_absoluta"),
        grade_diff,
        coherence.alias("classificacao_coerencia"),
        direction.alias("direcao_divergencia"),
    )


def one_sided_units(tables: Tables, params: Params) -> DataFrame:
    """Return units excluded from ``grade_coherence`` because only one plan type was evaluated."""
    work_eval_count = col(TOTAL)
    delivery_eval_count = col("total_avaliacoes_pe")
    joined_df = join_work_and_delivery_grades(tables, params, how="full")
    return joined_df.filter(
        work_eval_count.isNull() | delivery_eval_count.isNull()
    ).select(
        *period_key(params),
        "unidade_id",
        *UNIT_COLUMNS,
        when(delivery_eval_count.isNull(), "PT").otherwise("PE").alias("lado_avaliado"),
        coalesce(work_eval_count, delivery_eval_count).alias("total_avaliacoes"),
    )


def join_work_and_delivery_grades(
    tables: Tables, params: Params, how: str = "inner"
) -> DataFrame:
    """Join the work-plan histogram and mean to the delivery-plan count and mean on unit id."""
    join_keys = [*period_key(params), "unidade_id"]
    work_grades_df = work_plan_grades(tables, params).withColumn(
        "media_nota_pt", mean_grade()
    )
    delivery_grades_df = get_delivery_plan_grades(tables, params).select(
        *join_keys,
        col(TOTAL).alias("total_avaliacoes_pe"),
        mean_grade().alias("media_nota_pe"),
    )
    joined_df = (
        work_grades_df.join(delivery_grades_df, join_keys, how)
        .filter(col("unidade_id").isNotNull())
        .withColumn(
            "diferenca_direcional", rounded_difference("media_nota_pt", "media_nota_pe")
        )
    )
    return apply_unit_filter(with_unit(joined_df, tables), params)
