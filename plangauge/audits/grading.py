"""Audits of how evaluations are recorded and whether their labels parse as grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from plangauge.functions.grades import parse_grade, json_unquote
from plangauge.operators.joins import lookup, sum_by
from plangauge.operators.periods import period_key
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY
from plangauge.plans.evaluations import (
    CONSOLIDATION_KEY,
    GRADE_KEY,
    TOTAL,
    get_graded_evaluations,
    merge_unit_histograms,
    sum_over_units,
)
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.sources.tables import Tables, exclude_deleted

_TYPE_KEY = "tipo_avaliacao_id"
_LABEL_COLUMNS = ("tipo_avaliacao", "valor_nota", "descricao_nota")


def grade_scale(tables: Tables) -> DataFrame:
    """Parse the grade catalog to surface unrecognized labels before grades are averaged."""
    raw_grade = col("nota")
    return tables.grade_rows.select(
        "id",
        json_unquote(raw_grade).alias("nota_texto"),
        "descricao",
        parse_grade(raw_grade).alias("valor_nota"),
    )


def evaluation_volume(tables: Tables) -> DataFrame:
    """Count active and soft-deleted evaluations per evaluation type name."""
    counts_by_type = tables.evaluations.groupBy(_TYPE_KEY).agg(
        count("*").alias("total"),
        count_if(col("deleted_at").isNull()).alias("ativos"),
        count("deleted_at").alias("excluidos"),
    )
    labeled_counts = counts_by_type.join(_select_type_names(tables), _TYPE_KEY)
    return sum_by(labeled_counts, ["tipo_avaliacao"], ["total", "ativos", "excluidos"])


def grade_distribution(tables: Tables) -> DataFrame:
    """Count active evaluations per type and raw label, without normalizing spelling variants."""
    counts = (
        exclude_deleted(tables.evaluations)
        .groupBy(_TYPE_KEY, GRADE_KEY)
        .agg(count("*").alias(TOTAL))
    )
    labeled_counts = counts.join(_select_type_names(tables), _TYPE_KEY).join(
        _select_grade_labels(tables), GRADE_KEY
    )
    return sum_by(labeled_counts, _LABEL_COLUMNS, [TOTAL])


def evaluation_samples(tables: Tables, size: int = 20) -> DataFrame:
    """Return the first ``size`` raw evaluations by id for each of work (PT) and delivery (PE) plans."""
    evaluations = exclude_deleted(tables.evaluations)
    evaluations = lookup(
        evaluations, _select_type_names(tables), _TYPE_KEY, "inner", spread_by="id"
    )
    evaluations = lookup(
        evaluations, _select_grade_labels(tables), GRADE_KEY, "inner", spread_by="id"
    )
    return union_by_name(
        evaluations.filter(col(foreign_key).isNotNull())
        .select(lit(plan_type).alias("origem"), "id", *_LABEL_COLUMNS, "created_at")
        .orderBy("id")
        .limit(size)
        for plan_type, foreign_key in (
            ("PT", CONSOLIDATION_KEY),
            ("PE", DELIVERY_PLAN_KEY),
        )
    )


def undecoded_grades(tables: Tables, params: Params) -> DataFrame:
    """Return unparseable grade labels, which count toward a unit's total but not its histogram."""
    unparsed_grade_id = when(col("valor_nota").isNull(), col(GRADE_KEY))
    evaluations = get_graded_evaluations(tables, params).withColumn(
        "id_nota", unparsed_grade_id
    )
    counts = sum_over_units(evaluations, tables, params, keys=["id_nota"])
    group_keys = [*period_key(params), *UNIT_COLUMNS]
    # Each window partition has at most one row per grade catalog entry.
    unit_total = F.sum(TOTAL).over(Window.partitionBy(*group_keys))
    counts_by_label = merge_unit_histograms(
        counts, tables, params, [*UNIT_COLUMNS, "id_nota"]
    ).select(
        *group_keys,
        "id_nota",
        col(TOTAL).alias("qtd_avaliacoes"),
        unit_total.alias("total_avaliacoes_pt"),
    )
    labels = tables.grade_rows.selectExpr("id AS id_nota", "nota")
    return lookup(
        counts_by_label, labels, "id_nota", "inner", spread_by="unidade_sigla"
    ).select(*group_keys, "id_nota", "nota", "qtd_avaliacoes", "total_avaliacoes_pt")


def _select_type_names(tables: Tables) -> DataFrame:
    return tables.evaluation_types.selectExpr(
        f"id AS {_TYPE_KEY}", "nome AS tipo_avaliacao"
    )


def _select_grade_labels(tables: Tables) -> DataFrame:
    return tables.grade_rows.selectExpr(
        f"id AS {GRADE_KEY}", "nota AS valor_nota", "descricao AS descricao_nota"
    )
