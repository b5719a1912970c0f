"""End-to-end jobs for the four axes: audit the inputs, export the indicators, return a checklist.

A failed check is a warning to report with the results; it never blocks the exports. Metrics that
are already in an export are read from it rather than recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from plangauge.audits import allocation, completeness, grading, listings
from plangauge.audits.consistency import reconcile_execution
from plangauge.functions.grades import GRADES
from plangauge.functions.text import MISSING_LABEL
from plangauge.indicators import catalog
from plangauge.jobs.report import export_indicators
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY
from plangauge.plans.evaluations import CONSOLIDATION_KEY, graded_total
from plangauge.plans.work import PLAN_ID_COLUMN, get_delivery_links, get_plans_in_period
from plangauge.sources.tables import Tables, exclude_deleted


def regime_axis(tables: Tables, params: Params, output: str | None = None) -> DataFrame:
    """Export the regime shares and check the completeness of the regime data."""
    audits = {
        "regime_catalog": listings.regime_catalog(tables).orderBy("nome", "id"),
        "regime_fill": completeness.regime_fill(tables),
        "plans_per_regime": completeness.plans_per_regime(tables).orderBy(
            desc("total_planos"), "modalidade"
        ),
    }
    exports = export_indicators(catalog.REGIME_AXIS, tables, params, output, audits)
    missing_regime = exports.read(catalog.REGIME_SHARE.name).filter(
        col("modalidade") == MISSING_LABEL
    )
    metrics = [
        exports.read("regime_catalog").agg(F.count("*").alias("regimes_cadastrados")),
        exports.read("regime_fill").select("perc_preenchido"),
        get_plans_in_period(tables, params).agg(
            F.count("*").alias("planos_no_periodo")
        ),
        missing_regime.agg(_sum_or_zero("proporcao_perc").alias("perc_nao_informado")),
    ]
    checks = {
        "regimes_cadastrados": _is_positive,
        "perc_preenchido": lambda value: value >= 80,
        "planos_no_periodo": _is_positive,
        "perc_nao_informado": lambda value: value <= 10,
    }
    return _build_checklist(metrics, checks)


def execution_axis(
    tables: Tables, params: Params, output: str | None = None
) -> DataFrame:
    """Export the three execution indicators and reconcile the exports per unit acronym."""
    audits = {"delivery_quality": completeness.delivery_quality(tables)}
    exports = export_indicators(catalog.EXECUTION_AXIS, tables, params, output, audits)
    return reconcile_execution(
        *(exports.read(indicator.name) for indicator in catalog.EXECUTION_AXIS)
    )


def workload_axis(
    tables: Tables, params: Params, output: str | None = None
) -> DataFrame:
    """Export the four workload indicators and check the completeness of links and effort shares."""
    audits = {
        "plan_quality": completeness.plan_quality(tables),
        "link_quality": completeness.link_quality(tables),
        "most_loaded_people": allocation.most_loaded_people(tables).orderBy(
            desc("qtd_entregas_vinculadas"), "id_servidor", "unidade_sigla"
        ),
        "effort_fill_by_unit": completeness.effort_fill_by_unit(tables).orderBy(
            "perc_preenchido", "unidade_sigla"
        ),
        "plans_per_year": completeness.plans_per_year(tables).orderBy(
            desc("ano_inicio")
        ),
    }
    exports = export_indicators(catalog.WORKLOAD_AXIS, tables, params, output, audits)
    links_per_plan = (
        get_delivery_links(tables)
        .groupBy(PLAN_ID_COLUMN)
        .agg(F.count("*").alias("vinculos"))
    )
    plans = get_plans_in_period(tables, params).join(
        links_per_plan, PLAN_ID_COLUMN, "left"
    )
    low_fill_units = exports.read("effort_fill_by_unit").filter(
        col("perc_preenchido") < 50
    )
    link_quality = exports.read("link_quality")
    metrics = [
        plans.agg(
            F.count("*").alias("planos_no_periodo"),
            _sum_or_zero("vinculos").alias("vinculos_no_periodo"),
            count_if(col("vinculos").isNull()).alias("planos_sem_entregas"),
        ),
        link_quality.agg(
            _sum_or_zero("forca_trabalho_acima_100").alias("vinculos_acima_100")
        ),
        low_fill_units.agg(F.count("*").alias("siglas_pouco_preenchidas")),
    ]
    checks = {
        "planos_no_periodo": _is_positive,
        "vinculos_no_periodo": _is_positive,
        "planos_sem_entregas": _is_zero,
        "vinculos_acima_100": _is_zero,
        "siglas_pouco_preenchidas": _is_zero,
    }
    return _build_checklist(metrics, checks)


def evaluation_axis(
    tables: Tables, params: Params, output: str | None = None
) -> DataFrame:
    """Export the four grade indicators and check that grades exist and can all be decoded."""
    audits = {
        "evaluation_types": listings.evaluation_types(tables).orderBy("nome", "id"),
        "grade_scale": grading.grade_scale(tables).orderBy("id"),
        "evaluation_volume": grading.evaluation_volume(tables).orderBy(
            desc("total"), "tipo_avaliacao"
        ),
        "evaluation_samples": grading.evaluation_samples(tables).orderBy(
            desc("origem"), "id"
        ),
        "grade_distribution": grading.grade_distribution(tables).orderBy(
            "tipo_avaliacao", "valor_nota", "descricao_nota"
        ),
    }
    exports = export_indicators(catalog.EVALUATION_AXIS, tables, params, output, audits)
    evaluations_in_period = col("total_avaliacoes_pt")
    metrics = [
        exports.read("grade_scale").agg(
            countDistinct("valor_nota").alias("notas_da_escala")
        ),
        exclude_deleted(tables.evaluations).agg(
            F.count(CONSOLIDATION_KEY).alias("avaliacoes_pt"),
            F.count(DELIVERY_PLAN_KEY).alias("avaliacoes_pe"),
        ),
        exports.read(catalog.MEAN_GRADES.name).agg(
            _sum_or_zero(evaluations_in_period).alias("avaliacoes_pt_no_periodo"),
            _sum_or_zero(evaluations_in_period - graded_total()).alias(
                "avaliacoes_sem_nota"
            ),
        ),
    ]
    checks = {
        "notas_da_escala": lambda value: value == len(GRADES),
        "avaliacoes_pt": _is_positive,
        "avaliacoes_pe": _is_positive,
        "avaliacoes_pt_no_periodo": _is_positive,
        "avaliacoes_sem_nota": _is_zero,
    }
    return _build_checklist(metrics, checks)


def _build_checklist(
    metrics: Sequence[DataFrame], checks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Unpivot single-row DataFrames into one ``verificacao, valor, ok`` row per metric."""

    def build_check_result(name: str) -> Column:
        passed = coalesce(checks[name](col(name)), lit(False))
        return struct(
            lit(name).alias("verificacao"), col(name).alias("valor"), passed.alias("ok")
        )

    return union_by_name(
        df.select(inline(array(*map(build_check_result, df.columns)))) for df in metrics
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _is_positive(count: Column) -> Column:
    return count > 0


def _is_zero(count: Column) -> Column:
    return count == 0
