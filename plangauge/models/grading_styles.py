"""Clustering of units by grade distribution, without predefined thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plangauge.operators.clustering import k_means
from plangauge.params import Params
from plangauge.plans.evaluations import GRADE_COUNTS, graded_total, work_plan_grades
from plangauge.plans.scope import whole_organisation
from plangauge.runtime.workspace import materialize
from plangauge.sources.tables import Tables


@whole_organisation
def grading_styles(
    tables: Tables, params: Params, styles: int = 4, min_grades: int = 5
) -> DataFrame:
    """Cluster units with enough work-plan grades by their distribution over the five grades.

    ``distancia`` is the Euclidean distance from a unit's grade fractions to its cluster centroid;
    a large value indicates an outlier.
    """
    fractions = {f"fracao_{grade}": col(count) for grade, count in GRADE_COUNTS.items()}
    profiles = (
        work_plan_grades(tables, params)
        .withColumn("total_notas", graded_total())
        .filter(
            col("unidade_id").isNotNull() & (col("total_notas") >= max(min_grades, 1))
        )
        .withColumns(
            {name: count / col("total_notas") for name, count in fractions.items()}
        )
        .select("unidade_id", "total_notas", *fractions)
    )
    clustered_units = k_means(
        materialize(profiles), "unidade_id", list(fractions), styles
    )
    return clustered_units.selectExpr(
        "unidade_id", "total_notas", "group AS grupo", "distance AS distancia"
    )
