"""Entry points for fitting the models on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plangauge.models import attainment_factors as factors
from plangauge.models import completion_risk as risk
from plangauge.models import evaluator_leniency as leniency
from plangauge.models import grading_styles as styles
from plangauge.params import DEFAULT_PARAMS, Params, half_years
from plangauge.sources.tables import Tables

SECOND_HALF_YEAR_PARAMS = Params(half_years(DEFAULT_PARAMS.period)[1])


def completion_risk(
    spark: SparkSession, data_dir: str, params: Params = SECOND_HALF_YEAR_PARAMS
) -> DataFrame:
    """Predict the completion probability of each delivery due in the period."""
    return risk.completion_risk(Tables.read(spark, data_dir), params)


def grading_styles(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Cluster units into four groups by grade distribution."""
    return styles.grading_styles(Tables.read(spark, data_dir), params)


def attainment_factors(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Regress attainment on hours, team size and target size."""
    return factors.attainment_factors(Tables.read(spark, data_dir), params)


def evaluator_leniency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate each evaluator's leniency, controlling for the people they graded."""
    return leniency.evaluator_leniency(Tables.read(spark, data_dir), params)
