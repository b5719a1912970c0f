"""Entry points for running the analyses on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plangauge.analyses import (
    alerts,
    deletions,
    execution,
    grading,
    hierarchy,
    lending,
    outcomes,
    ownership,
    panel,
    recurrence,
    robustness,
    workforce,
)
from plangauge.params import (
    DEFAULT_PARAMS,
    TWO_YEAR_PARAMS,
    Params,
    half_years,
    planning_cycles,
)
from plangauge.sources.tables import Tables


def execution_diagnosis(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Classify each unit's execution pattern."""
    return execution.execution_diagnosis(Tables.read(spark, data_dir), params)


def coverage_alerts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Flag units whose completion rate is based on insufficient data."""
    return execution.coverage_alerts(Tables.read(spark, data_dir), params)


def execution_drilldown(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List the deliveries that contribute to extreme unit results."""
    return execution.execution_drilldown(Tables.read(spark, data_dir), params)


def group_robustness(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Check whether excluding one or two deliveries can change each unit's performance group."""
    return robustness.group_robustness(Tables.read(spark, data_dir), params)


def recurring_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's recurring deliveries by cycle, with result streaks and target revisions."""
    return recurrence.recurring_targets(Tables.read(spark, data_dir))


def attainment_percentiles(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute approximate attainment percentiles per unit."""
    return execution.attainment_percentiles(Tables.read(spark, data_dir), params)


def completion_at_month_ends(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each unit's completion rate at every month end."""
    return execution.completion_at_month_ends(Tables.read(spark, data_dir), params)


def scale_profiles(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Profile each unit's use of the grade scale."""
    return grading.scale_profiles(Tables.read(spark, data_dir), params)


def grading_diagnosis(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Check whether each unit's grades are consistent with its performance."""
    return grading.grading_diagnosis(Tables.read(spark, data_dir), params)


def grade_trend(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare each unit's grades between the first and last half-year of the period."""
    halves = half_years(params.period)
    return grading.grade_trend(
        Tables.read(spark, data_dir), params, halves[0], halves[-1]
    )


def grades_by_cycle(
    spark: SparkSession, data_dir: str, params: Params = TWO_YEAR_PARAMS
) -> DataFrame:
    """Compute each unit's grade metrics for every planning cycle in the period."""
    cycles = planning_cycles(params.period)
    return grading.grades_by_period(Tables.read(spark, data_dir), params, cycles)


def single_owner_share(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each unit's share of single-owner deliveries."""
    return ownership.single_owner_share(Tables.read(spark, data_dir), params)


def single_owner_trend(
    spark: SparkSession, data_dir: str, params: Params = TWO_YEAR_PARAMS
) -> DataFrame:
    """Compute each unit's share of single-owner deliveries per planning cycle."""
    cycles = planning_cycles(params.period)
    return ownership.single_owner_trend(Tables.read(spark, data_dir), params, cycles)


def single_owner_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the hours each unit allocates to single-owner deliveries."""
    return ownership.single_owner_hours(Tables.read(spark, data_dir), params)


def overloaded_sole_owners(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Find people with a high workload who are the sole owner of some deliveries."""
    return ownership.overloaded_sole_owners(Tables.read(spark, data_dir), params)


def dominant_deliveries(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the delivery with the most planned hours in each unit."""
    return ownership.dominant_deliveries(Tables.read(spark, data_dir), params)


def collaboration_groups(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Find groups of people connected through shared deliveries."""
    return ownership.collaboration_groups(Tables.read(spark, data_dir), params)


def completion_by_team_size(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute completion rates by the number of people assigned to a delivery."""
    return outcomes.completion_by_team_size(Tables.read(spark, data_dir), params)


def completion_by_person_load(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute completion rates by assignee workload."""
    return outcomes.completion_by_person_load(Tables.read(spark, data_dir), params)


def attainment_by_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute attainment by the hours planned for a delivery."""
    return outcomes.attainment_by_hours(Tables.read(spark, data_dir), params)


def monthly_capacity(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute headcount and hours per unit and month."""
    return workforce.monthly_capacity(Tables.read(spark, data_dir), params)


def monthly_headcount(
    spark: SparkSession, data_dir: str, params: Params = TWO_YEAR_PARAMS
) -> DataFrame:
    """Estimate monthly headcount, by regime and overall."""
    return workforce.monthly_headcount(Tables.read(spark, data_dir), params)


def person_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each person's hours and delivery count."""
    return workforce.person_hours(Tables.read(spark, data_dir), params)


def load_by_regime(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute deliveries per person for each regime."""
    return workforce.load_by_regime(Tables.read(spark, data_dir), params)


def regime_transitions(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count transitions between work regimes."""
    return workforce.regime_transitions(Tables.read(spark, data_dir), params)


def unit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's path in the organisation hierarchy."""
    return hierarchy.unit_paths(Tables.read(spark, data_dir))


def unit_rollup(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Roll up headcount and completion over each unit and its descendants."""
    return hierarchy.unit_rollup(Tables.read(spark, data_dir), params)


def cascade_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Roll up hours to each top-level delivery."""
    return hierarchy.cascade_hours(Tables.read(spark, data_dir), params)


def unit_panel(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return one row per unit with metrics from all four axes."""
    return panel.unit_panel(Tables.read(spark, data_dir), params)


def unit_panel_by_cycle(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each unit's panel per planning cycle, with completion, workload and grade deltas."""
    cycles = planning_cycles(params.period)
    return panel.unit_panel_by_period(Tables.read(spark, data_dir), params, cycles)


def persistent_alerts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return alerts raised for a unit in two or more consecutive planning cycles."""
    cycles = planning_cycles(params.period)
    return alerts.persistent_alerts(Tables.read(spark, data_dir), params, cycles)


def regime_performance(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare unit performance by dominant work regime."""
    return panel.regime_performance(Tables.read(spark, data_dir), params)


def figure_correlations(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute correlations between completion, workload, concentration of hours and grades."""
    return panel.figure_correlations(Tables.read(spark, data_dir), params)


def deleted_rows_effect(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Measure the effect of soft-deleted rows on each unit's metrics."""
    return deletions.deleted_rows_effect(Tables.read(spark, data_dir), params)


def cross_unit_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the hours that each unit's staff allocate to each unit's deliveries."""
    return lending.cross_unit_hours(Tables.read(spark, data_dir), params)
