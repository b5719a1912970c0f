"""Entry points for running the audits on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plangauge.audits import (
    allocation,
    causes,
    consistency,
    follow_up,
    grading,
    listings,
    references,
    timeliness,
)
from plangauge.operators.periods import with_period_label, with_periods
from plangauge.params import DEFAULT_PARAMS, Params
from plangauge.sources.schemas import SNAPSHOT_TABLES
from plangauge.sources.tables import Tables


def delivery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of 200 deliveries with their resolved names."""
    return listings.delivery_sample(Tables.read(spark, data_dir))


def delivery_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery with its executing unit and record status."""
    return listings.delivery_directory(Tables.read(spark, data_dir))


def grade_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the grade catalog into text labels and numeric values."""
    return grading.grade_scale(Tables.read(spark, data_dir))


def evaluation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and soft-deleted evaluations per type."""
    return grading.evaluation_volume(Tables.read(spark, data_dir))


def evaluation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of 20 evaluations per plan type."""
    return grading.evaluation_samples(Tables.read(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade distribution for each evaluation type."""
    return grading.grade_distribution(Tables.read(spark, data_dir))


def undecoded_grades(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List the unparseable grade labels used by each unit."""
    return grading.undecoded_grades(Tables.read(spark, data_dir), params)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphans and references to soft-deleted rows for every foreign key."""
    return references.broken_references(Tables.read(spark, data_dir))


def owner_versus_executor(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare delivery counts by owning unit and by executing unit."""
    return references.owner_versus_executor(Tables.read(spark, data_dir), params)


def unstaffed_deliveries(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List the period's deliveries that have no linked person."""
    return references.unstaffed_deliveries(Tables.read(spark, data_dir), params)


def most_loaded_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 people by number of linked deliveries."""
    return allocation.most_loaded_people(Tables.read(spark, data_dir))


def capacity_balance(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare each unit's allocated hours with its capacity."""
    return allocation.capacity_balance(Tables.read(spark, data_dir), params)


def overcommitted_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List work plans whose effort shares exceed 100 percent."""
    return allocation.overcommitted_plans(Tables.read(spark, data_dir))


def overlapping_plans(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List people with overlapping work plans and their double-counted hours."""
    return allocation.overlapping_plans(Tables.read(spark, data_dir), params)


def hours_on_closed_plans(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each unit's hours allocated to deliveries whose plan has ended."""
    return allocation.hours_on_closed_plans(Tables.read(spark, data_dir), params)


def zero_hour_deliveries(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List deliveries with assigned people but no planned hours."""
    return allocation.zero_hour_deliveries(Tables.read(spark, data_dir), params)


def execution_consistency(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Check whether the three execution indicators are consistent for each unit."""
    return consistency.execution_consistency(Tables.read(spark, data_dir), params)


def deliveries_without_target(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List deliveries excluded from completion rates because they have no target."""
    return consistency.deliveries_without_target(Tables.read(spark, data_dir), params)


def shared_siglas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List siglas (unit acronyms) shared by multiple units."""
    return consistency.shared_siglas(Tables.read(spark, data_dir))


def evaluation_backlog(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Summarize evaluation status and turnaround time for each unit's ended plans."""
    return follow_up.evaluation_backlog(Tables.read(spark, data_dir), params)


def progress_reconciliation(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Reconcile each delivery's declared progress with its progress history."""
    return follow_up.progress_reconciliation(Tables.read(spark, data_dir), params)


def work_plan_gaps(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List the date ranges in which a person has no work plan."""
    return follow_up.work_plan_gaps(Tables.read(spark, data_dir), params)


def catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for every regime and evaluation type."""
    return listings.catalog_usage(Tables.read(spark, data_dir))


def allocation_causes(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each unit's allocated hours attributable to deleted, duplicate or excessive links."""
    return causes.allocation_causes(Tables.read(spark, data_dir), params)


def merged_delivery_names(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List delivery names whose capacity share aggregates multiple deliveries, with the cause."""
    return causes.merged_delivery_names(Tables.read(spark, data_dir), params)


def deadline_mismatches(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List deliveries that fall in the period by their deadline or by their plan, but not both."""
    return causes.deadline_mismatches(Tables.read(spark, data_dir), params)


def status_sensitivity(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count each unit's due deliveries that would change status under other thresholds."""
    return causes.status_sensitivity(Tables.read(spark, data_dir), params)


def entry_delays(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Summarize data entry delays per unit and month, including days to reach 95% coverage."""
    months = params.period.months()
    delays = timeliness.entry_delays(
        Tables.read(spark, data_dir), with_periods(params, months)
    )
    return with_period_label(delays, months)
