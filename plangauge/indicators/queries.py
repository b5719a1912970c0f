"""Entry points for running the indicators on a directory of Parquet tables.

The thirteen official results are exported as CSV under ``output`` and read back to avoid
recomputation. The variants are returned as lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plangauge.functions.business_days import movable_holidays
from plangauge.indicators import (
    calendars,
    catalog,
    evaluation,
    execution,
    hours,
    regime,
    workload,
)
from plangauge.params import DEFAULT_PARAMS, TWO_YEAR_PARAMS, Params, Period, half_years
from plangauge.sources.exports import export
from plangauge.sources.tables import Tables

CROSS_YEAR_PARAMS = Params(Period(date(2025, 4, 1), date(2026, 6, 30)))
FOUR_YEAR_SIX_HOUR_PARAMS = Params(
    Period(date(2023, 1, 1), date(2026, 12, 31)), hours_per_day=6
)
SIX_HOUR_SIGLAS = ("POS-", "ESC-")


def export_indicator(
    indicator: catalog.Indicator,
    spark: SparkSession,
    data_dir: str,
    params: Params,
    output: str | None,
) -> DataFrame:
    """Compute an official result, export it in sorted order and read it back."""
    result_df = indicator.ordered(Tables.read(spark, data_dir), params)
    return export({indicator.name: result_df}, params, output).read(indicator.name)


def regime_share(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the share of staff in each work regime."""
    return export_indicator(catalog.REGIME_SHARE, spark, data_dir, params, output)


def regime_share_by_unit(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the share of staff in each work regime within each unit."""
    return export_indicator(
        catalog.REGIME_SHARE_BY_UNIT, spark, data_dir, params, output
    )


def completion_rate(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's delivery completion rate."""
    return export_indicator(catalog.COMPLETION_RATE, spark, data_dir, params, output)


def delivery_attainment(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the attainment and status of every due delivery."""
    return export_indicator(
        catalog.DELIVERY_ATTAINMENT, spark, data_dir, params, output
    )


def attainment_index(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's mean target attainment."""
    return export_indicator(catalog.ATTAINMENT_INDEX, spark, data_dir, params, output)


def deliveries_per_person(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each person's delivery count compared with the unit mean."""
    return export_indicator(
        catalog.DELIVERIES_PER_PERSON, spark, data_dir, params, output
    )


def responsibility_size(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's delivery counts by number of assignees."""
    return export_indicator(
        catalog.RESPONSIBILITY_SIZE, spark, data_dir, params, output
    )


def planned_hours(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the planned hours per unit and delivery."""
    return export_indicator(catalog.PLANNED_HOURS, spark, data_dir, params, output)


def hours_share(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the share of each unit's hours per delivery name."""
    return export_indicator(catalog.HOURS_SHARE, spark, data_dir, params, output)


def mean_grades(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's mean work-plan grade and histogram."""
    return export_indicator(catalog.MEAN_GRADES, spark, data_dir, params, output)


def inadequate_share(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's share of inadequate grades."""
    return export_indicator(catalog.INADEQUATE_SHARE, spark, data_dir, params, output)


def exceptional_share(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export each unit's share of exceptional grades."""
    return export_indicator(catalog.EXCEPTIONAL_SHARE, spark, data_dir, params, output)


def grade_coherence(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export the difference between each unit's mean work-plan and delivery-plan grades."""
    return export_indicator(catalog.GRADE_COHERENCE, spark, data_dir, params, output)


def latest_regime_share(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute regime shares, counting each person once using their latest plan."""
    return regime.latest_regime_share(Tables.read(spark, data_dir), params)


def regime_share_of_headcount(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute regime shares with distinct headcount as the denominator."""
    return regime.regime_share_of_headcount(Tables.read(spark, data_dir), params)


def regime_share_ignoring_spelling(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute regime shares per unit with spelling variants merged."""
    return regime.regime_share_ignoring_spelling(Tables.read(spark, data_dir), params)


def regime_share_by_period(
    spark: SparkSession, data_dir: str, params: Params = TWO_YEAR_PARAMS
) -> DataFrame:
    """Compute regime shares for each half-year in the period."""
    periods = half_years(params.period)
    return regime.regime_share_by_period(Tables.read(spark, data_dir), params, periods)


def standard_regime_share(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute shares for the standard on-site, hybrid and remote regimes."""
    return regime.standard_regime_share(Tables.read(spark, data_dir), params)


def alternative_statuses(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Classify due deliveries on the three-level and stricter five-level scales."""
    return execution.alternative_statuses(Tables.read(spark, data_dir), params)


def weighted_attainment(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each unit's attainment weighted by target size."""
    return execution.weighted_attainment(Tables.read(spark, data_dir), params)


def deliveries_per_person_with_unlinked(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count deliveries per person, including people with no linked deliveries."""
    return workload.deliveries_per_person_with_unlinked(
        Tables.read(spark, data_dir), params
    )


def plan_hours(
    spark: SparkSession, data_dir: str, params: Params = FOUR_YEAR_SIX_HOUR_PARAMS
) -> DataFrame:
    """Compute the business days and hours of every work plan over several years."""
    return hours.plan_hours(Tables.read(spark, data_dir), params)


def planned_hours_with_movable_holidays(
    spark: SparkSession, data_dir: str, params: Params = CROSS_YEAR_PARAMS
) -> DataFrame:
    """Compute planned hours with Good Friday and Corpus Christi as extra holidays."""
    return hours.planned_hours(
        Tables.read(spark, data_dir), _with_movable_holidays(params)
    )


def planned_hours_without_deleted(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute planned hours, excluding soft-deleted rows from every table."""
    return hours.planned_hours(Tables.read(spark, data_dir).without_deleted(), params)


def hours_share_with_movable_holidays(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute capacity shares with Good Friday and Corpus Christi as extra holidays."""
    return hours.hours_share(
        Tables.read(spark, data_dir), _with_movable_holidays(params)
    )


def hours_share_by_delivery(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute capacity shares per delivery id instead of per name."""
    return hours.hours_share_by_delivery(Tables.read(spark, data_dir), params)


def one_sided_units(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return units with only work-plan evaluations or only delivery-plan evaluations."""
    return evaluation.one_sided_units(Tables.read(spark, data_dir), params)


def _with_movable_holidays(params: Params) -> Params:
    holidays = (*params.extra_holidays, *movable_holidays(params.period))
    return replace(params, extra_holidays=holidays)


def local_holiday_hours(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export planned hours with and without each unit's state and municipal holidays."""
    result_df = calendars.local_holiday_hours(Tables.read(spark, data_dir), params)
    return export({"local_holiday_hours": result_df}, params, output).read(
        "local_holiday_hours"
    )


def workday_hours(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Export planned hours using each unit's workday length; outposts default to six hours."""
    tables = Tables.read(spark, data_dir)
    if schedule is None:
        schedule = calendars.schedule_by_sigla(tables, SIX_HOUR_SIGLAS, 6)
    result_df = calendars.workday_hours(tables, params, schedule)
    return export({"workday_hours": result_df}, params, output).read("workday_hours")
