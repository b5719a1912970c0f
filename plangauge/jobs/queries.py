"""Entry points for running the jobs on a directory of Parquet tables.

If ``output`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plangauge.jobs import assignments, axes, history, ledger, quarantine, report
from plangauge.params import (
    DEFAULT_PARAMS,
    TWO_YEAR_PARAMS,
    Params,
    Period,
    planning_cycles,
)
from plangauge.runtime.workspace import new_temp_path
from plangauge.sources.store import Store
from plangauge.sources.tables import Tables

HEAD_OFFICE_FIRST_CYCLE = Params(
    planning_cycles(DEFAULT_PARAMS.period)[0], siglas=("CENTRAL",)
)


def full_report(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Validate the tables, export all indicators and summarise the exports."""
    tables = Tables.read(spark, data_dir, check=report.REPORT_TABLES)
    return report.full_report(tables, params, output)


def compare_periods(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Export all indicators for comparison across periods (monthly by default)."""
    tables = Tables.read(spark, data_dir, check=report.REPORT_TABLES)
    periods = params.period.months() if periods is None else periods
    return report.compare_periods(tables, params, periods, output)


def indicator_revisions(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Return changes to monthly metrics caused by records added or deleted after the period ended.

    Publishes two editions: the metrics as of the period's last day, and the current metrics.
    """
    store = Store(spark, output or new_temp_path(spark, "ledger"))
    tables = Tables.read(spark, data_dir, check=report.REPORT_TABLES)
    months = params.period.months()
    ledger.publish_edition(store, tables.as_known_on(params.period.end), params, months)
    return ledger.publish_edition(store, tables, params, months)


def answer_request(
    spark: SparkSession,
    data_dir: str,
    params: Params = HEAD_OFFICE_FIRST_CYCLE,
    output: str | None = None,
    indicator: str = "i05",
) -> DataFrame:
    """Export one indicator for the period and unit requested by a manager."""
    return report.answer_request(
        Tables.read(spark, data_dir), params, indicator, output
    )


def regime_axis(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Run the work-regime axis and return its checklist."""
    return axes.regime_axis(Tables.read(spark, data_dir), params, output)


def execution_axis(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Run the execution axis and return its reconciliation."""
    return axes.execution_axis(Tables.read(spark, data_dir), params, output)


def workload_axis(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Run the workload axis and return its checklist."""
    return axes.workload_axis(Tables.read(spark, data_dir), params, output)


def evaluation_axis(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Run the evaluation axis and return its checklist."""
    return axes.evaluation_axis(Tables.read(spark, data_dir), params, output)


def completion_history(
    spark: SparkSession,
    data_dir: str,
    params: Params = TWO_YEAR_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the period's earlier cycles, load the last one, and return the history table.

    Loading the last cycle also recomputes the previous one to pick up late-arriving progress data.
    """
    store = Store(spark, output or new_temp_path(spark, "history"))
    tables = Tables.read(spark, data_dir)
    cycles = planning_cycles(params.period)
    if len(cycles) > 1:
        history.overwrite_cycles(store, tables, params, cycles[:-1])
    history.overwrite_cycles(store, tables, params, cycles[-2:])
    return history.read_history(store)


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid plans, deliveries and links, and return the rule violations for the rest."""
    store = Store(spark, output or new_temp_path(spark, "quarantine"))
    return quarantine.quarantine_records(store, Tables.read(spark, data_dir))


def assignment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each person's unit and regime history as non-overlapping date intervals."""
    store = Store(spark, output or new_temp_path(spark, "assignments"))
    return assignments.write_assignment_history(store, Tables.read(spark, data_dir))
