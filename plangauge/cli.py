"""The command line: every job of the library, for a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from plangauge.analyses import queries as analyses
from plangauge.audits import queries as audits
from plangauge.functions.business_days import movable_holidays
from plangauge.indicators import queries as indicators
from plangauge.jobs import (
    assignments,
    axes,
    comparison,
    history,
    ledger,
    quarantine,
    report,
    snapshot,
)
from plangauge.models import queries as models
from plangauge.params import Params, Period, half_years, planning_cycles
from plangauge.plans.scope import require_no_unit_filter
from plangauge.registry import discover_queries
from plangauge.runtime.session import build_session
from plangauge.runtime.workspace import temporary_stages
from plangauge.sources.database import Database
from plangauge.sources.exports import export
from plangauge.sources.formats import FORMATS
from plangauge.sources.schemas import (
    SCHEMAS,
    SNAPSHOT_TABLES,
    TABLES_WITH_AUDIT_COLUMNS,
)
from plangauge.sources.store import Store
from plangauge.sources.tables import Tables
from plangauge.streaming import indicators as live_indicators
from plangauge.streaming import progress as live_progress
from plangauge.streaming.runner import read_stream

PASSWORD_ENV_VAR = "PLANGAUGE_JDBC_PASSWORD"

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_QUERIES = discover_queries(indicators, audits, analyses, models)
_PERIOD_SPLITTERS = {
    "month": Period.months,
    "cycle": planning_cycles,
    "half-year": half_years,
}
_AXES = {
    "regime": axes.regime_axis,
    "execution": axes.execution_axis,
    "workload": axes.workload_axis,
    "evaluation": axes.evaluation_axis,
}
_STREAMING_TABLES = {
    "unit_grades": (live_indicators.live_unit_grades, "avaliacoes"),
    "delivery_hours": (
        live_indicators.live_delivery_hours,
        "planos_trabalhos_entregas",
    ),
    "latest_progress": (
        live_progress.live_latest_progress,
        "planos_entregas_entregas_progressos",
    ),
    "monthly_reports": (
        live_progress.live_monthly_reports,
        "planos_entregas_entregas_progressos",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and where the files are."""
    args = _build_parser().parse_args(argv)
    try:
        spark = build_session()
        args.command(spark, args).show(truncate=60)
    except ValueError as problem:
        print(f"plangauge: {problem}", file=sys.stderr)
        return 2
    stored = Store(spark, args.output).latest()
    for name in stored.names:
        print(f"{name}: {', '.join(stored.folders(name))}")
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """export all indicators for a period"""
    tables = _tables(spark, args, check=report.REPORT_TABLES)
    return report.full_report(tables, _build_params(args), args.output).orderBy(
        "indicador"
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """export all indicators for the parts of a period, and any other periods, side by side"""
    others = [Period(*map(date.fromisoformat, days), name) for name, *days in args.also]
    periods = [*_PERIOD_SPLITTERS[args.by](Period(args.start, args.end)), *others]
    tables = _tables(spark, args, check=report.REPORT_TABLES)
    return report.compare_periods(
        tables, _build_params(args, periods), periods, args.output
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store all indicators for the parts of a period as an edition, and show what it revised"""
    periods = _PERIOD_SPLITTERS[args.by](Period(args.start, args.end))
    store = Store(spark, args.output)
    tables = _tables(spark, args, check=report.REPORT_TABLES)
    changes = ledger.publish_edition(
        store, tables, _build_params(args, periods), periods
    )
    return ledger.summarize_revisions(changes).orderBy("periodo", "indicador")


def _indicator(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """export one indicator for a period and, optionally, some units"""
    periods = (
        _PERIOD_SPLITTERS[args.by](Period(args.start, args.end)) if args.by else ()
    )
    tables = _tables(spark, args)
    params = _build_params(args, periods)
    return report.answer_request(
        tables, params, args.name, args.output, periods=periods, file_format=args.format
    )


def _axis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """audit and export one axis, and show its checklist"""
    return _AXES[args.name](_tables(spark, args), _build_params(args), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """export any variant, audit, analysis or model"""
    if args.by:
        periods = _PERIOD_SPLITTERS[args.by](Period(args.start, args.end))
        tables = Tables.read(spark, args.data)
        params = _build_params(args, periods)
        return comparison.export_by_period(
            args.name, tables, params, periods, args.output
        )
    query = _QUERIES[args.name]
    params = _build_params(args)
    accepted = _filter_supported_kwargs(query, params=params, output=args.output)
    with temporary_stages(spark):
        rows = query(spark, args.data, **accepted)
        if "output" in accepted:
            return rows
        return export({args.name: rows}, params, args.output).read(args.name)


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store or replace the completion rates of the planning cycles that a period touches"""
    store = Store(spark, args.output)
    params = _build_params(args)
    history.overwrite_cycles(
        store, _tables(spark, args), params, planning_cycles(params.period)
    )
    return history.read_history(store)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store the clean plans, deliveries and links, and a quarantine with the others' defects"""
    held = quarantine.quarantine_records(
        Store(spark, args.output), Tables.read(spark, args.data)
    )
    return held.groupBy("tabela", "motivo").count().orderBy("tabela", "motivo")


def _assignments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store each person's history of unit and regime, without overlaps"""
    return assignments.write_assignment_history(
        Store(spark, args.output), Tables.read(spark, args.data)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """keep a stored table current from arriving Parquet files"""
    define, source = _STREAMING_TABLES[args.name]
    arriving = read_stream(
        spark, args.arrivals or args.data, source, args.files_per_batch
    )
    table = define(
        arriving,
        _tables(spark, args),
        **_filter_supported_kwargs(define, params=_build_params(args)),
    )
    store = Store(spark, args.output, args.keep_versions)
    if args.every:
        with table.running(store, args.every) as query:
            query.awaitTermination()
    return table.catch_up(store)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check a folder of Parquet or CSV tables and store it as a snapshot"""
    return snapshot.load_folder(
        Store(spark, args.output), args.data, args.tables, args.format
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store the tables of a SQL dump as a snapshot"""
    return snapshot.restore_dump(Store(spark, args.output), args.dump, args.tables)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store the tables of a live database as a snapshot"""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.url, {name: value for name, value in login.items() if value}
    )
    return snapshot.extract_database(Store(spark, args.output), database, args.tables)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge the recent changes of one table into a stored snapshot"""
    source = Tables.read(spark, args.data, check=[args.table])[args.table]
    merged = snapshot.refresh_table(
        Store(spark, args.output), args.table, source, args.since
    )
    return merged.groupBy("acao").count()


def _tables(
    spark: SparkSession, args: argparse.Namespace, check: Sequence[str] = ()
) -> Tables:
    tables = Tables.read(spark, args.data, check)
    if args.as_known_on:
        tables = tables.as_known_on(args.as_known_on)
    if args.released:
        tables = quarantine.filter_to_released(tables, Store(spark, args.released))
    if args.strict_deletes:
        if args.include_deleted:
            raise ValueError(
                "--strict-deletes and --include-deleted exclude each other"
            )
        tables = tables.without_deleted()
    return tables.with_unified_spelling() if args.ignore_spelling else tables


def _build_params(args: argparse.Namespace, parts: Sequence[Period] = ()) -> Params:
    """The settings asked for. Movable holidays also cover ``parts`` that reach past the period."""
    period = Period(args.start, args.end)
    covered = (period, *parts) if args.movable_holidays else ()
    days_off = (
        *args.holiday,
        *sorted({day for each in covered for day in movable_holidays(each)}),
    )
    return Params(
        period, args.include_deleted, args.hours_per_day, days_off, tuple(args.sigla)
    )


def _filter_supported_kwargs(
    function: Callable, params: Params, **others: object
) -> dict[str, object]:
    names = inspect.signature(function).parameters
    if "params" not in names:
        require_no_unit_filter(function.__name__, params)
    return {
        name: value
        for name, value in {"params": params, **others}.items()
        if name in names
    }


def _hours(text: str) -> int | Decimal:
    return int(text) if text.isdigit() else Decimal(str(float(text)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plangauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *shared: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--output", required=True, help="folder of the exports or the store"
        )
        for add_options in shared:
            add_options(options)
        return options

    computing = (_data_option, _period_options, _view_options)
    add(_report, *computing)
    add(_axis, *computing).add_argument("name", choices=_AXES)
    add(_query, _data_option, _period_options, _split_option).add_argument(
        "name", choices=_QUERIES, metavar="name", help=", ".join(_QUERIES)
    )
    add(_history, *computing)
    add(_publish, *computing).add_argument(
        "--by", choices=_PERIOD_SPLITTERS, default="month"
    )
    add(_quarantine, _data_option)
    add(_assignments, _data_option)

    compare = add(_compare, *computing)
    compare.add_argument("--by", choices=_PERIOD_SPLITTERS, default="month")
    compare.add_argument(
        "--also",
        action="append",
        nargs=3,
        default=[],
        metavar=("NAME", "START", "END"),
        help="a further period, which may overlap the others; may be repeated",
    )

    indicator = add(_indicator, *computing, _split_option)
    indicator.add_argument("name", help="a code such as i05, or a full name")
    indicator.add_argument("--format", choices=FORMATS, default="csv")

    stream = add(_stream, *computing)
    stream.add_argument("name", choices=_STREAMING_TABLES)
    stream.add_argument(
        "--arrivals", help="folder in which new files arrive (default: --data)"
    )
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--keep-versions",
        type=int,
        default=300,
        help="expire older versions that this run wrote",
    )

    load = add(_load, _data_option, _table_options)
    load.add_argument("--format", choices=FORMATS, default="parquet")
    add(_restore, _table_options).add_argument(
        "--dump", required=True, help="file or folder"
    )
    extract = add(_extract, _table_options)
    extract.add_argument("--url", required=True, help="JDBC URL")
    extract.add_argument(
        "--user", help=f"the password is taken from ${PASSWORD_ENV_VAR}"
    )

    refresh = add(_refresh, _data_option)
    refresh.add_argument("table", choices=TABLES_WITH_AUDIT_COLUMNS)
    refresh.add_argument("--since", required=True, type=datetime.fromisoformat)
    return parser


def _data_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of Parquet tables, or a snapshot"
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=SCHEMAS,
        default=SNAPSHOT_TABLES,
        metavar="TABLE",
        help="default: all but the progress history, cities and holidays",
    )


def _period_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    day = date.fromisoformat
    option(
        "--start",
        required=True,
        type=day,
        help="first day of the period, as YYYY-MM-DD",
    )
    option("--end", required=True, type=day, help="last day of the period")
    option(
        "--sigla",
        action="append",
        default=[],
        help="keep only this unit; may be repeated",
    )
    option("--include-deleted", action="store_true", help="count soft-deleted rows too")
    option("--hours-per-day", type=_hours, default=8)
    option(
        "--holiday",
        action="append",
        type=day,
        default=[],
        help="a day off; may be repeated",
    )
    option(
        "--movable-holidays",
        action="store_true",
        help="Good Friday and Corpus Christi are off",
    )


def _split_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by", choices=_PERIOD_SPLITTERS, help="show parts of the period side by side"
    )


def _view_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--strict-deletes",
        action="store_true",
        help="drop soft-deleted rows of every table",
    )
    option(
        "--ignore-spelling",
        action="store_true",
        help="merge variants of siglas and regimes",
    )
    option(
        "--as-known-on",
        type=date.fromisoformat,
        help="undo later entries and deletions",
    )
    option(
        "--released",
        metavar="STORE",
        help="use only the rows that a quarantine run released",
    )
