"""Predicates and helpers for comparing timestamps with periods.

Only the date part of a timestamp matters. Columns are compared directly with midnight bounds, which
allows predicate pushdown and is independent of the session time zone. Nulls never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, get, lit, month, year

from plangauge.params import Period


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, treating a date as midnight on that day."""
    return expr(f"TIMESTAMP_NTZ '{value}'")


def on_or_after(column: str, day: date) -> Column:
    """Check whether the timestamp falls on or after ``day``."""
    return expr(f"{column} >= TIMESTAMP_NTZ '{day}'")


def before(column: str, day: date) -> Column:
    """Check whether the timestamp falls before ``day``."""
    return expr(f"{column} < TIMESTAMP_NTZ '{day}'")


def on_or_before(column: str, day: date) -> Column:
    """Check whether the timestamp falls on or before ``day``."""
    return before(column, day + timedelta(days=1))


def within(column: str, period: Period) -> Column:
    """Check whether the timestamp falls within the period, inclusive of both ends."""
    return on_or_after(column, period.start) & on_or_before(column, period.end)


def overlaps(period: Period) -> Column:
    """Check whether a plan's date range overlaps the period, inclusive of both ends."""
    return on_or_before("data_inicio", period.end) & on_or_after(
        "data_fim", period.start
    )


def month_offset(column: str, period: Period) -> Column:
    """Return the calendar-month offset from the period's first month; negative if earlier."""
    return (year(column) - period.start.year) * 12 + month(column) - period.start.month


def month_at(offset: Column | str, period: Period) -> Column:
    """Return the first day of the month at a given ``month_offset``."""
    return add_months(lit(period.start.replace(day=1)), offset)


def label_at(index_column: str, periods: Sequence[Period]) -> Column:
    """Return the label of the period at a zero-based index in ``periods``."""
    return get(lit([period.label for period in periods]), index_column)
