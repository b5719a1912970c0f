"""Business-day calendar utilities.

Date ranges are never exploded or joined to a calendar table. The cumulative business-day count is
computed once and embedded as an array literal, so counting a plan's business days takes two array
lookups regardless of its length. The array has one entry per day of the period.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, get, lit

from plangauge.params import Period

# Brazil's fixed-date national holidays, in MM-DD format.
FIXED_HOLIDAYS = (
    "01-01",
    "04-21",
    "05-01",
    "09-07",
    "10-12",
    "11-02",
    "11-15",
    "11-20",
    "12-25",
)

# Day offsets of Good Friday and Corpus Christi from Easter Sunday.
MOVABLE_HOLIDAY_OFFSETS = (-2, 60)


class BusinessCalendar:
    """Calendar of a period's weekdays (Monday to Friday), excluding fixed and extra holidays."""

    def __init__(self, period: Period, extra_holidays: Iterable[date] = ()) -> None:
        extra_dates = set(extra_holidays)
        num_days = (period.end - period.start).days + 1
        days = (period.start + timedelta(days=offset) for offset in range(num_days))
        business_day_flags = (
            day.weekday() < 5
            and f"{day:%m-%d}" not in FIXED_HOLIDAYS
            and day not in extra_dates
            for day in days
        )
        self._start = period.start
        self._running_count = list(accumulate(business_day_flags, initial=0))

    @property
    def total(self) -> int:
        """Total number of business days in the period."""
        return self._running_count[-1]

    def numbers_in(self, subperiod: Period) -> range:
        """Return the zero-based indices of the business days in a subperiod."""
        start_offset, end_offset = (
            (day - self._start).days for day in (subperiod.start, subperiod.end)
        )
        return range(
            self._running_count[start_offset], self._running_count[end_offset + 1]
        )

    def days_before(self, column: str) -> Column:
        """Count the period's business days before a date or timestamp's day. Nulls propagate."""
        return self._count_at(f"datediff({column}, DATE '{self._start}')")

    def days_through(self, column: str) -> Column:
        """Count the period's business days up to and including the given day. Nulls propagate."""
        return self._count_at(f"datediff({column}, DATE '{self._start}') + 1")

    def date_of(self, day_index: Column) -> Column:
        """Return the date of the business day at a zero-based index within the period."""
        count_pairs = enumerate(pairwise(self._running_count))
        offsets = [
            offset for offset, (previous, current) in count_pairs if current > previous
        ]
        return date_add(
            lit(self._start), get(expr(_array_literal_sql(offsets or [0])), day_index)
        )

    def _count_at(self, offset_sql: str) -> Column:
        max_index = len(self._running_count) - 1
        clamped_sql = f"CASE WHEN {offset_sql} < 0 THEN 0 WHEN {offset_sql} > {max_index} THEN {max_index} ELSE {offset_sql} END"
        return expr(f"{_array_literal_sql(self._running_count)}[{clamped_sql}]")


def _array_literal_sql(values: Iterable[int]) -> str:
    """Build SQL for an integer array from a single string that Spark constant-folds.

    This is far cheaper to analyse than one literal per element.
    """
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<INT>)"


def movable_holidays(period: Period) -> tuple[date, ...]:
    """Return the period's Good Friday and Corpus Christi dates, for ``Params.extra_holidays``."""
    holidays = (
        easter_sunday(year) + timedelta(days=offset)
        for year in range(period.start.year, period.end.year + 1)
        for offset in MOVABLE_HOLIDAY_OFFSETS
    )
    return tuple(day for day in holidays if period.start <= day <= period.end)


def easter_sunday(year: int) -> date:
    """Return Gregorian Easter: the Sunday after the ecclesiastical full moon on or after 21 March."""
    metonic_year, century = year % 19, year // 100
    full_moon_offset = (
        19 * metonic_year + 15 + century - century // 4 - (8 * century + 13) // 25
    ) % 30
    if full_moon_offset == 29 or (full_moon_offset == 28 and metonic_year > 10):
        full_moon_offset -= 1
    full_moon = date(year, 3, 21) + timedelta(days=full_moon_offset)
    return full_moon + timedelta(days=7 - full_moon.isoweekday() % 7)
