"""Run parameters: the reporting period, working day settings and unit filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    start: date
    end: date
    label: str = ""

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends ({self.end}) before it starts ({self.start})"
            )
        if not self.label:
            object.__setattr__(self, "label", f"{self.start}_{self.end}")

    @classmethod
    def year(cls, year: int) -> Period:
        """Create a period covering a full calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31), str(year))

    def months(self) -> list[Period]:
        """Return the calendar months that overlap this period, clipped to its bounds."""
        return [
            Period(max(start, self.start), min(end, self.end), f"{start:%Y-%m}")
            for start, end, _ in _year_parts(self, months=1)
        ]


def half_years(period: Period) -> list[Period]:
    """Return the full half-years overlapping a period, labelled like ``2025-S1``."""
    intervals = _year_parts(period, months=6)
    return [
        Period(start, end, f"{start.year}-S{number}")
        for start, end, number in intervals
    ]


def planning_cycles(period: Period) -> list[Period]:
    """Return the full four-month cycles overlapping a period, labelled like ``2025-Q1``."""
    intervals = _year_parts(period, months=4)
    return [
        Period(start, end, f"{start.year}-Q{number}")
        for start, end, number in intervals
    ]


def _year_parts(period: Period, months: int) -> Iterator[tuple[date, date, int]]:
    """Yield the start, end and ordinal in its year of each overlapping ``months``-long interval."""
    first, last = (
        (day.year * 12 + day.month - 1) // months for day in (period.start, period.end)
    )
    starts = (divmod(index * months, 12) for index in range(first, last + 2))
    for start, next_start in pairwise(
        date(year, month + 1, 1) for year, month in starts
    ):
        yield start, next_start - timedelta(days=1), (start.month - 1) // months + 1


@dataclass(frozen=True)
class Params:
    """Parameters shared by all indicators.

    Attributes:
        period: reporting period; selects plans that overlap it and deliveries due within it.
        include_deleted: include soft-deleted plans, deliveries and evaluations.
        hours_per_day: length of a working day; use a ``Decimal`` for fractional hours.
        extra_holidays: non-working days in addition to the fixed national holidays.
        siglas: unit codes to filter by; empty selects all. Organisation-wide results reject it.
    """

    period: Period
    include_deleted: bool = False
    hours_per_day: int | Decimal = 8
    extra_holidays: tuple[date, ...] = ()
    siglas: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        hours = self.hours_per_day
        if (
            not isinstance(hours, (int, Decimal))
            or not 0 < hours <= 24
            or hours * 100 % 1
        ):
            raise ValueError(
                "hours_per_day must be an int or a Decimal with at most two places, "
                f"above 0 and up to 24; got {hours!r}"
            )
        if isinstance(self.siglas, str):
            raise ValueError(
                f"siglas takes a tuple of unit codes, such as ({self.siglas!r},)"
            )


# Default parameters for the predefined queries and the time series queries, respectively.
# Callers can override them.
DEFAULT_PARAMS = Params(Period.year(2025))
TWO_YEAR_PARAMS = Params(Period(date(2024, 1, 1), date(2025, 12, 31)))
