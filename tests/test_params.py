"""Tests for periods and run parameters."""

from datetime import date
from decimal import Decimal

import pytest

from plangauge.params import Params, Period, half_years, planning_cycles


def spans(periods):
    return [(period.label, str(period.start), str(period.end)) for period in periods]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2025, 2, 1), date(2025, 1, 31))


def test_months_are_clipped_to_period_bounds():
    assert spans(Period(date(2023, 12, 20), date(2024, 3, 1)).months()) == [
        ("2023-12", "2023-12-20", "2023-12-31"),
        ("2024-01", "2024-01-01", "2024-01-31"),
        ("2024-02", "2024-02-01", "2024-02-29"),
        ("2024-03", "2024-03-01", "2024-03-01"),
    ]


def test_cycles_and_half_years_are_not_clipped_to_period_bounds():
    period = Period(date(2024, 12, 31), date(2025, 5, 1))
    assert spans(planning_cycles(period)) == [
        ("2024-Q3", "2024-09-01", "2024-12-31"),
        ("2025-Q1", "2025-01-01", "2025-04-30"),
        ("2025-Q2", "2025-05-01", "2025-08-31"),
    ]
    assert spans(half_years(period)) == [
        ("2024-S2", "2024-07-01", "2024-12-31"),
        ("2025-S1", "2025-01-01", "2025-06-30"),
    ]


@pytest.mark.parametrize("hours", [0, -1, 25, 7.5, Decimal("7.125")])
def test_params_rejects_invalid_hours_per_day(hours):
    with pytest.raises(ValueError, match="hours_per_day"):
        Params(Period.year(2025), hours_per_day=hours)


def test_params_rejects_bare_string_for_siglas():
    with pytest.raises(ValueError, match="tuple"):
        Params(Period.year(2025), siglas="CENTRAL")
