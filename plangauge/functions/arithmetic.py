"""Arithmetic helpers with exact rounding.

Performance bands are assigned from rounded values, so an error of 0.01 can change a label.
Floating-point division misses ties (201/200 rounds to 1.00), and rounding a decimal twice
introduces false ones. These helpers divide integers or decimals exactly, round half away from
zero, and only then convert the result to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullifzero


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide and round to ``places`` decimals; return null if the denominator is zero."""
    return _divide(numerator, denominator, places, factor=1)


def percentage(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total`` to ``places`` decimals; null if ``total`` is zero."""
    return _divide(part, total, places, factor=100)


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round an exact integer or decimal half away from zero and cast it to double."""
    return F.round(value, places).cast("double")


def rounded_difference(
    left: Column | str, right: Column | str, places: int = 2
) -> Column:
    """Subtract two values with ``places`` decimals, rounding to remove floating-point error."""
    return F.round(as_column(left) - as_column(right), places)


def _divide(
    numerator: Column | str, denominator: Column | str, places: int, factor: int
) -> Column:
    # Half-up rounding needs only one extra digit, so the rest can be truncated.
    scale = 10 ** (places + 1)
    dividend = as_column(numerator) * lit(factor * scale)
    truncated = call_function("div", dividend, nullifzero(denominator))
    return F.round(truncated, -1) / scale
