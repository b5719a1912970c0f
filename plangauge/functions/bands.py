"""Assign labels from ordered rules. A null value matches no rule and gets the default label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from plangauge.functions.arithmetic import as_column


def first_match(rules: Mapping[str, Column], otherwise: str | None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def band_by_lower_bound(
    value: Column | str, lower_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label where ``value >= bound``. Bounds must be in descending order."""
    value = as_column(value)
    return first_match(
        {label: value >= bound for label, bound in lower_bounds.items()}, otherwise
    )


def band_by_upper_bound(
    value: Column | str, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label where ``value <= bound``. Bounds must be in ascending order."""
    value = as_column(value)
    return first_match(
        {label: value <= bound for label, bound in upper_bounds.items()}, otherwise
    )
