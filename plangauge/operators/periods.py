"""Helpers for computing multiple periods in a single pass over the data.

With parameters from ``with_periods``, tables are scanned and joined once for the date range that
covers all periods. Rows are exploded into their matching periods only after the large joins.
From then on the period's ``POSITION`` is part of every key, so periods may overlap, leave gaps or
come in any order without affecting each other. In single-period runs these helpers are no-ops.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    get,
    lit,
    row_number,
    sequence,
    split,
)

from plangauge.functions.arithmetic import rounded_difference
from plangauge.functions.periods import label_at
from plangauge.params import Params, Period

POSITION = "posicao_periodo"

# Maximum number of periods per key that are pivoted into one row for a shuffle.
MAX_PIVOT_PERIODS = 12


@dataclass(frozen=True)
class MultiPeriodParams(Params):
    """Parameters for results broken down by period; ``period`` spans all ``periods``."""

    periods: tuple[Period, ...] = ()


def with_periods(params: Params, periods: Sequence[Period]) -> MultiPeriodParams:
    """Return a copy of ``params`` that covers ``periods`` instead of its original period."""
    if not periods:
        raise ValueError("give at least one period")
    ((label, count),) = Counter(period.label for period in periods).most_common(1)
    if count > 1:
        raise ValueError(f"{count} periods are named {label}")
    span = Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )
    return MultiPeriodParams(
        **{**vars(params), "period": span, "periods": tuple(periods)}
    )


def get_periods(params: Params) -> tuple[Period, ...]:
    """Return the run's reporting periods."""
    return params.periods if isinstance(params, MultiPeriodParams) else (params.period,)


def period_key(params: Params) -> list[str]:
    """Return the period key columns: ``POSITION``, or none for a single-period run."""
    return [POSITION] if isinstance(params, MultiPeriodParams) else []


def explode_periods(
    df: DataFrame,
    params: Params,
    start_col: str = "data_inicio",
    end_col: str = "data_fim",
) -> DataFrame:
    """Emit one row per overlapping period. Input rows must already overlap the run's date range."""
    if not period_key(params):
        return df
    positions = sequence(lit(0), lit(len(get_periods(params)) - 1))
    exploded = df.withColumn(POSITION, explode(positions))
    return exploded.filter(overlaps_row_period(params, start_col, end_col))


def aggregate_per_period(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and apply the given SQL aggregates, such as ``total="sum(hours)"``.

    Ids and names take far more space than metrics. If ``POSITION`` is among the keys, periods are
    therefore pivoted into columns so that the other keys are shuffled once instead of per period.
    A key's periods are adjacent in the output, so they also compress well in later shuffles.
    """
    if POSITION not in keys:
        agg_exprs = [expr(agg_sql).alias(name) for name, agg_sql in aggregates.items()]
        return (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )
    slots = range(MAX_PIVOT_PERIODS)
    other_keys = [key for key in keys if key != POSITION]
    pivot_exprs = [
        expr(f"{agg_sql} FILTER (WHERE _slot = {slot}) AS _{name}_{slot}")
        for name, agg_sql in aggregates.items()
        for slot in slots
    ]

    def build_unpivot_expr(name: str) -> str:
        cases = " ".join(f"WHEN {slot} THEN _{name}_{slot}" for slot in slots)
        return f"CASE _slot {cases} END AS {name}"

    return (
        df.withColumn("_slot", col(POSITION) % MAX_PIVOT_PERIODS)
        .groupBy(expr(f"{POSITION} - _slot AS _first"), *other_keys)
        .agg(expr("bit_or(shiftleft(1, _slot)) AS _filled"), *pivot_exprs)
        .selectExpr("*", f"explode(sequence(0, {MAX_PIVOT_PERIODS - 1})) AS _slot")
        .filter("getbit(_filled, _slot) = 1")
        .withColumn(POSITION, expr("_first + _slot"))
        .selectExpr(*keys, *map(build_unpivot_expr, aggregates))
    )


def overlaps_row_period(params: Params, start_col: str, end_col: str) -> Column:
    """Check whether the inclusive range ``start_col`` to ``end_col`` overlaps the row's period."""
    start = row_period_value(params, lambda period: period.start, "timestamp_ntz")
    stop = row_period_value(
        params, lambda period: period.end + timedelta(days=1), "timestamp_ntz"
    )
    return (col(start_col) < stop) & (col(end_col) >= start)


def row_period_value(
    params: Params, value_fn: Callable[[Period], object], dtype: str
) -> Column:
    """Return the date or number that ``value_fn`` gives for the row's period, cast to ``dtype``."""
    values_csv = lit(",".join(str(value_fn(period)) for period in get_periods(params)))
    return get(split(values_csv, ",").cast(f"array<{dtype}>"), POSITION)


def row_period_end(params: Params) -> Column:
    """Return the end date of the row's period, or the run's end date in a single-period run."""
    if not period_key(params):
        return lit(params.period.end)
    return row_period_value(params, lambda period: period.end, "date")


def change_from_previous(metric: str, *keys: str) -> Column:
    """Return the period-over-period change per key; null if the previous period has no row."""
    previous_period = Window.partitionBy(*keys).orderBy(POSITION).rangeBetween(-1, -1)
    return rounded_difference(metric, first(metric).over(previous_period))


def with_period_label(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Replace ``POSITION`` with a leading ``periodo`` column containing the period label."""
    return df.select(label_at(POSITION, periods).alias("periodo"), "*").drop(POSITION)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's runs of consecutive periods, with their ``first`` and ``last`` position.

    This is a gaps-and-islands query. A key has at most one row per period, so the window size is
    bounded by the number of periods.
    """
    island_id = col(POSITION) - row_number().over(
        Window.partitionBy(*keys).orderBy(POSITION)
    )
    runs = df.withColumn("_skipped", island_id).groupBy(*keys, "_skipped")
    bounds = F.min(POSITION).alias("first"), F.max(POSITION).alias("last")
    return runs.agg(*bounds, *aggregates).drop("_skipped")
