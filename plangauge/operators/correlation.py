"""Pearson correlations from exact sums."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, when

from plangauge.operators.reshape import create_single_row_df, union_by_name


def compute_correlations(
    df: DataFrame, columns: Sequence[str], places: int
) -> DataFrame:
    """Compute ``first, second, count, correlation`` for each pair of columns in a single pass.

    Each pair uses the rows where both are non-null; its correlation is null if either is constant
    on those rows. Values have ``places`` decimal places, so moments are summed as scaled integers.
    Spark's ``corr`` varies in the last digits between runs and raises on a constant in ANSI mode.
    """
    scaled = df.selectExpr(
        *(
            f"CAST({name} * {10**places} AS DECIMAL(14, 0)) AS {name}"
            for name in columns
        )
    )
    pairs = (
        f"struct('{a}', '{b}', {a} AS x, {b} AS y)" for a, b in combinations(columns, 2)
    )
    # Append an all-null row so that every pair is returned even when the input is empty.
    observations = union_by_name(
        [scaled, create_single_row_df(df.sparkSession)]
    ).selectExpr(f"inline(array({', '.join(pairs)})) AS (first, second, x, y)")
    both_non_null = col("x").isNotNull() & col("y").isNotNull()
    masked = observations.withColumns(
        {name: when(both_non_null, col(name)) for name in ("x", "y")}
    )
    denominator = sqrt(_comoment("x", "x") * _comoment("y", "y"))
    return masked.groupBy("first", "second").agg(
        count("x").alias("count"),
        try_divide(_comoment("x", "y"), denominator).alias("correlation"),
    )


def _comoment(a: str, b: str) -> Column:
    """Return the population covariance multiplied by the squared row count."""
    return expr(f"double(count({a}) * sum({a} * {b}) - sum({a}) * sum({b}))")
