"""Helpers for comparing Spark results with their SQL definitions, run by DuckDB on the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from plangauge.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the result matches the SQL query's columns, types and rows, ignoring row order."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        types = (str(dtype).lower() for dtype in relation.types)
        expected_dtypes = list(
            zip(relation.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        expected_rows = relation.fetchall()
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain exactly the same rows, ignoring order."""
    actual, expected = (Counter(map(tuple, rows)) for rows in (actual, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"extra: {extra[:3]!s:.900}, missing: {missing[:3]!s:.900}"


def get_physical_plan(df):
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric, such as ``shuffleBytesWritten``, across its shuffles."""

    def sum_metric(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())
