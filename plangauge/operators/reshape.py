"""DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def with_global_aggregate(
    summary: DataFrame, name: str, aggregate: Column
) -> DataFrame:
    """Add a column containing an aggregate computed over all rows.

    All rows are collected in one task, so use this only for summaries with one row per catalog
    entry.
    """
    collected = summary.agg(
        collect_list(struct("*")).alias("_rows"), aggregate.alias(name)
    )
    return collected.select(inline("_rows"), name)
