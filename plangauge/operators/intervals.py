"""Priority-based resolution of overlapping intervals, in groups of any size.

Intervals are neither exploded into points nor self-joined. A group's distinct endpoints split its
axis into numbered *cells*, the leaves of a segment tree. Each interval maps to the few nodes that
cover its range, and each node propagates only its minimum claim down to the cells. The row count
per interval and per cell is therefore logarithmic, and no task processes a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, row_number

from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize


def resolve_overlaps(intervals: DataFrame, group_col: str) -> DataFrame:
    """Find the minimum ``claim`` between consecutive interval endpoints in each group.

    Intervals are half-open integer ranges ``[start, stop)``; empty ones and those with a null are
    ignored. Returns the group column, ``start`` and ``claim`` for every distinct endpoint. Each row
    applies until the group's next endpoint, and its claim is null if no interval covers it.
    """
    min_claim = F.min("claim").alias("claim")
    valid_intervals = (
        intervals.select(group_col, "start", "stop", "claim")
        .dropna()
        .filter("start < stop")
    )
    deduplicated = materialize(
        valid_intervals.groupBy(group_col, "start", "stop").agg(min_claim)
    )
    endpoints = deduplicated.select(
        group_col, explode(array("start", "stop")).alias("start")
    ).distinct()
    cell_index = row_number().over(Window.partitionBy(group_col).orderBy("start")) - 1
    cells = materialize(endpoints.withColumn("cell", cell_index))

    ranges = deduplicated.join(
        cells.toDF(group_col, "start", "low"), [group_col, "start"]
    ).join(cells.toDF(group_col, "stop", "high"), [group_col, "stop"])
    nodes = (
        _split_into_tree_nodes(ranges)
        .groupBy(group_col, "level", "node")
        .agg(min_claim)
    )
    leaves_expr = "explode(sequence(node << level, ((node + 1) << level) - 1)) AS cell"
    cell_claims = union_by_name(
        [cells, nodes.selectExpr(group_col, "claim", leaves_expr)]
    )
    return (
        cell_claims.groupBy(group_col, "cell")
        .agg(F.max("start").alias("start"), min_claim)
        .drop("cell")
    )


def _split_into_tree_nodes(ranges: DataFrame) -> DataFrame:
    """Explode each cell range into the maximal segment tree nodes that it fully contains."""
    levels = ranges.selectExpr(
        "*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level"
    )
    node_bounds = levels.selectExpr(
        "*", "-(-low >> level) AS opening", "high >> level AS closing"
    )
    boundary_nodes = "array(IF(opening % 2 = 1, opening, NULL), IF(closing % 2 = 1, closing - 1, NULL))"
    range_nodes = node_bounds.filter("opening < closing").selectExpr(
        "*", f"explode({boundary_nodes}) AS node"
    )
    return range_nodes.filter("node IS NOT NULL")
