"""Connected components, found by repeatedly contracting each node into its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from plangauge.operators.hierarchy import resolve_chain_roots
from plangauge.operators.joins import join_hot, join_parents
from plangauge.runtime.workspace import materialize


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with the smallest member reachable through shared ``item`` values.

    Returns ``member, group``. An item's members are linked only to its smallest member rather than
    pairwise, so the cost is linear even when all members share one item.
    """
    memberships = materialize(memberships.select("member", "item").distinct())
    hubs = materialize(memberships.groupBy("item").agg(F.min("member").alias("hub")))
    star_edges = join_hot(memberships, hubs, "item", "inner", spread_by="member")
    roots = _find_component_roots(_distinct_edges(star_edges, "member", "hub"))
    members = memberships.selectExpr("member", "member AS group").distinct()
    return (
        members
        if roots is None
        else _replace_with_roots(members, "group", roots).select("member", "group")
    )


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``group``, the smallest node in each row's component of ``edges`` (``one``, ``other``)."""
    roots = _find_component_roots(_distinct_edges(edges, "one", "other"))
    self_labelled = df.withColumn("group", col(node_col))
    return (
        self_labelled
        if roots is None
        else _replace_with_roots(self_labelled, "group", roots)
    )


def _find_component_roots(edges: DataFrame) -> DataFrame | None:
    """Map each ``id`` to its component's smallest node as ``root``; ``None`` if there are no edges.

    Each node is contracted into the end of its chain of decreasing neighbours, and the much smaller
    remaining graph is solved recursively. Every node with an edge is merged within two rounds, so
    the number of rounds is logarithmic.
    """
    if edges.isEmpty():
        return None
    roots = resolve_chain_roots(
        edges.groupBy(col("high").alias("id")).agg(F.min("low").alias("parent"))
    )
    contracted_edges = _replace_with_roots(
        _replace_with_roots(edges, "low", roots, spread_by="high"), "high", roots
    )
    contracted_roots = _find_component_roots(
        _distinct_edges(contracted_edges, "high", "low")
    )
    if contracted_roots is None:
        return roots
    return materialize(
        _replace_with_roots(
            roots, "root", contracted_roots, spread_by="id"
        ).unionByName(contracted_roots)
    )


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return materialize(
        df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str = ""
) -> DataFrame:
    """Replace each node in a column with its root, if any. Pass ``spread_by`` for skewed columns."""
    root_mapping = roots.selectExpr(f"id AS {column}", "root AS _to")
    if spread_by:
        joined = join_hot(df, root_mapping, column, "left", spread_by=spread_by)
    else:
        joined = join_parents(df, root_mapping, column, "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")
