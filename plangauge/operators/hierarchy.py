"""Traversal of parent-child hierarchies of any depth, including those with cycles.

The operators use pointer jumping, which doubles the distance covered per iteration, so a thousand
levels take ten iterations. Each iteration is materialized to shared storage, which truncates the
lineage and ensures that no executor holds the only copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from plangauge.operators.joins import join_hot, sum_by
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize, materialize_partitioned

_join_ids = partial(join_hot, short_values=True)


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from every ``id`` to its root, a node whose parent is null or unknown.

    Returns ``id, root, depth``. If the nodes have a ``label``, also returns ``path``: the labels
    concatenated from root to node. All three are null for nodes in a cycle and their descendants.
    """
    has_label = "label" in nodes.columns
    nodes = nodes.select(
        "id", "parent", (col("label") if has_label else lit("")).alias("label")
    )
    parents = nodes.select(
        col("id").alias("parent"),
        col("label").alias("above"),
        col("parent").isNull().alias("at_top"),
    )
    initial_paths = join_hot(nodes, parents, "parent", "inner", spread_by="id")
    nodes_with_paths = nodes.join(
        _jump_pointers(initial_paths.withColumnRenamed("parent", "reached")),
        "id",
        "left",
    )
    has_root = coalesce("at_top", lit(True))
    resolved = nodes_with_paths.select(
        "id",
        when(has_root, coalesce("reached", "id")).alias("root"),
        when(has_root, coalesce("depth", lit(0))).alias("depth"),
        when(has_root, concat_ws("", "above", "label")).alias("path"),
    )
    return resolved if has_label else resolved.drop("path")


def resolve_chain_roots(pointers: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``id``. The ``parent`` pointers must be non-null and acyclic."""
    initial_paths = pointers.selectExpr(
        "id", "parent AS reached", "'' AS above", "false AS at_top"
    )
    return _jump_pointers(initial_paths).selectExpr("id", "reached AS root")


def _jump_pointers(initial_paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with its end node's path until no more paths reach a root.

    Among the paths that can reach a root, the closest always does so in the next iteration. If an
    iteration finishes none, all remaining paths therefore lead into cycles.
    """
    paths = initial_paths.selectExpr("id", "reached", "1 AS depth", "above", "at_top")
    partitions = materialize_partitioned(paths, "at_top")
    finished = [partitions.get(True, paths.limit(0))]
    while False in partitions:
        next_hops = union_by_name([*finished, partitions[False]]).selectExpr(
            "id AS reached", "struct(*) AS onward"
        )
        extended = join_hot(
            partitions[False], next_hops, "reached", "left", spread_by="id"
        ).selectExpr(
            "id",
            "coalesce(onward.reached, reached) AS reached",
            "depth + coalesce(onward.depth, 0) AS depth",
            "concat_ws('', onward.above, above) AS above",
            "coalesce(onward.at_top, true) AS at_top",
        )
        partitions = materialize_partitioned(extended, "at_top")
        if True not in partitions:
            return union_by_name([*finished, partitions[False]])
        finished.append(partitions[True])
    return union_by_name(finished)


def sum_subtrees(
    nodes: DataFrame, facts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures over the subtree of each ``id``: the node and all its descendants.

    ``facts`` has an ``id``, the additive measures and a nullable ``member``; ``members`` is the
    subtree's distinct member count. Nodes in a cycle share one subtree, so each cycle is first
    collapsed into a single node. Each iteration then propagates totals covering n levels to the
    ancestor n levels up. Intermediate results have one row per node, plus one per propagated member.
    """
    pointers = materialize(nodes.select("id", "parent").filter("parent IS NOT NULL"))
    cycle_heads = _find_cycle_heads(pointers)

    def collapse_cycles(df: DataFrame, column: str, spread_by: str) -> DataFrame:
        joined = _join_ids(
            df, cycle_heads.toDF(column, "head"), column, "left", spread_by=spread_by
        )
        return joined.withColumn(column, coalesce("head", column)).drop("head")

    def aggregate_measures(df: DataFrame) -> DataFrame:
        return materialize(sum_by(df, ["id", "member"], measures))

    ancestors = collapse_cycles(
        pointers.join(cycle_heads, "id", "left_anti"), "parent", spread_by="id"
    )
    totals = aggregate_measures(
        collapse_cycles(aggregate_measures(facts), "id", spread_by="member")
    )
    while not (ancestors := materialize(ancestors.select("id", "parent"))).isEmpty():
        propagated = _join_ids(totals, ancestors, "id", "inner", spread_by="member")
        totals = aggregate_measures(
            union_by_name([totals, propagated.withColumn("id", col("parent"))])
        )
        two_hops = _join_ids(
            ancestors,
            ancestors.toDF("parent", "beyond"),
            "parent",
            "inner",
            spread_by="id",
        )
        ancestors = two_hops.withColumn("parent", col("beyond"))
    subtree_totals = sum_by(totals, ["id"], measures, count("member").alias("members"))
    node_to_subtree = materialize(
        collapse_cycles(nodes.selectExpr("id AS node", "id"), "id", spread_by="node")
    )
    joined = _join_ids(node_to_subtree, subtree_totals, "id", "left", spread_by="node")
    return joined.selectExpr("node AS id", *measures, "members").fillna(0)


def _find_cycle_heads(pointers: DataFrame) -> DataFrame:
    """Return each ``id`` that is in a cycle, with that cycle's smallest node as ``head``.

    Paths that run past a root are dropped. Once the path length exceeds the number of remaining
    paths, a node that ends one path and starts another is in a cycle, and its path covers the cycle.
    """
    paths = pointers.selectExpr("id", "parent AS reached", "id AS head")
    path_length = 1
    while paths.count() >= path_length:
        next_hops = paths.toDF("reached", "beyond", "onward_head")
        doubled = _join_ids(paths, next_hops, "reached", "inner", spread_by="id")
        paths = doubled.selectExpr(
            "id", "beyond AS reached", "least(head, onward_head) AS head"
        )
        paths = materialize(paths)
        path_length = 2 * path_length
    reached_ids = paths.selectExpr("reached AS id").distinct()
    return materialize(paths.join(reached_ids, "id").select("id", "head"))
