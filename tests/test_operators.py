"""Tests for the generic operators, checked against brute-force results on adversarial inputs."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from plangauge.functions.text import normalize_text
from plangauge.operators import hierarchy
from plangauge.operators.clustering import k_means
from plangauge.operators.components import find_connected_components
from plangauge.operators.correlation import compute_correlations
from plangauge.operators.hierarchy import sum_subtrees, resolve_roots
from plangauge.operators.joins import (
    fits_broadcast,
    fits_broadcast_decoded,
    join_hot,
    lookup,
)
from plangauge.operators.ordering import find_value_changes
from plangauge.operators.regression import fit_least_squares
from plangauge.operators.spelling import normalize_spelling
from plangauge.runtime.workspace import materialize
from tests.brute_force import (
    assert_clusters_converged,
    least_connected,
    trace_ancestors,
)
from tests.comparison import assert_same_rows, get_physical_plan

# Covers a long chain, a star, cycles of several lengths (one with a tail) and a missing parent.
PARENTS = {
    **{f"chain{n}": f"chain{n - 1}" if n else None for n in range(130)},
    **{f"leaf{n}": "chain0" for n in range(80)},
    **{
        f"loop{size}.{n}": f"loop{size}.{(n + 1) % size}"
        for size in (1, 2, 7, 8)
        for n in range(size)
    },
    **{f"tail{n}": f"tail{n - 1}" if n else "loop7.3" for n in range(12)},
    "orphan": "nobody",
    "below orphan": "orphan",
    "alone": None,
}


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [(node, parent, f"{node}/") for node, parent in PARENTS.items()]
    return materialize(
        spark.createDataFrame(rows, "id string, parent string, label string")
    )


def test_resolve_roots_returns_root_depth_and_path(nodes):
    def build_expected_row(node):
        ancestors, has_cycle = trace_ancestors(node, PARENTS)
        path = "".join(f"{ancestor}/" for ancestor in reversed(ancestors))
        return (
            (node, None, None, None)
            if has_cycle
            else (node, ancestors[-1], len(ancestors) - 1, path)
        )

    assert_same_rows(resolve_roots(nodes).collect(), map(build_expected_row, PARENTS))


def test_sum_subtrees_counts_each_node_and_member_once_per_ancestor(nodes):
    values_df = nodes.selectExpr("id", "1 AS size", "right(id, 1) AS member")
    subtrees = {node: [] for node in PARENTS}
    for node in PARENTS:
        for ancestor in trace_ancestors(node, PARENTS)[0]:
            subtrees[ancestor].append(node[-1])
    expected = [
        (node, len(members), len(set(members))) for node, members in subtrees.items()
    ]
    assert_same_rows(sum_subtrees(nodes, values_df, ["size"]).collect(), expected)


def test_sum_subtrees_avoids_row_explosion_on_long_cycle(cluster_like, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(hierarchy, "materialize", materialize_spy)
    cycle_df = cluster_like.range(1000).selectExpr(
        "id", "(id + 1) % 1000 AS parent", "1 AS size"
    )
    totals_df = sum_subtrees(
        cycle_df, cycle_df.selectExpr("*", "int(NULL) AS member"), ["size"]
    )
    assert_same_rows(totals_df.collect(), [(node, 1000, 0) for node in range(1000)])
    assert max(df.count() for df in materialized_dfs) == 1000


def test_large_compressible_strings_are_not_broadcast(spark):
    materialized_df = materialize(
        spark.range(1000).selectExpr("id", "repeat('x', 100000) AS text")
    )
    assert fits_broadcast(materialized_df) and not fits_broadcast_decoded(
        materialized_df
    )
    joined_df = join_hot(spark.range(9), materialized_df, "id", "left", spread_by="id")
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    people = [f"p{n:03d}" for n in range(400)]
    random.Random(3).shuffle(people)
    chain = people[:200]
    hot_key_members = people[200:380]
    singletons = people[380:]
    memberships = [
        *(
            (member, f"pair{n}")
            for n, pair in enumerate(pairwise(chain))
            for member in pair
        ),
        *((member, "catch-all") for member in hot_key_members * 2),
        *((member, f"own {member}") for member in singletons),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(memberships, "member string, item string")
    )
    assert_same_rows(components_df.collect(), least_connected(memberships).items())


@pytest.mark.parametrize("values", ["aaaaaaab", "abc"])
def test_finds_value_changes_across_partitions_of_skewed_group(spark, values):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    rng = random.Random(4)
    groups = ["hot"] * 6 + ["a", "b", "z"]
    rows = [
        (rng.choice(groups), rng.randrange(3), n, rng.choice(values))
        for n in range(150)
    ]
    adjacent_rows = pairwise(sorted(rows))
    expected = [
        (a[0], a[3], b[3]) for a, b in adjacent_rows if a[0] == b[0] and a[3] != b[3]
    ]
    df = session.createDataFrame(rows, "who string, day int, id int, what string")
    assert_same_rows(
        find_value_changes(df, "who", ["day", "id"], "what").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_lookups_return_same_rows(spark, how):
    keys = ["hot"] * 50 + ["cold", "unknown", None]
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    values = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    no_stats_df = spark.createDataFrame(list(values.items()), "key string, value int")
    materialized_df = materialize(no_stats_df)
    assert fits_broadcast(materialized_df) and not fits_broadcast(no_stats_df)
    expected = [
        (n, k, values.get(k))
        for n, k in enumerate(keys)
        if how == "left" or k in values
    ]
    for lookup_df in (materialized_df, no_stats_df):
        assert_same_rows(
            lookup(skewed_df, lookup_df, "key", how, spread_by="n").collect(), expected
        )


@pytest.mark.parametrize("join", [lookup, join_hot])
def test_salting_distributes_hot_key_across_partitions(cluster_like, join):
    skewed_df = cluster_like.range(3000).selectExpr(
        "id AS n", "if(id < 500, id, 0) AS key"
    )
    lookup_df = cluster_like.range(400).toDF("key")
    joined_df = join(skewed_df, lookup_df, "key", "inner", spread_by="n")
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 2900
    assert (
        len(partition_sizes) == 3
        and max(partition_sizes.values()) < 0.6 * partition_sizes.total()
    )


@pytest.mark.parametrize("join", [lookup, join_hot])
def test_left_join_distributes_null_keys_across_partitions(cluster_like, join):
    skewed_df = cluster_like.range(3000).selectExpr(
        "id AS n", "if(id < 500, id, NULL) AS key"
    )
    lookup_df = cluster_like.range(400).selectExpr("id AS key", "true AS found")
    joined_df = join(skewed_df, lookup_df, "key", "left", spread_by="n")
    joined_rows = joined_df.selectExpr(
        "spark_partition_id() AS task", "found"
    ).collect()
    assert Counter(row.found for row in joined_rows) == {True: 400, None: 2600}
    assert max(Counter(row.task for row in joined_rows).values()) < 0.6 * len(
        joined_rows
    )


def test_normalize_spelling_merges_only_case_accent_and_trailing_space_variants(spark):
    cases = {"São": "SAO ", "SAO ": "SAO ", "sa\u0303o": "SAO ", " sao": " sao"}
    cases.update({"aç": "AC", "AC": "AC"})
    df = spark.createDataFrame(list(enumerate([*cases, None])), "n int, text string")
    normalized_df = normalize_spelling(df, "text", spread_by="n")
    assert_same_rows(normalized_df.collect(), enumerate([*cases.values(), None]))


def run_k_means(spark, points, partitions=2):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = spark.createDataFrame(rows, "n int, x double, y double").repartition(
        partitions
    )
    return k_means(materialize(df), "n", ["x", "y"], k=4).orderBy("n").collect()


def test_k_means_converges_and_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    points = [(rng.random(), -rng.random()) for _ in range(60)] + [(0.5, 1e-7)] * 30
    rows = run_k_means(spark, points)
    assert_clusters_converged(
        points, [row.group for row in rows], [row.distance for row in rows], 4
    )
    assert run_k_means(spark, points, partitions=7) == rows


def test_k_means_handles_fewer_distinct_points_than_clusters(spark):
    points = [(0.0, 1.0), (1.0, 0.0)] * 5
    rows = run_k_means(spark, points)
    assert_clusters_converged(
        points, [row.group for row in rows], [row.distance for row in rows], 4
    )


def test_correlations_match_numpy_over_complete_pairs(spark):
    data = (
        np.random.default_rng(7).normal([9_000_000, -3], [50, 1], size=(50, 2)).round(2)
    )
    rows = [(a, b, 0.1) for a, b in data.tolist()] + [
        (None, None, 7.0),
        (1.0, None, 0.1),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    expected = [("a", "b", 50, pytest.approx(np.corrcoef(data.T)[0, 1]))]
    expected += [("a", "c", 51, None), ("b", "c", 50, None)]
    assert (
        sorted(map(tuple, compute_correlations(df, "abc", places=2).collect()))
        == expected
    )


def fit(spark, rows):
    float_rows = [tuple(map(float, row)) for row in rows]
    df = spark.createDataFrame(float_rows, "a double, b double, y double")
    return fit_least_squares(df, ["a", "b"], "y")


def test_least_squares_matches_numpy(spark):
    data = np.random.default_rng(6).normal([1000, 0, 5], [1, 0.01, 3], size=(200, 3))
    expected = np.linalg.lstsq(
        np.column_stack([np.ones(200), data[:, :2]]), data[:, 2]
    )[0]
    np.testing.assert_allclose(fit(spark, data).coefficients, expected, rtol=1e-8)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 1, 5)],
        [(0.1, n, n * n) for n in range(30)],
        [(n / 7, 3 - n / 3, n * n) for n in range(30)],
    ],
    ids=["no rows", "too few rows", "constant", "collinear"],
)
def test_least_squares_without_a_unique_solution(spark, rows):
    result = fit(spark, rows)
    assert (result.rows, result.coefficients) == (len(rows), (None, None, None))


def test_normalize_text_ignores_only_case_accents_and_trailing_spaces(spark):
    # Synthetic spelling pairs; visually ambiguous characters use named Unicode escapes.
    equivalent_pairs = [
        ("SEÇÃO", "secao  "),
        ("Seç", "sec\N{COMBINING CEDILLA}"),
        ("ÉÜ", "eu"),
    ]
    distinct_pairs = [
        ("1ª CR", "1a CR"),
        ("CR²", "CR2"),
        ("Æ", "AE"),
        ("ß", "ss"),
        ("a\N{NO-BREAK SPACE}b", "a b"),
        ("a\N{ZERO WIDTH SPACE}b", "ab"),
        (" a", "a"),
    ]
    pairs_df = spark.createDataFrame(
        [*equivalent_pairs, *distinct_pairs], "one string, other string"
    )
    matched_df = pairs_df.filter(normalize_text("one") == normalize_text("other"))
    assert_same_rows(matched_df.collect(), equivalent_pairs)
