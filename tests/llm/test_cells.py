"""Test packed-cell aggregations against a dict-based reference, and check shuffle group sizes."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from plangauge.llm import cells
from plangauge.llm.arrays import mix64
from plangauge.llm.cells import ShufflePlan
from tests.comparison import get_physical_plan

N_BLOCKS, DRAWN_KEYS = 120, 400


def keys_of(block):
    """Return random keys for a block, plus five hot keys shared by all blocks."""
    random_keys = np.random.default_rng(block).integers(30_000, size=DRAWN_KEYS)
    return np.unique(mix64(np.append(random_keys, range(5)).astype(np.uint64)))


def make_cells(spark, blocks, plan):
    """Build a DataFrame of cells mapping each block's keys to its block number plus one."""
    block_cells = (
        cells.partition_into_cells(block, keys, np.full(len(keys), block + 1), plan.fan)
        for block, keys in zip(blocks, map(keys_of, blocks))
    )
    return spark.createDataFrame(
        pa.concat_tables(map(pa.table, block_cells)).combine_chunks()
    )


def expected_totals(blocks):
    totals = Counter()
    for block in blocks:
        totals.update(dict.fromkeys(keys_of(block).tolist(), block + 1))
    return totals


def assert_lookup_results(result, expected):
    actual = {block: [] for block in range(N_BLOCKS)}
    for row in sorted(result.collect()):
        actual[row.block] += np.frombuffer(row["values"], np.int64).tolist()
    assert actual == {
        block: [expected[key] for key in keys_of(block).tolist()] for block in actual
    }


@pytest.mark.parametrize(
    ("n_blocks", "fan", "hops"),
    [
        (0, 1, 1),
        (1, 1, 1),
        (220, 220, 1),
        (8192, 8192, 1),
        (8193, 91, 2),
        (25_000_000, 5000, 2),
    ],
)
def test_shuffle_plan_ends_with_one_group_per_bucket(n_blocks, fan, hops):
    plan = ShufflePlan.of(n_blocks)
    assert (plan.fan, plan.hops, plan.relays(hops)) == (fan, hops, 1)


def test_rejects_max_fan_out_below_two():
    with pytest.raises(ValueError, match="max_fan"):
        ShufflePlan.of(10, max_fan=1)


@pytest.mark.parametrize("max_fan", [N_BLOCKS, 11, 5])
def test_sum_and_min_are_independent_of_hop_count(cluster_like, max_fan):
    blocks = range(N_BLOCKS)
    plan = ShufflePlan.of(N_BLOCKS, max_fan)
    query_cells = make_cells(cluster_like, blocks, plan)
    assert_lookup_results(cells.join_totals(query_cells, plan), expected_totals(blocks))
    expected_minima = {
        key: block + 1 for block in reversed(blocks) for key in keys_of(block).tolist()
    }
    assert_lookup_results(
        cells.combine_per_key(query_cells, plan, np.minimum), expected_minima
    )


@pytest.mark.parametrize(("counted", "max_fan"), [(1, 2), (4, 4), (9, 3)])
def test_joins_many_blocks_to_a_small_lookup_table(cluster_like, counted, max_fan):
    lookup_plan = ShufflePlan.of(counted, max_fan)
    lookup_table = cells.sum_per_key(
        make_cells(cluster_like, range(counted), lookup_plan), lookup_plan
    )
    plan = replace(lookup_plan, n_blocks=N_BLOCKS)
    query_cells = make_cells(cluster_like, range(N_BLOCKS), plan)
    assert_lookup_results(
        cells.join_table(query_cells, lookup_table, plan),
        expected_totals(range(counted)),
    )
    assert_group_sizes_bounded(query_cells, plan)


def test_group_fan_in_is_bounded(cluster_like):
    plan = ShufflePlan.of(N_BLOCKS, max_fan=5)
    assert_group_sizes_bounded(make_cells(cluster_like, range(N_BLOCKS), plan), plan)


def assert_group_sizes_bounded(query_cells, plan):
    """Assert that no group receives most blocks, allowing a few times its share for hash skew."""
    for hop_cells in cells.route_cells_by_hop(query_cells, plan):
        groups = hop_cells.groupBy("bucket", "relay").agg(
            count("*"), F.sum(octet_length("keys") / 8)
        )
        for *_, n_cells, n_keys in groups.collect():
            assert n_cells <= 6 * plan.fan and n_keys <= 6 * DRAWN_KEYS


@pytest.mark.parametrize(("n_blocks", "max_fan"), [(12, 64), (48, 64), (36, 6)])
def test_groups_per_task_is_constant_across_input_sizes(spark, n_blocks, max_fan):
    plan = cells.ShufflePlan.of(n_blocks, max_fan)
    key_exprs = f"id % {plan.fan} AS bucket", f"id DIV {plan.fan} AS relay"
    groups = plan.grouped(spark.range(n_blocks).selectExpr(*key_exprs), hop=1).count()
    partition_ids = [
        row[0] for row in groups.selectExpr("spark_partition_id()").collect()
    ]
    assert set(np.bincount(partition_ids)) == {cells.GROUPS_PER_TASK}


def test_aggregation_and_join_reuse_one_exchange(spark):
    packed_expr = "unhex(lpad(hex(id), 16, '0'))"
    query_cells = spark.range(48).selectExpr(
        "id % 12 AS bucket",
        "id DIV 12 AS block",
        f"{packed_expr} AS keys",
        f"{packed_expr} AS values",
    )
    result = cells.join_totals(query_cells, ShufflePlan.of(12))
    assert len(result.collect()) == 48
    assert get_physical_plan(result).count("ReusedExchange") == 1
