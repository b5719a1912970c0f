"""Corpus-wide aggregations and joins on high-cardinality keys (roughly one key per word).

One Spark row per word would make every shuffle many times larger than the corpus. Instead,
``(block, key, value)`` entries are packed into *cells*: rows of ``bucket, block, keys, values``
with two packed vectors, where each bucket is a range of key hashes. The response to a cell contains
only values, in the order of its keys, so the originating block can match them by position.

Aggregation uses a tree with one shuffle, or *hop*, per level. About ``fan`` blocks share a *relay*,
an intermediate combiner that aggregates their keys for one bucket and splits them into ``fan``
sub-buckets. This repeats until one relay remains. Regardless of corpus size, each group therefore
holds about one block's worth of keys, a hot key appears about ``fan`` times per group, and cells
stay large. Responses are routed back through the same hops in reverse.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from plangauge.llm.arrays import from_binary_array, run_start_mask, to_binary_array
from plangauge.llm.blocks import Columns, store_and_release
from plangauge.llm.documents import hash_strings

CELL_SCHEMA = "bucket long, block long, keys binary, values binary"
RESULT_SCHEMA = "bucket long, block long, values binary"
TABLE = "bucket long, keys binary, values binary"

# Key type for Arrow strings, which must not contain spaces. These keys are sorted by hash.
TEXT = "text"
Keys = np.ndarray | pa.Array

# With 4 MB blocks, one hop handles 32 GB of text and two handle 256 TB.
MAX_FANOUT = 8192

# The task count scales with the corpus up to MAX_TASKS; beyond that, tasks get larger instead.
GROUPS_PER_TASK = 4
MAX_TASKS = 1 << 20


@dataclass(frozen=True)
class ShufflePlan:
    """A plan for shuffling ``n_blocks`` into ``fan ** hops`` buckets. It never affects results."""

    n_blocks: int
    fan: int
    hops: int

    @classmethod
    def of(cls, n_blocks: int, max_fan: int = MAX_FANOUT) -> ShufflePlan:
        """Choose the fewest hops, then the smallest fan-out, that give a bucket per block."""
        if max_fan < 2:
            raise ValueError("max_fan must be at least 2")
        hops = next(hops for hops in count(1) if max_fan**hops >= n_blocks)
        return cls(
            n_blocks, next(fan for fan in count(1) if fan**hops >= n_blocks), hops
        )

    def relays(self, hop: int) -> int:
        """Return the number of relays per bucket at the given hop (1-based)."""
        return max(math.ceil(self.n_blocks / self.fan**hop), 1)

    def grouped(self, df: DataFrame, hop: int) -> GroupedData:
        """Group a hop's rows by ``bucket`` and ``relay``, assigning groups to tasks round-robin.

        Hash partitioning so few, large groups would cause skew.
        """
        n_relays = self.relays(hop)
        n_tasks = min(math.ceil(self.fan**hop * n_relays / GROUPS_PER_TASK), MAX_TASKS)
        assigned_df = df.selectExpr(
            "*", f"int((bucket * {n_relays} + relay) % {n_tasks}) AS task"
        )
        return assigned_df.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket", "relay"
        )


def partition_into_cells(
    block: int, keys: Keys, values: np.ndarray, buckets: int
) -> Columns:
    """Partition a block's sorted, distinct keys and their values into cells by hash range.

    Keys are 64-bit hashes, longer hashes as bytes, or strings. For the first hop, set ``buckets``
    to the shuffle plan's ``fan``.
    """
    if isinstance(keys, pa.Array):
        hash_prefixes = (hash_strings(keys) >> np.uint64(32)).astype(np.int64)
    elif keys.dtype == np.uint64:
        hash_prefixes = (keys >> np.uint64(32)).astype(np.int64)
    else:
        hash_prefixes = keys.view(">u4")[:: keys.itemsize // 4].astype(np.int64)
    bucket_ids = hash_prefixes * buckets >> 32
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(keys))
    return {
        "bucket": bucket_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block, np.int64),
        "keys": _pack_keys(keys, offsets),
        "values": to_binary_array(values.astype(np.int64, copy=False), offsets),
    }


def sum_per_key(cells: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Sum the values for each 64-bit key, returning one row per bucket with its keys sorted."""
    return _sum_counts(route_cells_by_hop(cells, plan)[-1], plan, shared_only=False)


def join_table(cells: DataFrame, table: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Look up each key in a ``sum_per_key`` table, returning zero for missing keys.

    ``plan`` must have the same ``fan`` and ``hops`` as the plan that built the table. If it covers
    more blocks, each bucket of the table is replicated to every relay of the final hop.
    """
    *earlier, last = route_cells_by_hop(cells, plan)
    return _route_responses_to_blocks(
        _join_counts(last, table, plan, own_if_missing=False), earlier, plan
    )


def join_totals(cells: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Return each key's global total, using a lookup table of the keys found in multiple cells."""
    *earlier, last = route_cells_by_hop(cells, plan)
    responses = _join_counts(
        last, _sum_counts(last, plan, shared_only=True), plan, own_if_missing=True
    )
    return _route_responses_to_blocks(responses, earlier, plan)


def combine_per_key(
    cells: DataFrame, plan: ShufflePlan, combine: np.ufunc, key_type: str = "uint64"
) -> DataFrame:
    """Return each key's aggregate across all blocks, like a window partitioned by key."""

    def aggregate_over_key(
        _bucket: int, keys: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        _, combined, inverse = group_by_key(keys, values, combine)
        return combined[inverse]

    return resolve_per_bucket(cells, plan, aggregate_over_key, combine, key_type)


def name_repeated_keys(cells: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Assign a unique ID to each key with a total count above one, and 0 to all other keys."""

    def assign_ids(bucket: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, totals, inverse = group_by_key(keys, counts, np.add)
        is_repeated = totals > 1
        return np.where(is_repeated, bucket << 32 | np.cumsum(is_repeated), 0)[inverse]

    return resolve_per_bucket(cells, plan, assign_ids)


def assign_frequent_key_ids(
    cells: DataFrame,
    plan: ShufflePlan,
    select_candidates: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_count: int,
    key_type: str = "uint64",
    return_responses: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Count candidate keys exactly and assign a small unique ID to each that reaches ``min_count``.

    ``select_candidates(keys, counts)`` returns the keys of a bucket to count, in sorted order.

    Returns two materialized DataFrames. The first is the table of frequent keys, whose ``values``
    hold their IDs followed by their totals. The second holds the responses (each key's ID, or 0),
    and is None unless ``return_responses`` is set.
    """

    def assign_ids(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        keys = unpack_keys(group["keys"], key_type)
        counts = from_binary_array(group["values"], np.int64)[0]
        if key_type == TEXT:
            encoded = keys.dictionary_encode()
            keys = encoded.indices.to_numpy().astype(np.uint64)
        candidates = select_candidates(keys, counts)
        indices = _lookup_key_indices(candidates, keys)
        totals = np.zeros(len(candidates) + 1, np.int64)
        np.add.at(totals, indices, counts)
        frequent = np.flatnonzero(totals[:-1] >= min_count)
        ids = np.zeros_like(totals)
        ids[frequent] = np.arange(1, len(frequent) + 1) * plan.fan**plan.hops + bucket
        frequent_keys = (
            encoded.dictionary.take(candidates[frequent])
            if key_type == TEXT
            else candidates[frequent]
        )
        table_row = {
            "bucket": [bucket],
            "block": pa.nulls(1, pa.int64()),
            "keys": _pack_keys(frequent_keys, np.array([0, len(frequent_keys)])),
            "values": [np.append(ids[frequent], totals[frequent]).tobytes()],
        }
        responses = [_build_response(group, ids[indices])] if return_responses else []
        return pa.concat_tables(
            [pa.table(table_row), *responses], promote_options="default"
        )

    *earlier, last = route_cells_by_hop(cells, plan, np.add, key_type)
    combined_df = store_and_release(
        plan.grouped(last, plan.hops).applyInArrow(assign_ids, CELL_SCHEMA)
    )
    table = combined_df.filter("block IS NULL AND length(keys) > 0").drop("block")
    if not return_responses:
        return table, None
    responses = _route_responses_to_blocks(
        combined_df.filter("block IS NOT NULL").drop("keys"), earlier, plan, key_type
    )
    return table, store_and_release(responses) if earlier else responses


def resolve_per_bucket(
    cells: DataFrame,
    plan: ShufflePlan,
    resolve: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    combine: np.ufunc = np.add,
    key_type: str = "uint64",
) -> DataFrame:
    """Call ``resolve(bucket, keys, values)`` on each bucket to get one response value per entry.

    A key appears once for each block or relay that contains it. Relays pre-aggregate their blocks'
    values with ``combine``.
    """

    def resolve_group(group: pa.Table) -> pa.Table:
        request = (
            from_binary_array(group["keys"], key_type)[0],
            from_binary_array(group["values"], np.int64)[0],
        )
        return _build_response(
            group, resolve(group["bucket"][0].as_py(), *request).astype(np.int64)
        )

    *earlier, last = route_cells_by_hop(cells, plan, combine, key_type)
    responses = plan.grouped(last, plan.hops).applyInArrow(resolve_group, RESULT_SCHEMA)
    return _route_responses_to_blocks(responses, earlier, plan, key_type)


def route_cells_by_hop(
    cells: DataFrame,
    plan: ShufflePlan,
    combine: np.ufunc = np.add,
    key_type: str = "uint64",
) -> list[DataFrame]:
    """Return each hop's cells with their target ``relay``, which is the next hop's ``block``."""

    def assign_relay(df: DataFrame, hop: int) -> DataFrame:
        return df.withColumn("relay", pmod(xxhash64("block"), lit(plan.relays(hop))))

    def build_hop_cells(df: DataFrame, hop: int) -> DataFrame:
        buckets = plan.fan**hop

        def combine_and_partition(group: pa.Table) -> pa.Table:
            keys, combined, _ = _aggregate_cells(group, combine, key_type)
            return pa.table(
                partition_into_cells(group["relay"][0].as_py(), keys, combined, buckets)
            )

        return plan.grouped(df, hop - 1).applyInArrow(
            combine_and_partition, CELL_SCHEMA
        )

    cells_by_hop = [assign_relay(cells, 1)]
    for hop in range(2, plan.hops + 1):
        cells_by_hop.append(assign_relay(build_hop_cells(cells_by_hop[-1], hop), hop))
    return cells_by_hop


def unpack_keys(cells: pa.Array | pa.ChunkedArray, key_type: str) -> Keys:
    """Unpack the keys of the given cells into one flat array."""
    if key_type != TEXT:
        return from_binary_array(cells, key_type)[0]
    texts = pc.list_flatten(pc.split_pattern(pa.chunked_array([cells]), " "))
    return texts.combine_chunks().view(pa.string())


def group_by_key(
    keys: Keys, values: np.ndarray, combine: np.ufunc
) -> tuple[Keys, np.ndarray, np.ndarray]:
    """Return sorted distinct keys, aggregated values and inverse indices (as in ``np.unique``)."""
    if isinstance(keys, pa.Array):
        distinct_keys, ranks = _factorize_texts(keys)
        return distinct_keys, *group_by_key(ranks, values, combine)[1:]
    order = _argsort_keys(keys)
    keys = keys[order]
    is_run_start = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return (
        keys[is_run_start],
        combine.reduceat(values[order], np.flatnonzero(is_run_start)),
        inverse,
    )


def _route_responses_to_blocks(
    responses: DataFrame,
    earlier: list[DataFrame],
    plan: ShufflePlan,
    key_type: str = "uint64",
) -> DataFrame:
    """Route final-hop responses back through the ``earlier`` hops to their originating blocks."""

    def scatter_responses(group: pa.Table, sub_responses: pa.Table) -> pa.Table:
        values = from_binary_array(sub_responses.sort_by("part")["values"], np.int64)[0]
        return _build_response(
            group, values[_aggregate_cells(group, np.minimum, key_type)[2]]
        )

    for hop, requests in reversed(list(enumerate(earlier, start=1))):
        sub_responses = responses.toDF("part", "relay", "values").selectExpr(
            "*", f"part DIV {plan.fan} AS bucket"
        )
        cogrouped = plan.grouped(requests, hop).cogroup(
            plan.grouped(sub_responses, hop)
        )
        responses = cogrouped.applyInArrow(scatter_responses, RESULT_SCHEMA)
    return responses


def _sum_counts(cells: DataFrame, plan: ShufflePlan, shared_only: bool) -> DataFrame:
    def sum_group(group: pa.Table) -> pa.Table:
        keys, totals, inverse = _aggregate_cells(group, np.add, "uint64")
        keep_mask = np.bincount(inverse) > (1 if shared_only else 0)
        packed = {
            "keys": [keys[keep_mask].tobytes()],
            "values": [totals[keep_mask].tobytes()],
        }
        return pa.table({"bucket": group["bucket"][:1], **packed})

    return plan.grouped(cells, plan.hops).applyInArrow(sum_group, TABLE)


def _join_counts(
    cells: DataFrame, table: DataFrame, plan: ShufflePlan, own_if_missing: bool
) -> DataFrame:
    def join_group(group: pa.Table, bucket: pa.Table) -> pa.Table:
        probe_keys = from_binary_array(group["keys"], np.uint64)[0]
        values = from_binary_array(group["values"], np.int64)[0] * own_if_missing
        keys = from_binary_array(bucket["keys"], np.uint64)[0]
        if len(keys):
            indices = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
            totals = from_binary_array(bucket["values"], np.int64)[0]
            values = np.where(keys[indices] == probe_keys, totals[indices], values)
        return _build_response(group, values)

    relay_ids_expr = f"sequence(0L, {plan.relays(plan.hops) - 1}L)"
    replicated_df = table.selectExpr("*", f"explode({relay_ids_expr}) AS relay")
    cogrouped = plan.grouped(cells, plan.hops).cogroup(
        plan.grouped(replicated_df, plan.hops)
    )
    return cogrouped.applyInArrow(join_group, RESULT_SCHEMA)


def _aggregate_cells(
    group: pa.Table, combine: np.ufunc, key_type: str
) -> tuple[Keys, np.ndarray, np.ndarray]:
    """Apply ``group_by_key`` across all cells in a group."""
    keys = unpack_keys(group["keys"], key_type)
    return group_by_key(keys, from_binary_array(group["values"], np.int64)[0], combine)


def _pack_keys(keys: Keys, offsets: np.ndarray) -> pa.Array:
    """Pack keys into one binary value per cell. This is the inverse of ``unpack_keys``."""
    if not isinstance(keys, pa.Array):
        return to_binary_array(keys, offsets)
    key_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys)
    return pc.binary_join(key_lists, " ").view(pa.binary())


def _factorize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings, sorted by hash and then by bytes, and the inverse indices."""
    encoded = texts.dictionary_encode()
    hashes = hash_strings(encoded.dictionary)
    order = np.argsort(hashes)
    if not run_start_mask(hashes[order]).all():
        order = np.lexsort((pc.rank(encoded.dictionary).to_numpy(), hashes))
    ranks = np.empty(len(order), np.uint64)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _lookup_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != keys] = len(sorted_keys)
    return indices


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``.

    Byte strings sort slowly unless nearly ordered, so they are presorted by their first 8 bytes.
    """
    if keys.dtype == np.uint64:
        return np.argsort(keys)
    prefix_order = np.argsort(keys.view(">u8")[:: keys.itemsize // 8].astype(np.uint64))
    return prefix_order[np.argsort(keys[prefix_order], kind="stable")]


def _build_response(group: pa.Table, values: np.ndarray) -> pa.Table:
    """Return the group's cells with their keys dropped and their values replaced by ``values``."""
    offsets = from_binary_array(group["values"], np.int64)[1]
    return group.select(["bucket", "block"]).append_column(
        "values", to_binary_array(values, offsets)
    )
