"""Pack documents into training sequences using best-fit decreasing, with optimality bounds.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hashed into
bounded-size partitions and packed per partition. Dual feasible functions (Fekete and Schepers,
2001) give a lower bound on each partition's sequence count; a partition that meets it is provably
optimal and final. The others keep their full sequences, then reshuffle and repack the rest,
accepting a new packing only if it uses fewer sequences, until a round brings no improvement. The
same functions give a global lower bound, which limits the optimality gap of the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from plangauge.llm.arrays import concat_ranges, to_binary_array
from plangauge.llm.blocks import LARGE_ROW_WRITE_OPTIONS
from plangauge.llm.documents import small_transfers, pack_row
from plangauge.llm.tokens import END_ID, map_token_ids
from plangauge.operators.joins import join_hot
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.shipping import ship_library
from plangauge.runtime.workspace import materialize

SEQUENCE_LENGTH = 1024
PIECES_PER_PARTITION = 50_000

_PLACEMENT_SCHEMA = "piece_key long, draw long, length long, sequence_id long, offset long, settled boolean"
_PACKING_COLUMNS = (
    "sequence_id",
    "offset",
    "certified",
    "sequence_bound",
    "sequence_gap",
)
# Number of rounding steps and small-piece thresholds to try when computing lower bounds.
_ROUNDING_STEPS = 16
_THRESHOLDS = 512


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as in ``tokenize``. A null or empty text yields one piece containing only the end
    token. Duplicate rows and rows with a null ``doc_id`` each get their own pieces.
    """

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> dict:
        counts = -(-np.diff(doc_offsets) // capacity)
        row_idx = np.repeat(np.arange(len(counts)), counts)
        piece_idx = concat_ranges(0 * counts, counts)
        piece_offsets = np.append(
            0, doc_offsets[row_idx + 1] - (counts[row_idx] - 1 - piece_idx) * capacity
        )
        return {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[row_idx],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_token_ids(documents, split_batch, schema, tokenizer_path, end_id)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_reshuffles: int | None = None,
) -> DataFrame:
    """Assign each piece (``doc_id, length``, ...) to a sequence and add an optimality certificate.

    * ``sequence_id`` and ``offset``: the pieces of a sequence are contiguous from offset 0;
    * ``certified``: the sequence is full, or belongs to a partition that met its lower bound;
    * ``sequence_bound``: lower bound on the number of sequences needed for all pieces;
    * ``sequence_gap``: number of sequences used above that bound. Zero proves optimality.

    These replace input columns of the same names; all others are preserved. Pieces of equal length
    are ordered by a hash of ``doc_id``, salted with the input position for null or duplicate ids.
    A length outside 1 to ``capacity`` raises an error. ``max_reshuffles`` stops the search early.
    """
    ship_library(pieces.sparkSession)
    piece_key = monotonically_increasing_id().alias("piece_key")
    with small_transfers(pieces.sparkSession):
        keyed_df = materialize(
            pieces.drop(*_PACKING_COLUMNS).select(piece_key, pack_row()),
            LARGE_ROW_WRITE_OPTIONS,
        )
    lengths_df = keyed_df.select("piece_key", "row.doc_id", "row.length")
    bound = compute_sequence_lower_bound(lengths_df, capacity)
    packed_df = initialize_packing(lengths_df, capacity)
    finalized_dfs = []
    gap = lengths_df.count() - bound
    for iteration in count():
        pending_df = packed_df.filter("NOT settled")
        n_pieces, n_sequences = pending_df.selectExpr(
            "count(*)", "count_if(offset = 0)"
        ).first()
        if not (n_partitions := math.ceil(n_pieces / partition_pieces)):
            break
        finalized_dfs.append(packed_df.filter("settled"))
        partition_id = pmod(xxhash64("draw", lit(iteration)), lit(n_partitions))
        grouped = pending_df.withColumn("partition", partition_id).groupBy("partition")
        packed_df = materialize(
            grouped.applyInArrow(
                lambda rows: _repack_partition(rows, capacity), _PLACEMENT_SCHEMA
            )
        )
        n_saved = n_sequences - packed_df.filter("offset = 0").count()
        gap -= n_saved
        if (
            not gap
            or n_partitions == 1
            or (iteration and not n_saved)
            or iteration == max_reshuffles
        ):
            break
    placements_df = union_by_name([*finalized_dfs, packed_df]).withColumnRenamed(
        "settled", "certified"
    )
    certificate_cols = {
        "sequence_bound": expr(f"{bound}L"),
        "sequence_gap": expr(f"{gap}L"),
    }
    return (
        keyed_df.join(placements_df, "piece_key")
        .withColumns(certificate_cols)
        .select("row.*", *_PACKING_COLUMNS)
    )


def initialize_packing(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to its own sequence and mark full sequences as ``settled``.

    ``piece_key`` must be unique. Each remaining piece gets a distinct partition key (``draw``),
    salted when pieces share a ``doc_id``.
    """
    placements_df = pieces.selectExpr(
        "piece_key",
        "xxhash64(doc_id) AS draw",
        "bigint(length) AS length",
        "piece_key AS sequence_id",
        "0L AS offset",
        f"length <=> {capacity} AS settled",
    )
    duplicate_keys_df = materialize(
        placements_df.filter("NOT settled").groupBy("draw").count().filter("count > 1")
    )
    joined_df = join_hot(
        placements_df, duplicate_keys_df, "draw", "left", spread_by="piece_key"
    )
    salted_key = expr("IF(count IS NULL, draw, xxhash64(draw, piece_key))")
    return joined_df.withColumn("draw", salted_key).select(placements_df.columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and each piece's document id and offset."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def compute_sequence_lower_bound(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> int:
    """Compute a global lower bound on the sequence count from a histogram of piece lengths."""
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "length"
    )
    histogram = pieces.groupBy(valid_length).count().toArrow()
    if histogram["length"].null_count:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return lower_bound(
        histogram["length"].to_numpy(), histogram["count"].to_numpy(), capacity
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, longest first, to the bin with the least free space that fits it.

    Returns each piece's bin id (the index of the first piece in that bin) and its offset.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0  # Bit r is set while some bin has r free slots.
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, piece_idx
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return the tightest dual feasible function bound on the bin count for a length histogram.

    A dual feasible function resizes pieces so that any set that fit in one bin still does. Each
    rounding function is tried with each threshold below which pieces, and the space for them, are
    ignored.
    """
    thresholds = np.unique(
        np.linspace(0, capacity // 2, _THRESHOLDS + 1).astype(np.int64)
    )[:, None]
    resized = np.where(
        lengths > capacity - thresholds, capacity, lengths * (lengths >= thresholds)
    )
    return max(
        int(-(-(rounding[resized] @ counts).max() // rounding[capacity]))
        for rounding in dual_feasible_functions(capacity)
    )


def dual_feasible_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield integer lookup tables for lengths 0 to ``capacity``; the last entry is the new capacity."""
    lengths = np.arange(capacity + 1)
    yield lengths
    for steps in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        yield np.where(remainder == 0, lengths * steps, quotient * capacity)


def _repack_partition(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the new packing only if it uses fewer sequences.

    A sequence is marked ``settled`` if it is full or the partition meets its lower bound. The pieces
    of a sequence share a partition key (``draw``), so they stay together in the next shuffle.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("draw", "offset", "piece_key")]
    )
    piece_keys, partition_keys, lengths, sequence_ids, offsets = (
        column.to_numpy() for column in rows.columns[:5]
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0):
        partition_keys = partition_keys[bin_ids]
        sequence_ids = piece_keys[bin_ids]
        offsets = new_offsets
    bins, inverse_idx = np.unique(sequence_ids, return_inverse=True)
    is_optimal = len(bins) == lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    is_final = is_optimal | (np.bincount(inverse_idx, lengths) == capacity)[inverse_idx]
    return pa.table(
        [piece_keys, partition_keys, lengths, sequence_ids, offsets, is_final],
        rows.column_names[:6],
    )
