"""Test sequence packing: best fit against a naive loop, bounds against the optimum, and round trips."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from plangauge.llm import packing, queries
from plangauge.llm.tokens import default_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import unpack_token_ids, make_edge_case_rows, generate_text, table

PIECES_SCHEMA = "doc_id long, length long"


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def expected_pieces(doc_id, token_ids, capacity):
    boundaries = [0, *range(len(token_ids), 0, -capacity)[::-1]]
    for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], *loads[i + 1 :], load + first)
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, new_loads)
        for new_loads in candidates
        if new_loads[-1] <= capacity
    )


def test_best_fit_matches_naive_implementation():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    actual_loads = np.bincount(packing.best_fit_decreasing(lengths, 100)[0], lengths)
    assert sorted(actual_loads[actual_loads > 0]) == sorted(loads)


@pytest.mark.parametrize("capacity", [1, 2, 12, 17])
def test_lower_bound_never_exceeds_the_optimum(capacity):
    for lengths in np.random.default_rng(capacity).integers(1, capacity + 1, (60, 7)):
        bound = packing.lower_bound(*np.unique(lengths, return_counts=True), capacity)
        assert (
            lengths.sum() / capacity
            <= bound
            <= optimal_bin_count(lengths.tolist(), capacity)
        )


@pytest.mark.parametrize(
    ("lengths", "counts", "bins"),
    [([51], [10], 10), ([34], [10], 5), ([70, 31], [6, 6], 8)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, counts, bins):
    assert packing.lower_bound(np.array(lengths), np.array(counts), 100) == bins


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(3).integers(20, 60, 2000).tolist()
    pieces = table(spark, enumerate(lengths), PIECES_SCHEMA)
    baseline, repacked = (
        packing.pack_pieces(pieces, 100, 60, max_rounds).collect()
        for max_rounds in (0, 3)
    )
    assert_same_rows((row[: len(pieces.columns)] for row in repacked), pieces.collect())
    bound = packing.compute_sequence_lower_bound(pieces, 100)
    assert (
        bound
        <= validate_and_count_sequences(repacked, 100)
        < validate_and_count_sequences(baseline, 100)
    )
    for rows in (baseline, repacked):
        certificates = {(row.sequence_bound, row.sequence_gap) for row in rows}
        assert certificates == {
            (bound, validate_and_count_sequences(rows, 100) - bound)
        }


def test_repacking_two_partitions_closes_the_optimality_gap(spark):
    # Excluding 19 and 1, each partition fills two sequences. Best fit needs three each, or four combined.
    partitions = [[19, 1, 12, 10, 6, 4, 4, 4], [11, 8, 6, 5, 4, 3, 3]]
    assignments = (
        spark.range(100)
        .selectExpr("id", "pmod(xxhash64(xxhash64(id), 0), 2)")
        .collect()
    )
    doc_ids = [
        [n for n, partition in assignments if partition == target] for target in (0, 1)
    ]
    pieces = table(
        spark,
        [row for pair in zip(doc_ids, partitions) for row in zip(*pair)],
        PIECES_SCHEMA,
    )
    for max_rounds, gap in ((0, 2), (None, 0)):
        rows = packing.pack_pieces(
            pieces, 20, sum(map(len, partitions)) - 1, max_rounds
        ).collect()
        assert validate_and_count_sequences(rows, 20) == rows[0].sequence_bound + gap
        assert {row.sequence_gap for row in rows} == {gap}
        assert all(row.certified for row in rows) == (gap == 0)


def test_edge_case_rows_round_trip_through_packing(cluster_like, plain_ids):
    rows = [
        *make_edge_case_rows(0),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
        (500, generate_text(5, 9)),
    ]
    pieces = packing.split_into_pieces(
        table(cluster_like, rows), default_tokenizer_path(), 64
    )
    packed = packing.pack_pieces(pieces, 64, partition_pieces=5)
    packed_rows = packed.collect()
    expected = [
        piece for n, text in rows for piece in expected_pieces(n, plain_ids(text), 64)
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    assembled = packing.assemble_sequences(packed).collect()
    sequences = {row.sequence_id: unpack_token_ids(row.ids) for row in assembled}
    assert len(sequences) == validate_and_count_sequences(packed_rows, 64)
    for row in packed_rows:
        assert sequences[row.sequence_id][row.offset :][
            : row.length
        ] == unpack_token_ids(row.ids)


def test_pieces_with_duplicate_doc_ids_get_distinct_shuffle_keys(cluster_like):
    pieces = cluster_like.range(900).selectExpr(
        "id AS piece_key",
        "decode(id % 3, 0, 7, 1, id) AS doc_id",
        "1 + id % 9 AS length",
    )
    assert (
        len({row.draw for row in packing.initialize_packing(pieces, 10).collect()})
        == 900
    )


def test_handles_empty_input(spark):
    assert packing.pack_pieces(
        packing.split_into_pieces(table(spark, []), default_tokenizer_path())
    ).isEmpty()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 10"):
        packing.pack_pieces(table(spark, [(1, 11)], PIECES_SCHEMA), 10)


def test_query_packs_all_documents_near_optimally(spark, small_dir, plain_ids):
    packed = queries.packed_pieces(spark, small_dir)
    documents = queries.read_table(spark, small_dir, "documents").collect()
    pieces = (
        piece
        for row in documents
        for piece in expected_pieces(row[0], plain_ids(row.text), 1024)
    )
    rows = packed.collect()
    assert_same_rows(
        (row[:5] for row in rows),
        ((*metadata, zlib.crc32(ids)) for *metadata, ids in pieces),
    )
    assert (
        validate_and_count_sequences(rows, 1024)
        <= packing.compute_sequence_lower_bound(packed) + 1
    )
