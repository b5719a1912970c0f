"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on (position, byte).

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions.
The search builds a posting list per (position, byte), counts the lists each pair of fingerprints
shares, keeps pairs that reach the minimum as candidates, and verifies their Hamming distance.

There are only 2,048 posting lists, each far too long to scan. The index is therefore sharded on a
subset of the bytes, using several schemes so that at least one co-locates any qualifying pair.
Oversized shards are split into tiles of bounded size. Tasks emit a spanning forest of the matches
they find instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lower,
    lpad,
    posexplode,
    xxhash64,
)

from plangauge.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from plangauge.llm.bloom import join_findings
from plangauge.llm.documents import as_bytes, map_batches, select_texts, pack_row
from plangauge.operators.components import with_component_id
from plangauge.operators.joins import join_hot
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIDE = 512

_SEED = 42
_FINGERPRINT_BYTES = 8
# Tiles are batched until the number of possible pairs reaches this limit.
_PAIRS_PER_BATCH = 250_000


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer, or zero if it has no words.

    Only ASCII letters are lowercased. A bit is set if it is set in over half the XXH64 hashes of the
    space-joined shingles, duplicates included. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum ``doc_id`` in the connected component, or null if all its ids are null. Null texts and
    texts without words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. ``tile_side`` limits memory use and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or shingle_words < 1:
        raise ValueError(
            "the distance must be 0 to 7 bits, and a shingle at least one word"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
        ]
        return {"doc_id": batch["doc_id"], "bits": pa.array(fingerprints, pa.int64())}

    hashed = materialize(
        map_batches(
            select_texts(documents), fingerprint_batch, "doc_id long, bits long"
        )
    )
    distinct = materialize(
        hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _build_edges(_build_tiles(distinct, max_distance, tile_side), max_distance)
    components = materialize(with_component_id(distinct, "bits", edges))
    component_ids = components.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_hot(
        components, component_ids, "group", "inner", spread_by="bits"
    )
    labelled = join_hot(hashed, component_lookup, "bits", "inner", spread_by="doc_id")
    hex_fingerprint = lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return labelled.select("doc_id", hex_fingerprint, "component_id")


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each component, preserving all columns.

    Ties are broken by the text that sorts first. Rows with a null id are dropped.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("n_rows"), expr("count_if(doc_id = component_id) > 0 AS stays")
    )
    flagged_ids = materialize(id_stats.filter("n_rows > 1 OR NOT stays").drop("n_rows"))
    rows = select_texts(documents, pack_row()).drop("text")
    retained_dfs = [
        join_findings(rows, flagged_ids, ["doc_id"]).filter("stays IS NULL")
    ]
    if not (duplicate_ids := flagged_ids.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        duplicate_rows = join_findings(
            rows, materialize(duplicate_ids), ["doc_id"]
        ).filter("stays")
        retained_dfs.append(
            duplicate_rows.withColumn("place", row_number).filter("place = 1")
        )
    return union_by_name(df.select("row.*") for df in retained_dfs)


def shard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions, at least one of which matches for any pair within the distance.

    One half of a fingerprint contains at most half the differing bytes, so its other bytes match.
    """
    half = _FINGERPRINT_BYTES // 2
    n_matching = half - max_distance // 2
    return [
        *combinations(range(half), n_matching),
        *combinations(range(half, _FINGERPRINT_BYTES), n_matching),
    ]


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Build ``sharding, members`` rows so that every fingerprint pair in a shard shares a tile.

    Large shards are hashed into strips of about ``tile_side`` rows; each pair of strips is a tile.
    """
    masks = (
        sum(0xFF << 8 * i for i in positions)
        for positions in shard_positions(max_distance)
    )
    keys = (col("bits").bitwiseAND(mask - (mask >> 63 << 64)) for mask in masks)
    postings = fingerprints.select(
        "bits", posexplode(array(*keys)).alias("sharding", "key")
    )
    postings = postings.withColumn("shard", xxhash64("sharding", "key"))
    strip_counts = postings.groupBy("shard").agg(
        ceil(count("*") / tile_side).alias("strips")
    )
    large_shards = materialize(strip_counts.filter("strips > 2"))
    replicated = join_hot(
        postings, large_shards, "shard", "left", spread_by="bits"
    ).selectExpr(
        "*",
        "pmod(xxhash64(bits), coalesce(strips, 2)) AS strip",
        "explode(sequence(0, coalesce(strips, 2) - 1)) AS partner",
    )
    tile_key = least("strip", "partner"), greatest("strip", "partner")
    grouped = replicated.filter("strip != partner").groupBy(
        "sharding", "key", *tile_key
    )
    tiles = grouped.agg(collect_list("bits").alias("members")).filter(
        "size(members) > 1"
    )
    return tiles.select("sharding", "members")


def _build_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Build ``one, other`` edges with the same connected components as the tiles' verified pairs."""
    indexed_positions = np.array(
        [
            [i for i in range(_FINGERPRINT_BYTES) if i not in scheme]
            for scheme in shard_positions(max_distance)
        ]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            chunk_ids = lengths_to_offsets(sizes * sizes // 2)[:-1] // _PAIRS_PER_BATCH
            offsets = [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
            for start, end in zip(offsets, offsets[1:]):
                bits = batch["members"][start:end].flatten().to_numpy()
                tile_ids = np.repeat(np.arange(start, end), sizes[start:end])
                positions = indexed_positions[batch["sharding"].to_numpy()[tile_ids]]
                roots = _find_component_roots(
                    len(bits),
                    *_find_close_pairs(bits, tile_ids, positions, max_distance),
                )
                is_non_root = bits != bits[roots]
                yield pa.record_batch(
                    {"one": bits[is_non_root], "other": bits[roots[is_non_root]]}
                )

    return tiles.mapInArrow(find_edges, "one long, other long")


def _find_close_pairs(
    bits: np.ndarray, tile_ids: np.ndarray, positions: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within ``max_distance`` in each tile by indexing the bytes at ``positions``.

    Shard key bytes always match, so they are excluded from the index and the required match count.
    """
    n_members, n_positions = positions.shape
    byte_values = (bits[:, None] >> 8 * positions) & 0xFF
    posting_keys = (
        (tile_ids[:, None] * _FINGERPRINT_BYTES + positions) * 256 + byte_values
    ).ravel()
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    members = order // n_positions
    next_indices = np.arange(1, len(posting_keys) + 1)
    n_remaining = np.searchsorted(posting_keys, posting_keys, "right") - next_indices
    pair_keys = (
        np.repeat(members, n_remaining) * n_members
        + members[concat_ranges(next_indices, n_remaining)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(
        pairs[match_counts >= n_positions - max_distance], n_members
    )
    is_close = (
        np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= max_distance
    )
    return left[is_close], right[is_close]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
