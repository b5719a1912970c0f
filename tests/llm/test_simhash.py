"""Tests for SimHash grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from plangauge.llm import queries, simhash
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    split_on_whitespace,
)

ROWS = [
    *(
        (n, f"{generate_text(n % 7, 150)} {generate_text(n, n % 9)}")
        for n in range(120)
    ),
    *make_edge_case_rows(200),
    (300, "two words"),
    (None, generate_text(0, 150)),
]


def reference_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_equivalence_classes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_close_pairs(nodes, distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def expected_groups(rows):
    hashed = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in hashed}
    components = find_equivalence_classes(nodes, expected_close_pairs(nodes, 3))
    for doc_id, fingerprint in hashed:
        ids = (
            other_id
            for other_id, other in hashed
            if other in components[fingerprint] and other_id is not None
        )
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def test_groups_near_duplicates_and_edge_case_rows(cluster_like):
    groups = simhash.group_near_duplicates(table(cluster_like, ROWS), tile_side=2)
    assert_same_rows(groups.collect(), expected_groups(ROWS))


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_shard_key_excludes_all_changed_bytes(distance):
    for changed in combinations(range(8), distance):
        assert any(
            set(positions).isdisjoint(changed)
            for positions in simhash.shard_positions(distance)
        )


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_bounded_tiles_preserve_connectivity_of_dense_groups(spark, distance):
    rng = random.Random(distance)
    nodes = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        nodes.append(rng.choice(nodes) ^ sum(1 << bit for bit in flipped_bits))
    nodes = {node - 2**63 for node in nodes}
    fingerprints = table(spark, zip(nodes), "bits long").select("bits")
    tiles = simhash._build_tiles(fingerprints, distance, tile_side=10)
    assert max(len(tile.members) for tile in tiles.collect()) < 45
    edges = simhash._build_edges(tiles, distance).collect()
    assert find_equivalence_classes(nodes, edges) == find_equivalence_classes(
        nodes, expected_close_pairs(nodes, distance)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents = table(spark, ROWS)
    group_ids = {group_id for _, _, group_id in expected_groups(ROWS)} - {None}
    expected = {row for row in documents.collect() if row.doc_id in group_ids}
    assert_same_rows(simhash.remove_near_duplicates(documents).collect(), expected)


def test_empty_input(cluster_like):
    assert simhash.remove_near_duplicates(table(cluster_like, [])).isEmpty()


def test_query_matches_all_pairs_reference(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.simhash_groups(spark, small_dir).collect(), expected_groups(rows)
    )
