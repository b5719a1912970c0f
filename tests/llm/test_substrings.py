"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plangauge.llm import blocks, cells, queries
from plangauge.llm.cells import MAX_FANOUT
from plangauge.llm.recompression import Parse, count_levels
from plangauge.llm.substrings import find_repeats, remove_repeats
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    split_on_whitespace,
)


def expected_cuts(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(
            dict.fromkeys(get_windows(split_on_whitespace(text)), doc_id)
        )
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for i, passage in enumerate(get_windows(words)):
            if passage in min_doc_ids and (
                doc_id is None or min_doc_ids[passage] < doc_id
            ):
                removed.update(range(i, i + window_size))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), tuple(sorted(removed)), remaining_words


def assert_cuts(session, rows, window_size, **options):
    actual = [
        (
            *row[:3],
            tuple(n for span in row.spans for n in range(*span)),
            tuple(split_on_whitespace(row.text)),
        )
        for row in find_repeats(table(session, rows), window_size, **options).collect()
    ]
    assert_same_rows(actual, expected_cuts(rows, window_size))


def parse_texts(texts, width, levels):
    """Parse the texts locally, assigning symbol IDs as each recompression round would."""
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    parse = Parse.of({"documents": blocks.serialize_batch(batch)}, width)
    for level in range(1, levels + 1):
        _, counts = np.unique(parse.proposals(level), return_counts=True)
        parse = parse.risen(
            level, np.arange(1, len(counts) + 1, dtype=np.uint64) * (counts > 1)
        )
    return parse


@pytest.mark.parametrize(
    ("width", "levels"), [(1, 1), (2, 2), (7, 1), (7, 5), (50, 3), (50, 8)]
)
@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_signatures_match_iff_windows_are_equal(alphabet, width, levels):
    rng = np.random.default_rng(alphabet)
    source = np.append(rng.integers(alphabet, size=300), np.tile([0, 1, 0], 40)).astype(
        str
    )
    slice_starts = rng.integers(420, size=(20, 8))
    texts = [
        " ".join(word for i in starts for word in source[i : i + 90])
        for starts in slice_starts
    ]
    words = " ".join(texts).split()
    parse = parse_texts(texts, width, levels)
    candidates = [tuple(words[start : start + width]) for start in parse.starts]
    signatures = parse.signatures().tolist()
    assert (
        len(set(candidates))
        == len(set(signatures))
        == len(set(zip(candidates, signatures)))
    )
    window_counts = Counter(
        window
        for text in texts
        for window in zip(*(text.split()[i:] for i in range(width)))
    )
    assert all(
        window_counts[window] == 1 for window in window_counts - Counter(candidates)
    )


def test_parse_prunes_unique_text_and_compresses_repeats():
    parse = parse_texts(
        [generate_text(1, 20_000), generate_text(2, 1000), generate_text(2, 1000)],
        50,
        count_levels(50),
    )
    assert (
        set(parse.ids) == {1, 2}
        and len(parse.starts) == 2 * 951
        and len(parse.names) < 500
    )


def test_finds_no_repeats_without_symbol_id_assignment(spark, monkeypatch):
    def assign_no_ids(requests, route):
        return cells.resolve_per_bucket(
            requests, route, lambda bucket, keys, counts: 0 * counts
        )

    monkeypatch.setattr(cells, "name_repeated_keys", assign_no_ids)
    duplicates = table(spark, [(1, generate_text(1, 40)), (2, generate_text(1, 40))])
    assert [row.n_removed for row in find_repeats(duplicates, 16).collect()] == [0, 0]


def test_boundary_length_passages_periodic_texts_and_edge_case_rows(cluster_like):
    shared = generate_text(1, 200).split()
    rows = [
        (5, " ".join(shared)),
        *(
            (
                n,
                f"{generate_text(n, n)}\n{' '.join(shared[n : 2 * n])}\t{generate_text(-n, 9)}",
            )
            for n in range(45, 56)
        ),
        *(
            (n, f"{generate_text(n, 3)} {' '.join(shared[100:170])}")
            for n in range(1000, 1100)
        ),
        (-3, "  ".join(shared[140:])),
        (None, " ".join(shared[:60])),
        *((n, "la " * n) for n in (449, 450, 451)),
        *((n, "tic tac " * (n - 476)) for n in (500, 501, 502, 560)),
        (600, f"{generate_text(600, 60)} {generate_text(600, 60)}"),
        *make_edge_case_rows(700),
    ]
    assert_cuts(cluster_like, rows, 50, block_bytes=5000)


@pytest.mark.parametrize("max_fan", [MAX_FANOUT, 4])
def test_short_windows_with_small_vocabulary(spark, max_fan):
    rng = random.Random(1)
    rows = [
        (rng.randrange(150), generate_text(n, rng.randrange(80), 3)) for n in range(100)
    ]
    assert_cuts(spark, rows, 8, block_bytes=900, max_fan=max_fan)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 80))]])
def test_input_without_repeats(spark, rows):
    assert_cuts(spark, rows, 50)


def test_remove_repeats_preserves_schema_and_whitespace(spark):
    rows = [
        (1, " a b c ", -1),
        (2, "x\n\na b c\ty  z", 0),
        (3, "x\ty \na b c\n", 0),
        (4, "a  b  c", 0),
        (5, None, None),
        (6, "", 0),
    ]
    expected_rows = [rows[0], (2, "x\n\ny  z", 7), (3, "x\ty", 3), *rows[4:]]
    schema = "doc_id int, text string, n_chars int"
    result = remove_repeats(table(spark, rows, schema), 3)
    expected = table(spark, expected_rows, schema)
    assert result.dtypes == expected.dtypes
    assert_same_rows(result.collect(), expected.collect())


def test_query_matches_its_definition(assert_matches_definition):
    assert_matches_definition(queries.repeated_passages)
