"""Tests for chunked tokenization, Huffman coding and token file I/O."""

import heapq
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from plangauge.llm import queries, tokens
from plangauge.llm.huffman import CanonicalCode, compute_code_lengths
from plangauge.llm.token_files import (
    shard_documents,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import unpack_token_ids, make_edge_case_rows, generate_text, table

# Synthetic fragments that exercise the tokenizer's split boundaries when concatenated.
TEXT_FRAGMENTS = (
    *" \n\t\r\x0b\x1c\x00.,!?'-1é字🙂\u0085\u00a0\u1680\u180e\u2003\u2028\u205f\u3000\u0301",
    *(
        "  ",
        " ",
        " ",
        "\n\n",
        "the",
        "a",
        "Word",
        "'s",
        "'ll",
        "...",
        "42",
        "<|endoftext|>",
    ),
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 500)
    tokenizer_json = (
        Path(tokens.default_tokenizer_path())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.Encoder(tokenizer_json)
    rng = random.Random(1)
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )


def test_length_limited_codes_are_optimal():
    rng = np.random.default_rng(1)
    valid_lengths = [
        candidate
        for candidate in product((1, 2, 3), repeat=6)
        if sum(0.5**n for n in candidate) <= 1
    ]
    for counts in rng.integers(1, 9, (30, 6)) ** 3:
        lengths = compute_code_lengths(counts, 3)
        assert tuple(lengths) in valid_lengths and lengths @ counts == min(
            np.dot(valid_lengths, counts)
        )


def test_loose_length_limit_matches_unconstrained_huffman_size():
    counts = np.random.default_rng(2).integers(0, 1000, 300)
    heap = sorted(counts[counts > 0])
    expected_bits = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert compute_code_lengths(counts, 24) @ counts == expected_bits
    with pytest.raises(ValueError, match="limit of 8 bits"):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2]))
    bits, checkpoints = code.encode(np.array([1, 4, 0, 3, 1]), 2)
    assert f"{int.from_bytes(bits, 'big'):032b}" == "0 10 110 111 0".replace(
        " ", ""
    ).ljust(32, "0")
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [2**n for n in range(40)]])
def test_blocks_decode_independently(counts):
    code = CanonicalCode(compute_code_lengths(np.array(counts), 20))
    for size in (1, 31, 32, 33, 500):
        ids = np.random.default_rng(size).choice(np.flatnonzero(counts), size)
        bits, checkpoints = code.encode(ids, 7)
        blocks = [code.decode(bits, [checkpoint], 7) for checkpoint in checkpoints]
        assert np.concatenate(blocks)[:size].tolist() == ids.tolist()


def signed_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)


@pytest.mark.parametrize(
    ("doc_id", "text"), [("NULL", "string(id)"), ("7", "'the same'")]
)
def test_skewed_doc_id_is_spread_across_shards(cluster_like, doc_id, text):
    documents = cluster_like.range(0, 3000, numPartitions=12).selectExpr(
        f"if(id % 10 = 0, id, {doc_id}) AS doc_id", f"{text} AS text"
    )
    partition_sizes = Counter(
        row[0]
        for row in shard_documents(documents)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1600


def test_files_round_trip_in_id_order(cluster_like, plain_ids, tmp_path, capsys):
    rows = [
        *make_edge_case_rows(0),
        *((n * 7919 % 101 - 50, generate_text(n, n)) for n in range(60)),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        table(cluster_like, rows), path, tokens.default_tokenizer_path(), block_ids=16
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], signed_hash(row[1] or "")))
    expected_ids = [plain_ids(text) for _, text in rows]
    actual_rows = read_token_files(cluster_like, path).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in actual_rows] == expected_ids
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected_ids))
    )

    stream = sum(expected_ids, [])
    for start, end in [(9, 9), (0, 1), (len(stream) - 3, 10**12), (37, 5001)]:
        segments = read_token_range(cluster_like, path, start, end)
        actual_ids = [
            token_id
            for segment in sorted(segments.collect())
            for token_id in unpack_token_ids(segment.ids)
        ]
        assert actual_ids == stream[start:end]
    segments.explain("formatted")
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(first,\d+\).*LessThan\(first,\d+\)"
    )
    assert re.search(pushdown_pattern, capsys.readouterr().out)


def test_empty_input(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path / "tokens"), tokens.default_tokenizer_path()
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_reads_back_every_document(spark, small_dir, plain_ids):
    expected, start = [], 0
    for row in (
        queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(plain_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, small_dir).collect(), expected)
