"""Test collocations against a dict-based reference, and check the Misra-Gries error bound."""

import re
import string
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from plangauge.llm import blocks, cells, collocations, queries
from plangauge.llm.collocations import (
    CollocationConfig,
    MisraGriesSummary,
    find_collocations,
    count_frequent_ngrams,
)
from plangauge.runtime.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, table

SCHEMA = "doc_id long, text string, lang string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected_phrases(rows, config):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = re.findall(r"[^ \t]+", segment)
            for n in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[k:] for k in range(n)))
                )
    for lang, counts in counts_by_lang.items():
        frequent = {
            " ".join(ngram): freq
            for ngram, freq in counts.items()
            if len(ngram) > 1 and freq >= config.min_count
        }
        scored, total = [], sum(
            freq for words, freq in counts.items() if len(words) == 1
        )
        for phrase, freq in frequent.items():
            enclosing_counts = (
                count
                for other, count in frequent.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if all(
                100 * count < config.nested_percent * freq for count in enclosing_counts
            ):
                words = tuple(phrase.split(" "))
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    splits,
                    key=lambda split: 10**6 * freq * freq // (split[0] * split[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        )


@pytest.mark.parametrize("threshold", [1, 3, 10, 200])
def test_summaries_retain_frequent_keys_regardless_of_merge_order(threshold):
    keys = np.random.default_rng(threshold).zipf(1.1, 20_000).astype(np.uint64)
    exact_counts = Counter(keys.tolist())
    capacity = len(keys) // threshold + 1
    summaries = [
        MisraGriesSummary.of(chunk, np.ones(len(chunk), int), capacity)
        for chunk in np.split(keys, 8)
    ]
    for merge_order in (summaries, summaries[::-1]):
        summary = reduce(lambda acc, x: acc.merged(x, capacity), merge_order)
        estimates = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
        assert len(estimates) <= capacity and summary.error < threshold
        assert all(
            0 <= n - estimates.get(key, 0) <= summary.error
            for key, n in exact_counts.items()
        )
        frequent = {key for key, n in exact_counts.items() if n >= threshold}
        assert frequent <= set(summary.possibly_reaching(threshold).tolist())


def test_thresholds_nesting_and_ties_match_hand_computed_results(spark):
    text = (
        "New York City. " * 10
        + "new\tyork, " * 10
        + "red wine bar! " * 10
        + "red wine\n" * 11
    )
    rows = [(1, text + "too rare; " * 9 + "not: joined? " * 10)]
    assert sorted(find_collocations(table(spark, rows)).collect()) == [
        ("und", 1, "red wine", 21, 21, 21, 140, 1_000_000),
        ("und", 2, "new york city", 10, 20, 10, 140, 500_000),
        ("und", 3, "red wine bar", 10, 21, 10, 140, 476_190),
    ]


@pytest.mark.parametrize(
    ("session", "mining", "max_fan"),
    [
        ("spark", CollocationConfig(), 64),
        ("cluster_like", CollocationConfig(4, 4, 70, 50), 3),
    ],
)
def test_matches_reference_with_many_blocks_and_edge_case_rows(
    request, session, mining, max_fan
):
    langs = "en", "en", "pt", None, "und", ""
    rows = [
        (n, generate_text(n, 150, 4 + n % 9).replace("e ", "e.\r"), langs[n % 6])
        for n in range(90)
    ]
    rows += [
        (n, text, "odd")
        for n, text in make_edge_case_rows(100)[:-1] * 10
        + make_edge_case_rows(100)[-1:]
    ]
    documents = table(request.getfixturevalue(session), rows, SCHEMA)
    result = find_collocations(documents, mining, block_bytes=6000, max_fan=max_fan)
    assert_same_rows(result.collect(), expected_phrases(rows, mining))


def test_long_phrases_do_not_collide_when_word_ids_exceed_64_bits(spark):
    # With 256 distinct words, the first of nine word IDs would be shifted out of a 64-bit key.
    suffix = "c d e f g h i j"
    filler = " ".join(f"w{i}" for i in range(246))
    rows = [(1, f"a {suffix}. b {suffix}. " * 2 + filler, "en")]
    config = CollocationConfig(9, 2)
    result = find_collocations(table(spark, rows, SCHEMA), config)
    assert_same_rows(result.collect(), expected_phrases(rows, config))


def test_phrase_text_is_emitted_once_across_blocks(spark, monkeypatch):
    emitted_count = spark.sparkContext.accumulator(0)
    map_blocks = blocks.map_blocks

    def spy_map_blocks(stored_blocks, func, *args):
        def count_output_rows(*func_args):
            columns = func(*func_args)
            emitted_count.add(len(columns.get("count", ())))
            return columns

        return map_blocks(stored_blocks, count_output_rows, *args)

    monkeypatch.setattr(blocks, "map_blocks", spy_map_blocks)
    text = " ".join(f"w{i}" for i in range(50))
    counts = count_frequent_ngrams(
        table(spark, [(n, text) for n in range(30)]), block_bytes=100
    )
    assert Counter(row["count"] for row in counts.collect()) == {
        30: 50 + 49 + 48,
        1500: 1,
    }
    assert emitted_count.value == counts.count()


def test_id_pairs_exceeding_64_bits_do_not_collide(spark, monkeypatch):
    encoder = collocations._PairKeyEncoder(2**40, "S16")
    prefix_ids, word_ids = np.array(
        [[1, 2**24 + 1, 2**50], [7, 7, 2**40 - 1]], np.uint64
    )
    assert np.array_equal(
        encoder.names(encoder.keys(prefix_ids, word_ids).tobytes()),
        [prefix_ids, word_ids],
    )

    monkeypatch.setattr(collocations, "_MAX_PAIRS", 0)
    rows = [(n, generate_text(n, 150, 5), "en") for n in range(12)]
    result = find_collocations(table(spark, rows, SCHEMA), block_bytes=3000, max_fan=3)
    assert_same_rows(result.collect(), expected_phrases(rows, CollocationConfig()))


def test_words_with_colliding_hashes_stay_distinct_and_sorted(monkeypatch):
    monkeypatch.setattr(
        cells, "hash_strings", lambda texts: np.zeros(len(texts), np.uint64)
    )
    words, totals, group_indices = cells.group_by_key(
        pa.array([*"cabc"]), np.array([1, 2, 3, 4]), np.add
    )
    assert (words.to_pylist(), list(totals), list(group_indices)) == (
        [*"abc"],
        [2, 3, 5],
        [2, 0, 1, 2],
    )


def test_prunes_only_candidates_that_cannot_reach_top_k(spark):
    upper_bounds = {
        "a b": 9,
        "c d": 5,
        "e f": 5,
        "g h": 4,
        "i j k": 8,
        "l m n": 5,
        "o p q": 4,
    }
    rows = [("en", phrase, 10, bound) for phrase, bound in upper_bounds.items()] + [
        ("pt", "r s", 10, 0)
    ]
    candidates = spark.createDataFrame(
        rows, "lang string, phrase string, a long, ceiling long"
    )
    remaining = sorted(
        row.phrase
        for row in collocations._prune_candidates(candidates, top=2).collect()
    )
    assert remaining == ["a b", "c d", "e f", "i j k", "l m n", "r s"]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq = 3 * 10**15
    rows = [("en", "a b", freq), ("en", "a", freq + 1), ("en", "b", freq)]
    counts = materialize(
        spark.createDataFrame(rows, "lang string, phrase string, count long")
    )
    candidates = counts.filter("phrase = 'a b'").withColumnRenamed("count", "a")
    assert (
        collocations._score_weakest_splits(candidates, counts).first().score == 999_999
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "one", "en")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert find_collocations(table(spark, rows, SCHEMA)).isEmpty()


def test_query_matches_its_definition(assert_matches_definition):
    assert_matches_definition(queries.top_collocations)
