"""Test Stupid Backoff scoring against a dict-based reference."""

import math
from collections import Counter

import pytest

from plangauge.llm import queries
from plangauge.llm.language_model import count_ngrams, score_against, score_within
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    split_on_whitespace,
)

ROWS = [
    *((n, generate_text(n, 5 + 3 * n, 12)) for n in range(40)),
    *make_edge_case_rows(100),
]


def count_text_ngrams(words, order):
    return Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )


def expected_scores(rows, corpus, order, leave_own_out):
    totals = Counter()
    for _, text in corpus:
        totals.update(count_text_ngrams(split_on_whitespace(text), order))
        totals[()] += len(split_on_whitespace(text))
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        held_out = (
            count_text_ngrams(words, order) + Counter({(): len(words)})
            if leave_own_out
            else Counter()
        )

        def score_ngram(ngram):
            if not ngram:
                return 1 / (totals[()] - held_out[()] + 1)
            count = totals[ngram] - held_out[ngram]
            return (
                count / (totals[ngram[:-1]] - held_out[ngram[:-1]])
                if count
                else 0.4 * score_ngram(ngram[1:])
            )

        ngrams = (
            tuple(words[max(i + 1 - order, 0) : i + 1]) for i in range(len(words))
        )
        log_score = sum(math.log10(score_ngram(ngram)) for ngram in ngrams)
        oov_count = sum(totals[word,] == held_out[word,] for word in words)
        yield doc_id, len(words), log_score, (
            10 ** (-log_score / len(words)) if words else None
        ), oov_count


def assert_scores(scored, expected):
    sorted_results = (
        sorted(rows, key=lambda row: str(row[0]))
        for rows in (scored.collect(), expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert tuple(row) == pytest.approx(expected_row)


def test_leave_one_out_scoring_across_many_blocks(cluster_like):
    scored = score_within(table(cluster_like, ROWS), block_bytes=600)
    assert_scores(scored, expected_scores(ROWS, ROWS, 3, leave_own_out=True))


def test_scores_against_another_corpus(spark):
    training_rows = [(n, generate_text(-n, 300, 10)) for n in range(12)]
    counts = count_ngrams(table(spark, training_rows), order=4, block_bytes=2000)
    scored = score_against(table(spark, ROWS), counts)
    assert_scores(scored, expected_scores(ROWS, training_rows, 4, leave_own_out=False))


def test_multi_hop_shuffle_gives_the_same_scores(cluster_like):
    documents = table(cluster_like, ROWS)
    training_rows = ROWS[20:30]
    scored = score_within(documents, order=2, block_bytes=600, max_fan=4)
    assert_scores(scored, expected_scores(ROWS, ROWS, 2, leave_own_out=True))
    counts = count_ngrams(
        table(cluster_like, training_rows), order=2, block_bytes=600, max_fan=2
    )
    assert counts.route.hops > 1
    scored = score_against(documents, counts, block_bytes=300)
    assert_scores(scored, expected_scores(ROWS, training_rows, 2, leave_own_out=False))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_or_single_document_corpus(spark, rows):
    assert_scores(
        score_within(table(spark, rows)), expected_scores(rows, rows, 3, True)
    )


def test_query_scores_every_document(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_scores(
        queries.backoff_scores(spark, small_dir), expected_scores(rows, rows, 3, True)
    )
