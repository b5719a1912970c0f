"""Stupid Backoff scoring (Brants et al., 2007) using corpus-wide n-gram counts.

The model is fully distributed. For each order, the documents are exploded into hashed n-grams,
which are aggregated into a hash-partitioned count table that is then joined back to them.
Log scores are summed per document. See ``cells`` for how the rows are packed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from plangauge.llm import blocks, cells
from plangauge.llm.cells import MAX_FANOUT, ShufflePlan
from plangauge.llm.documents import (
    BATCH_BYTES,
    Words,
    hash_strings,
    ngram_hashes,
    select_texts,
)

ORDER = 3
BACKOFF = 0.4


@dataclass(frozen=True)
class NgramCounts:
    """One count table per n-gram order, starting with unigrams, bucketed according to ``route``."""

    tables: tuple[DataFrame, ...]
    route: ShufflePlan
    n_words: int


def count_ngrams(
    documents: DataFrame,
    order: int = ORDER,
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> NgramCounts:
    """Count all n-grams in a corpus so that other documents can be scored against it.

    ``block_bytes`` and ``max_fan`` bound task memory usage and do not affect the counts.
    """
    blocks_df, n_blocks, n_words = _store_hashed_words(documents, block_bytes)
    plan = ShufflePlan.of(n_blocks, max_fan)
    tables = (
        cells.sum_per_key(_build_ngram_cells(blocks_df, n, plan), plan)
        for n in range(1, order + 1)
    )
    return NgramCounts(tuple(map(blocks.store_and_release, tables)), plan, n_words)


def score_against(
    documents: DataFrame,
    counts: NgramCounts,
    backoff: float = BACKOFF,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score each row using n-gram counts from a reference corpus, such as trusted text.

    A word scores ``count(context + word) / count(context)`` for the longest context available in
    its document. If that count is zero, it scores ``backoff`` times its score for a context that
    is one word shorter. An out-of-vocabulary word scores ``backoff / (total words + 1)``.

    Returns ``doc_id, n_words, log10_score`` (the sum), ``perplexity`` and ``n_unseen`` words, one
    row per input row. Text that is null or has no words gets a sum of 0 and a null perplexity.
    """
    blocks_df, n_blocks, _ = _store_hashed_words(documents, block_bytes)
    plan = replace(counts.route, n_blocks=n_blocks)
    joined = (
        cells.join_table(_build_ngram_cells(blocks_df, n, plan), table, plan)
        for n, table in enumerate(counts.tables, 1)
    )
    count_dfs = list(map(blocks.store_and_release, joined))
    return _score_documents(
        blocks_df, count_dfs, counts.n_words, backoff, leave_own_out=False
    )


def score_within(
    documents: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Score each row against the rest of its own corpus (leave-one-out), as in ``score_against``.

    A document's own n-grams are subtracted from the counts; otherwise backoff would never apply.
    Duplicate rows count as separate documents.
    """
    blocks_df, n_blocks, n_words = _store_hashed_words(documents, block_bytes)
    plan = ShufflePlan.of(n_blocks, max_fan)
    joined = (
        cells.join_totals(_build_ngram_cells(blocks_df, n, plan), plan)
        for n in range(1, order + 1)
    )
    count_dfs = list(map(blocks.store_and_release, joined))
    return _score_documents(blocks_df, count_dfs, n_words, backoff, leave_own_out=True)


class _StoredWords(Words):
    """Words loaded from a stored block, where ``distinct`` already holds hashes."""

    def hashes(self) -> np.ndarray:
        return self.distinct[self.codes]


def _store_hashed_words(
    documents: DataFrame, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Store the corpus as blocks of hashed words; return the blocks, block count and word count."""

    def tokenize_batch(batch: pa.RecordBatch) -> blocks.Columns:
        words = Words.of(batch["text"])
        hashed = {**vars(words), "distinct": hash_strings(words.distinct)}
        return {
            "ids": blocks.serialize_batch(batch.select(["doc_id"])),
            "words": blocks.serialize_arrays(**hashed),
            "n_words": len(words.codes),
        }

    schema = "ids binary, words binary, n_words long"
    blocks_df = blocks.store_blocks(
        select_texts(documents), block_bytes, tokenize_batch, schema
    )
    n_blocks, n_words = blocks_df.agg(count("*"), F.sum("n_words")).first()
    return blocks_df.drop("n_words"), n_blocks, n_words or 0


def _build_ngram_cells(
    blocks_df: DataFrame, order: int, plan: ShufflePlan
) -> DataFrame:
    """Count each block's n-grams of the given order and partition the counts into cells."""

    def count_block_ngrams(block: dict) -> blocks.Columns:
        words = _StoredWords(**blocks.deserialize_arrays(block["words"]))
        ngrams = ngram_hashes(words.hashes(), order)[words.windows(order)[0]]
        keys, counts = np.unique(ngrams, return_counts=True)
        return cells.partition_into_cells(block["block"], keys, counts, plan.fan)

    return blocks.map_blocks(blocks_df, count_block_ngrams, cells.CELL_SCHEMA)


def _score_documents(
    blocks_df: DataFrame,
    count_dfs: list[DataFrame],
    n_words: int,
    backoff: float,
    leave_own_out: bool,
) -> DataFrame:
    def score_block(block: dict, *totals: np.ndarray) -> blocks.Columns:
        batch = blocks.deserialize_batch(block["ids"])
        words = _StoredWords(**blocks.deserialize_arrays(block["words"]))
        hashes, doc_indices = words.hashes(), words.owners
        counts = [
            _counts_by_last_word(words, hashes, order, order_totals, leave_own_out)
            for order, order_totals in enumerate(totals, 1)
        ]
        corpus_sizes = (n_words - words.lengths * leave_own_out)[doc_indices]
        scores = np.where(
            counts[0] > 0,
            counts[0] / np.maximum(corpus_sizes, 1),
            backoff / (corpus_sizes + 1),
        )
        for order in range(2, len(counts) + 1):
            last_pos = words.windows(order)[0] + order - 1
            ngram_counts = counts[order - 1][last_pos]
            context_counts = counts[order - 2][last_pos - 1]
            scores[last_pos] = np.where(
                ngram_counts > 0,
                ngram_counts / np.maximum(context_counts, 1),
                backoff * scores[last_pos],
            )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(batch)
            ).astype(float),
            "n_unseen": np.bincount(doc_indices[counts[0] == 0], minlength=len(batch)),
        }

    schema = "doc_id long, n_words long, log10_score double, n_unseen long"
    perplexity = F.pow(10.0, try_divide(-col("log10_score"), "n_words")).alias(
        "perplexity"
    )
    scored_df = blocks.map_blocks(blocks_df, score_block, schema, count_dfs)
    return scored_df.select("doc_id", "n_words", "log10_score", perplexity, "n_unseen")


def _counts_by_last_word(
    words: Words,
    hashes: np.ndarray,
    order: int,
    totals: np.ndarray,
    leave_own_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each position, given totals per distinct n-gram."""
    starts, doc_indices = words.windows(order)
    ngram_indices = np.unique(ngram_hashes(hashes, order)[starts], return_inverse=True)[
        1
    ]
    ngram_counts = totals[ngram_indices]
    if leave_own_out:
        doc_ngram_keys = doc_indices * len(totals) + ngram_indices
        _, inverse, per_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        ngram_counts -= per_doc_counts[inverse]
    counts = np.zeros(len(hashes), np.int64)
    counts[starts + order - 1] = ngram_counts
    return counts
