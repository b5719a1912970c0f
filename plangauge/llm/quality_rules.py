"""Rule-based quality filtering using per-document statistics and per-host line frequency.

Boilerplate such as menus, footers and licence notices appears as lines shared by many documents on
a host. Lines are normalised and hashed, and their document frequency is counted per host. Lines
above the thresholds are removed, and documents left with too little text are rejected. Only hashes
and counts are shuffled to compute the verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    split,
    when,
    xxhash64,
)

from plangauge.llm.arrays import window_coverage_mask, mix64
from plangauge.llm.bloom import join_findings
from plangauge.llm.documents import (
    Words,
    as_bytes,
    map_batches,
    ngram_hashes,
    optional_column,
    select_texts,
    unpack_rows,
    pack_row,
)
from plangauge.operators.joins import join_hot
from plangauge.runtime.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = pa.struct({"number": pa.int32(), "hash": pa.int64(), "words": pa.int64()})


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Attributes:
        min_words: minimum word count for a text to pass.
        max_repeat_percent: maximum percentage of a text's words covered by repeated n-grams.
        max_line_documents, max_line_percent: a line is removed if the number of distinct documents
            containing it on a host exceeds both this count and this percentage. Exact duplicates
            count once, so they are left for deduplication instead of all being stripped as
            boilerplate.
        min_left_percent: minimum percentage of words that must remain after line removal.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 10
    max_line_percent: float = 1
    min_left_percent: float = 50


def evaluate_documents(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the ``doc_id``, text statistics and quality verdict for each row.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    * ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    * ``base_failed``: the text is too short or too repetitive;
    * ``kept``: the text passes the base rules and retains enough words after line removal;
    * ``removed_lines``, ``n_removed_words``: zero-based indices and word count of frequent lines.

    Lines are split on line feeds and compared across documents ignoring case, the amount of
    whitespace and digit values. Blank lines are always preserved. Null text has no words and fails.
    Null hosts form one group, which holds all rows if the host column is missing. Duplicate rows
    and rows with null ids each get a verdict. Empty input returns no rows.
    """
    return _compute_verdicts(documents, thresholds, host_col).drop("copy")


def remove_low_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return all columns of documents that pass ``evaluate_documents``, with frequent lines removed."""
    verdicts_df = _compute_verdicts(documents, thresholds, host_col).filter(
        "NOT kept OR n_removed_words > 0"
    )
    join_keys = ["doc_id", "copy"]
    changes_df = materialize(
        verdicts_df.select(*join_keys, "kept", "removed_lines").distinct()
    )
    keyed_df = _add_hash_keys(documents, host_col, pack_row()).select(*join_keys, "row")
    valid_df = join_findings(keyed_df, changes_df, join_keys).filter(
        "kept IS NOT FALSE"
    )
    lines = split("row.text", "\n")
    remaining_lines = F.filter(
        lines, lambda _, line_idx: ~array_contains("removed_lines", line_idx)
    )
    return unpack_rows(valid_df, when(col("kept"), array_join(remaining_lines, "\n")))


def _add_hash_keys(
    documents: DataFrame, host_col: str, *extra_cols: Column
) -> DataFrame:
    """Select texts with a ``host`` hash and a ``copy`` hash shared by exact duplicates on a host."""
    host_hash = xxhash64(optional_column(documents, host_col)).alias("host")
    return select_texts(documents, host_hash, *extra_cols).withColumn(
        "copy", xxhash64("host", "text")
    )


def _compute_verdicts(
    documents: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    schema = ", ".join(
        f"{name} long" for name in ("doc_id", "host", "copy", *_STATISTICS)
    )
    schema += ", lines array<struct<number: int, hash: long, words: long>>"
    stats_df = materialize(
        map_batches(_add_hash_keys(documents, host_col), _compute_text_stats, schema)
    )
    removals_df = materialize(_find_frequent_lines(stats_df, thresholds))
    joined_df = join_hot(
        stats_df.drop("lines"), removals_df, "copy", "left", spread_by="doc_id"
    )

    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    too_few_remaining = (
        100 * (n_words - n_removed) < thresholds.min_left_percent * n_words
    )
    return joined_df.select(
        "doc_id",
        *_STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        "copy",
    )


def _find_frequent_lines(
    stats_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` per distinct text (``copy``) with frequent lines."""
    lines_df = stats_df.select("host", "copy", inline("lines")).withColumn(
        "line", xxhash64("host", "hash")
    )
    doc_count = count_distinct("copy")
    candidates_df = lines_df.groupBy("host", "line").agg(doc_count.alias("holders"))
    candidates_df = materialize(
        candidates_df.filter(col("holders") > thresholds.max_line_documents)
    )
    host_sizes_df = stats_df.groupBy("host").agg(doc_count.alias("host_size"))
    frequent_df = join_hot(
        candidates_df, host_sizes_df, "host", "inner", spread_by="line"
    ).filter(100 * col("holders") > thresholds.max_line_percent * col("host_size"))
    matched_df = join_hot(
        lines_df,
        materialize(frequent_df.select("line")),
        "line",
        "inner",
        spread_by="copy",
    )
    return (
        matched_df.select("copy", "number", "words")
        .distinct()
        .groupBy("copy")
        .agg(
            array_sort(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _compute_text_stats(batch: pa.RecordBatch) -> dict:
    """Compute the statistics and line hashes for each text."""
    words = Words.of(batch["text"])
    texts = as_bytes(batch["text"])
    text_idx = words.owners
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    return {
        **{name: batch[name] for name in ("doc_id", "host", "copy")},
        "n_words": words.lengths,
        "word_chars": np.bincount(text_idx, word_lengths, len(batch)).astype(np.int64),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": np.bincount(
            text_idx[_in_repeated_window(words)], minlength=len(batch)
        ),
        "lines": pa.array([_hash_lines(text) for text in texts], pa.list_(_LINE_TYPE)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts, text_idx = words.windows(REPEAT_WINDOW)
    text_salts = mix64(np.arange(len(words.lengths), dtype=np.uint64))
    window_hashes = (
        ngram_hashes(words.hashes(), REPEAT_WINDOW)[starts] ^ text_salts[text_idx]
    )
    order = np.argsort(window_hashes)
    duplicate_idx = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    return window_coverage_mask(starts[is_repeated], REPEAT_WINDOW, len(words.codes))


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return the index, normalised hash and word count of each non-blank line."""
    normalised = (
        text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
    )
    return [
        (line_idx, xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1, len(words))
        for line_idx, words in enumerate(map(bytes.split, normalised.split(b"\n")))
        if words
    ]
