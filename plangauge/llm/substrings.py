"""Exact substring deduplication: remove long passages that occur in an earlier document.

1. Rounds of ``recompression`` assign symbols to runs and pairs across the corpus. A window remains
   a duplicate candidate only while every symbol in its interior also occurs elsewhere.
2. The same symbols verify the candidates. Windows are grouped by the signature of their interior
   and peeled symbols to find the minimum ``doc_id`` containing each one.
3. Words in windows that also occur under a smaller id are removed.

Documents are never compared pairwise, so the cost per copy of a passage is constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from plangauge.llm import blocks, cells
from plangauge.llm.arrays import lengths_to_offsets, run_start_mask
from plangauge.llm.bloom import join_findings
from plangauge.llm.cells import MAX_FANOUT, ShufflePlan
from plangauge.llm.documents import (
    BATCH_BYTES,
    Words,
    as_bytes,
    select_texts,
    unpack_rows,
    pack_row,
)
from plangauge.llm.recompression import SIGNATURE_DTYPE, Parse, count_levels, recompress
from plangauge.runtime.workspace import materialize_and_clean_up

WINDOW = 50

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>, text string, original long"
)


def find_repeats(
    documents: DataFrame,
    window_size: int = WINDOW,
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that also occurs under a smaller ``doc_id``.

    Words are compared exactly, and windows are matched against the input before any removal.
    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    Null texts are treated as empty, texts shorter than the window are unchanged, and empty input
    returns no rows.

    Returns ``doc_id, n_words, n_removed``, the removed ``spans`` of word positions (zero-based,
    end-exclusive) and the remaining ``text``, with its whitespace preserved, for each row.
    ``block_bytes`` and ``max_fan`` limit memory per task and do not affect the result.
    """
    return _deduplicate_substrings(documents, window_size, block_bytes, max_fan).drop(
        "original"
    )


def remove_repeats(
    documents: DataFrame,
    window_size: int = WINDOW,
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` and drop documents that become empty.

    The changed texts are joined back, so the other columns, of whatever type, never leave Spark.
    """

    def get_changed_texts() -> DataFrame:
        changed = _deduplicate_substrings(
            documents, window_size, block_bytes, max_fan
        ).filter("n_removed > 0")
        return changed.selectExpr("doc_id", "original", "text AS remainder").distinct()

    changes = materialize_and_clean_up(
        documents.sparkSession, get_changed_texts, blocks.LARGE_ROW_WRITE_OPTIONS
    )
    rows = _add_text_hash(documents, pack_row()).drop("text")
    joined = join_findings(rows, changes, ["doc_id", "original"])
    return unpack_rows(joined.filter("remainder IS DISTINCT FROM ''"), col("remainder"))


def _add_text_hash(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the texts and add their hash as ``original`` to distinguish rows with the same id."""
    return select_texts(documents, *extra_columns).withColumn(
        "original", xxhash64("text")
    )


def _deduplicate_substrings(
    documents: DataFrame, window_size: int, block_bytes: int, max_fan: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("window must be at least one word")

    def deduplicate(block: dict, starts: np.ndarray) -> blocks.Columns:
        return _deduplicate_block(
            blocks.deserialize_batch(block["documents"]), starts, window_size
        )

    stored_blocks = blocks.store_blocks(_add_text_hash(documents), block_bytes)
    duplicates = materialize_and_clean_up(
        stored_blocks.sparkSession,
        lambda: _find_repeated_windows(stored_blocks, window_size, max_fan),
        blocks.LARGE_ROW_WRITE_OPTIONS,
    )
    return blocks.map_blocks(stored_blocks, deduplicate, _RESULT_SCHEMA, [duplicates])


def _find_repeated_windows(
    stored_blocks: DataFrame, window_size: int, max_fan: int
) -> DataFrame:
    """Return, per block, the start positions of windows that also occur under a smaller id."""
    shuffle_plan = ShufflePlan.of(stored_blocks.count(), max_fan)

    def partition_signatures(block: dict) -> blocks.Columns:
        parse = Parse.of(block, window_size)
        signatures, min_doc_ids, _ = cells.group_by_key(
            parse.signatures(), parse.ids, np.minimum
        )
        return cells.partition_into_cells(
            block["block"], signatures, min_doc_ids, shuffle_plan.fan
        )

    def find_duplicate_starts(block: dict, min_doc_ids: np.ndarray) -> blocks.Columns:
        parse = Parse.of(block, window_size)
        _, _, group_indices = cells.group_by_key(
            parse.signatures(), parse.ids, np.minimum
        )
        starts = parse.starts[min_doc_ids[group_indices] < parse.ids].astype(np.int64)
        return {"bucket": [0], "block": [block["block"]], "values": [starts.tobytes()]}

    parsed = recompress(
        stored_blocks, shuffle_plan, window_size, count_levels(window_size)
    )
    signature_cells = blocks.map_blocks(parsed, partition_signatures, cells.CELL_SCHEMA)
    min_doc_ids = blocks.store_and_release(
        cells.combine_per_key(
            signature_cells, shuffle_plan, np.minimum, SIGNATURE_DTYPE
        )
    )
    return blocks.map_blocks(
        parsed, find_duplicate_starts, cells.RESULT_SCHEMA, [min_doc_ids]
    )


def _deduplicate_block(
    batch: pa.RecordBatch, duplicate_starts: np.ndarray, window_size: int
) -> blocks.Columns:
    """Remove the windows starting at the given block-level word positions and return the result."""
    n_words = Words.of(batch["text"]).lengths
    word_offsets = lengths_to_offsets(n_words)
    rows = np.searchsorted(word_offsets, duplicate_starts, "right") - 1
    positions = duplicate_starts - word_offsets[rows]
    is_start = run_start_mask(rows)
    is_start[1:] |= np.diff(positions) > window_size
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)] + window_size
    rows = rows[is_start]
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
    texts = as_bytes(batch["text"])
    for row in rows[run_start_mask(rows)]:
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_word_spans(
            texts[row], starts[span_slice], ends[span_slice]
        )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "original": batch["original"],
    }


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word spans with their trailing whitespace; right-strip if a span ends the text."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(text)])
    remainder = b"".join(text[start:end] for start, end in retained_ranges)
    return remainder.rstrip() if word_starts[ends[-1]] == len(text) else remainder
