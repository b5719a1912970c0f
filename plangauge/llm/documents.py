"""Shared helpers for document operators: column handling, tokenization and batching.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Other
columns are ignored, or passed through by the functions that return documents, regardless of name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from plangauge.llm.arrays import (
    lengths_to_offsets,
    pair_hash,
    concat_ranges,
    run_start_mask,
)
from plangauge.runtime.shipping import ship_library

# Bytes of text processed per batch, which bounds task memory usage.
BATCH_BYTES = 4 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls replaced with empty strings) and any extra columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def optional_column(documents: DataFrame, name: str) -> Column:
    """Return the named column cast to string, or a null literal if the column is missing."""
    exists = name.lower() in map(str.lower, documents.columns)
    return (col(name) if exists else lit(None)).cast("string")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, new_text: Column) -> DataFrame:
    """Expand ``row``, updating ``text`` and any ``n_chars`` where ``new_text`` is not null."""
    row_schema = df.schema["row"].dataType
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").try_cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of whole documents, producing the columns of ``schema``.

    A batch is never empty and holds at most ``batch_bytes`` of ``text`` plus one document.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
                :-1
            ]
            boundaries = [
                *np.flatnonzero(run_start_mask(offsets // batch_bytes)),
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                yield pa.record_batch(func(batch[start:end]))

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at ``BATCH_BYTES`` to limit buffering in the JVM and Python."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, on which ``split`` and ``lower`` only recognize ASCII."""
    return texts.cast(pa.large_binary()).to_pylist()


def normalize_texts(texts: pa.Array, chars: bytes, replacement: bytes) -> pa.Array:
    """Lowercase A to Z and replace each ASCII character in ``chars`` with ``replacement``."""
    table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(chars, replacement * len(chars)))
    )
    normalized = [text.translate(table) for text in as_bytes(texts)]
    return pa.array(normalized, pa.binary()).view(pa.string())


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    Attributes:
        distinct: the dictionary of unique words.
        codes: the index into ``distinct`` of the word at each position.
        lengths: the number of words in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize an array of texts, which must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        non_empty = pc.binary_length(trimmed).to_numpy() > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
        lengths = np.zeros(len(texts), np.int64)
        lengths[non_empty] = pc.list_value_length(word_lists).to_numpy()
        encoded = word_lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @property
    def owners(self) -> np.ndarray:
        """The document index for each word position."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position. Hashes are stable across batches."""
        return hash_strings(self.distinct)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and document index of each ``width``-word window within a document."""
        counts = np.maximum(self.lengths - width + 1, 0)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        return concat_ranges(lengths_to_offsets(self.lengths)[:-1], counts), doc_indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(hashes: np.ndarray, order: int) -> np.ndarray:
    """Combine each full sliding window of ``order`` hashes into a single n-gram hash."""
    ngrams = hashes
    for offset in range(1, order):
        ngrams = pair_hash(ngrams[:-1], hashes[offset:])
    return ngrams
