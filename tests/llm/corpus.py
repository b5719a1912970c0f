"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, which may also appear in input tables.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "copy",
    "host",
    "block",
    "bits",
    "place",
    "seed",
    "tokens",
    "label",
    "score",
    "n_words",
    "kept",
    "start",
    "length",
    "ids",
    "found_id",
    "new_text",
    "count",
    "with.dot",
    "piece_key",
    "found",
    "original",
    "remainder",
    "stays",
    "spread",
    "matches",
    "phrase",
    "seen",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Two\tWORDS \n",
    "Ünïcödé\u00a0is ONE\u2003word İ 字字 🙂 e\u0301\x00\x1c",
    "again again again again again again",
)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of ``n_words`` random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    digits_to_letters = str.maketrans("0123456789", "aeiounrstl")
    return " ".join(f"w{word_id}" for word_id in word_ids).translate(digits_to_letters)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows covering the edge-case texts, a duplicate row, a null ID and a very long text."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id + 10, generate_text(first_id, 70))
    return [
        *rows,
        duplicate,
        duplicate,
        (None, generate_text(-1, 60)),
        (first_id + 11, generate_text(-2, 30_000)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that clash with internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        if name not in arrow_schema.names:
            arrow_table = arrow_table.append_column(
                name, pa.array(["extra"] * len(arrow_table), pa.string())
            )
    return spark.createDataFrame(arrow_table).coalesce(3)


def unpack_token_ids(packed: bytes) -> list[int]:
    """Decode token IDs packed as little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed, "<u4").tolist()
