"""Keeping rows out of a join's shuffle with a Bloom filter made of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from plangauge.operators.joins import fits_broadcast_decoded
from plangauge.operators.reshape import union_by_name

# A filter is a table of two longs per word, so this bounds its broadcast whatever the keys.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """The values that some columns of a stored table have, as a few bits in one 64-bit word each.

    Rows with such a value always pass, nulls too. Of the others about one in two hundred does,
    fewer if ``words`` are plenty, and more once the keys outgrow ``MAX_WORDS``.
    """

    def __init__(
        self, keys: DataFrame, columns: Sequence[str], words: int | None = None
    ) -> None:
        words = min(words or keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        hashed = f"xxhash64({', '.join(columns)})"
        ones = (
            f"shiftleft(1L, int({hashed} >> {6 * at} & 63))"
            for at in range(_BITS_PER_KEY)
        )
        word = expr(f"({hashed} >>> 32) % {words}")
        bits = expr(" | ".join(ones))
        self._words = keys.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
        self._passes = (word == col("_word")) & (
            bits.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """The rows that may have one of the keys."""
        return rows.join(broadcast(self._words), self._passes, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """All the other rows."""
        return rows.join(broadcast(self._words), self._passes, "left_anti")


def join_findings(
    rows: DataFrame, findings: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join whole documents to stored findings about some of them; null matches null.

    If the findings exceed a broadcast, the documents are scanned twice, and only those that pass a
    filter of the findings' keys are shuffled.
    """
    aliases = {name: f"_found_{name}" for name in key}
    same_key = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )

    def joined(some: DataFrame, strategy: str) -> DataFrame:
        found = findings.withColumnsRenamed(aliases).hint(strategy)
        return some.join(found, same_key, "left").drop(*aliases.values())

    if fits_broadcast_decoded(findings):
        return joined(rows, "broadcast")
    concerned = BloomFilter(findings, key)
    return union_by_name(
        [joined(concerned.passing(rows), "merge"), concerned.failing(rows)]
    )
