"""Normalization of spelling variants to a canonical value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plangauge.functions.text import normalize_text
from plangauge.operators.joins import lookup


def normalize_spelling(
    df: DataFrame,
    column: str,
    *,
    spread_by: str,
    among: DataFrame | None = None,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Replace each value with its canonical spelling from ``among`` (or ``df``).

    Variants differ only in case, accents or trailing spaces; the canonical one is the minimum by
    code point. The expensive comparison runs once per distinct spelling, and each window partition
    holds only the variants of one value.
    ``spread_by`` and ``no_larger_than`` are passed through to ``lookup``.
    """
    spellings = (df if among is None else among).select(column).distinct()
    canonical = F.min(column).over(Window.partitionBy(normalize_text(column)))
    joined = lookup(
        df,
        spellings.withColumn("_least", canonical),
        column,
        "left",
        spread_by=spread_by,
        no_larger_than=no_larger_than,
    )
    return joined.withColumn(column, col("_least")).drop("_least")
