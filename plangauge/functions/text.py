"""Text helpers for display names.

Trimming removes only leading and trailing spaces; tabs and line breaks are preserved.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)

# Placeholder for missing text ("não informado").
MISSING_LABEL = "N.I."

# Maps each accented lowercase Latin letter to its base letter.
_UNACCENTED = {
    letter: parts[0]
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def fill_missing_text(text: Column | str) -> Column:
    """Replace null text with ``N.I.``."""
    return coalesce(text, lit(MISSING_LABEL))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def delivery_name() -> Column:
    """Return the delivery's name, falling back to its description; null if both are blank."""
    return coalesce(trimmed_or_null("descricao"), trimmed_or_null("descricao_entrega"))


def normalize_text(text: Column | str) -> Column:
    """Build a comparison key that ignores case, accents and trailing spaces."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    return rtrim(regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", ""))
