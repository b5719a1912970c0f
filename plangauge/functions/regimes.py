"""Mapping of installation-specific regime names to the three standard work regimes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, translate, trim, when

from plangauge.functions.bands import first_match
from plangauge.functions.text import MISSING_LABEL

ON_SITE = "Presencial"
HYBRID = "Hibrido"
REMOTE = "Remoto"
UNCLASSIFIED = "Nao classificado"

# Keyword patterns for each regime, matched against lowercase text with accents removed.
_HYBRID_PATTERN = r"hibrid|\bmist[oa]s?\b|semi.?presencial|\btp\b"
_REMOTE_PATTERN = (
    r"teletrabalho|remot[oa]|home.?office|a distancia|nao.?presencial|\bti\b"
)
_ON_SITE_PATTERN = r"(?<!nao.?)presencial|\bin loco\b|\bcampo\b|itinerante|plantao"
_PARTIAL_PATTERN = r"parcial"


def normalize_regime(
    name: Column, overrides: Mapping[str, str] | None = None
) -> Column:
    """Classify a regime name as ``Presencial``, ``Hibrido`` or ``Remoto`` by keyword.

    Partial remote work is hybrid. Field work and duty shifts require presence, so they are on-site.
    Null or blank names map to ``N.I.`` and unrecognised names to ``Nao classificado``.
    ``overrides`` maps exact names to regimes and takes precedence over keyword matching.
    """
    normalized = translate(lower(name), "áàâãéêíóôõúüç", "aaaaeeiooouuc")
    normalized = regexp_replace(normalized, r"\p{M}", "")
    is_remote = normalized.rlike(_REMOTE_PATTERN)
    is_on_site = normalized.rlike(_ON_SITE_PATTERN)
    rules = {
        MISSING_LABEL: name.isNull() | trim(name).isin("", MISSING_LABEL),
        HYBRID: normalized.rlike(_HYBRID_PATTERN)
        | (is_remote & (is_on_site | normalized.rlike(_PARTIAL_PATTERN))),
        REMOTE: is_remote,
        ON_SITE: is_on_site,
    }
    override_exprs = [
        when(name == source_name, regime)
        for source_name, regime in (overrides or {}).items()
    ]
    return coalesce(*override_exprs, first_match(rules, UNCLASSIFIED))
