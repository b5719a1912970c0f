"""Finding licence wording anywhere in a text, by templates with optional and replaceable regions.

The templates are compiled once, and every task runs that automaton over its whole texts. Nothing is
shuffled. What the matches mean for a document is worked out with built-in functions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    expr,
    greatest,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from plangauge.llm.arrays import lengths_to_offsets, run_start_mask
from plangauge.llm.bloom import join_findings
from plangauge.llm.documents import map_batches, select_texts, pack_row
from plangauge.llm.license_automaton import (
    MAX_WILDCARD_WORDS,
    Automaton,
    NormalizedWords,
    split_license_words,
)
from plangauge.llm.license_templates import TEMPLATES, Template
from plangauge.runtime.workspace import materialize

_SCAN_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<start: long, end: long, label: string, kind: string, verbatim: boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_free_words: int = MAX_WILDCARD_WORDS,
) -> DataFrame:
    """For each row: ``doc_id, n_words``, its ``matches``, their sorted ``labels`` and a ``score``.

    A match has the ``start`` (from 0) and ``end`` (excluded) of its words, and its template's
    ``label`` and ``kind``. Matches are in that order and may overlap, but of one template's matches
    with the same start, or else the same end, only the longest is given. The score is the share of
    the words that lie in a match: near 1 for a bare licence, near 0 for a footer. A match is
    ``verbatim`` unless typographic marks had to be passed over, as in a typeset copy.

    A null or wordless text has no match and scores 0. Repeated rows and null ids get a result each,
    and an empty table gives none.
    """
    automaton = Automaton.of(
        [template.markup for template in templates], max_free_words
    )
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan(batch: pa.RecordBatch) -> dict:
        words = split_license_words(batch["text"])
        wording = NormalizedWords.of(words)
        numbers, *stretches = _keep_longest_matches(automaton.search(wording.words)).T
        starts, ends, verbatim = wording.as_written(*stretches)
        bounds = lengths_to_offsets(words.lengths)
        of_row = np.searchsorted(starts, bounds).astype(np.int32)
        origins = np.repeat(bounds[:-1], np.diff(of_row))
        fields = {
            "start": starts - origins,
            "end": ends - origins,
            "label": labels.take(numbers),
            "kind": kinds.take(numbers),
            "verbatim": verbatim,
        }
        matches = pa.record_batch(fields).to_struct_array()
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "matches": pa.ListArray.from_arrays(of_row, matches),
        }

    score = zeroifnull(try_divide(_count_covered_words(), "n_words"))
    scanned = map_batches(select_texts(documents), scan, _SCAN_SCHEMA)
    return scanned.withColumns(
        {"labels": extract_labels(col("matches")), "score": score}
    )


def exclude_licenses(
    documents: DataFrame,
    unwanted: Collection[str],
    templates: Sequence[Template] = TEMPLATES,
) -> DataFrame:
    """The documents that show none of the unwanted labels, with all their columns.

    Rows that share an id, or have none, go together. A label without a template is an error.
    """
    if unknown := set(unwanted) - {template.label for template in templates}:
        raise ValueError(f"no template for {', '.join(sorted(unknown))}")
    scanned = scan_licenses(
        documents, [each for each in templates if each.label in unwanted]
    )
    found = (
        scanned.filter("size(labels) > 0")
        .selectExpr("doc_id", "true AS found")
        .distinct()
    )
    rows = select_texts(documents, pack_row()).drop("text")
    judged = join_findings(rows, materialize(found), ["doc_id"])
    return judged.filter("found IS NULL").select("row.*")


def extract_labels(matches: Column) -> Column:
    """The distinct labels of some matches, sorted."""
    return sort_array(array_distinct(matches["label"]))


def _count_covered_words() -> Column:
    """How many words lie in any of the ``matches``, which are ordered by their starts."""

    def extended(so_far: Column, match: Column) -> Column:
        reach = greatest(so_far["reach"], match["end"])
        gained = reach - greatest(so_far["reach"], match["start"])
        return struct((so_far["words"] + gained).alias("words"), reach.alias("reach"))

    return aggregate("matches", expr("struct(0L AS words, 0L AS reach)"), extended)[
        "words"
    ]


def _keep_longest_matches(found: np.ndarray) -> np.ndarray:
    """Keep each template's longest stretch per start and then per end; order them by place."""
    for shared in (1, 2):
        found = found[
            np.lexsort((found[:, 1] - found[:, 2], found[:, shared], found[:, 0]))
        ]
        found = found[run_start_mask(found[:, 0], found[:, shared])]
    return found[np.lexsort((found[:, 0], found[:, 2], found[:, 1]))]
