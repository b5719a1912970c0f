"""Test license template matching against word-level regexes. All copyright holders are fictional."""

import random
import re

import pyarrow as pa
import pytest

from plangauge.llm import queries
from plangauge.llm.license_automaton import Automaton, split_license_words
from plangauge.llm.licenses import scan_licenses, exclude_licenses
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_edge_case_rows, generate_text, table

ISC_TEXT = """# Copyright (c) 2031 Ada Example <ada@example.test>
#
# Permission to use, copy, modify, and/or distribute this software for any purpose with or without
# fee is hereby granted, provided that the above copyright notice and this permission notice appear
# in all copies."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
{}THIS SOFTWARE IS PROVIDED BY EXAMPLE LTD. AND CONTRIBUTORS "AS IS" AND ANY EXPRESS"""
BSD_THIRD_CLAUSE = """ * Neither the name of Example Ltd. nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""
EXPECTED_LICENSES = {
    ISC_TEXT: ["isc"],
    ISC_TEXT.replace("and/or", "and").partition("\n")[2]: ["isc"],
    ISC_TEXT.replace("any purpose", "any lawful purpose"): [],
    ISC_TEXT.replace("all copies", "some copies"): [],
    BSD_TEXT.format(""): ["bsd-2-clause"],
    BSD_TEXT.format(BSD_THIRD_CLAUSE): ["bsd-3-clause"],
    BSD_TEXT.format(BSD_THIRD_CLAUSE.replace("Example Ltd.", "")): [],
    BSD_TEXT.format("No use for profit is allowed. "): [],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2"
    ],
    "Creative Commons Attribution-ShareAlike 4.0 or CC BY 3.0": ["cc-by", "cc-by-sa"],
    "// SPDX-License-Identifier: MPL-2.0\nAll rights reserved.": [
        "all-rights-reserved",
        "mpl-2",
    ],
    "Apache License, Version 20; under the MIT Licenseé; cc by": [],
    "nc, which the text before must not be joined to": [],
}
MENTIONS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def random_template(rng, depth=2):
    """Generate template markup over the words a, b and c, and an equivalent regex without spaces."""
    parts = [
        ("a", "a"),
        ("b, c", "bc"),
        ('<<var;name="n";match="a b|c|">>', "(?:ab|c|)"),
    ]
    parts += [
        ('<<var;original="x";match=".+">>', ".{1,3}"),
        ('<<var;match=".{0,9}">>', ".{0,5}"),
    ]
    parts += [('<<var;match="(a (b|c) )?c|b .+ a">>', "(?:(?:a[bc])?c|b.{1,3}a)")]
    if depth:
        markup, pattern = random_template(rng, depth - 1)
        parts += [(f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?")] * 2
    markups, patterns = zip(*rng.choices(parts, k=rng.randint(1, 3)))
    return " ".join(markups), "".join(patterns)


def test_automaton_matches_regex_reference():
    rng = random.Random(1)
    templates = [random_template(rng) for _ in range(60)]
    texts = ["".join(rng.choices("aabcx", k=rng.randrange(16))) for _ in range(60)]
    automaton = Automaton.of(
        [f"b {markup}" for markup, _ in templates], max_free_words=3
    )
    matches = automaton.search(
        split_license_words(pa.array(["-".join(text).upper() for text in texts]))
    )
    expected = {
        (template_id, offset + start, offset + end)
        for text, offset in (
            (text, len("".join(texts[:i]))) for i, text in enumerate(texts)
        )
        for template_id, (_, pattern) in enumerate(templates)
        for end in range(len(text) + 1)
        for start in range(end)
        if re.fullmatch(f"b{pattern}", text[start:end])
    }
    assert len(expected) > 1000 and set(map(tuple, matches.tolist())) == expected


@pytest.mark.parametrize(
    ("pattern", "accepted", "refused"),
    [
        ("EXPRESS(ED)?", ["express", "Expressed"], ["", "implied", "express ed"]),
        (
            r"(?:The\s+)?(authors?|owner)",
            ["the authors", "author", "owner"],
            ["the", "owners"],
        ),
        (r"MIT( \(Expat\))?", ["MIT", "MIT (Expat)"], ["Expat", "MIT (altered)"]),
        ("non-?commercial", ["noncommercial", "non-commercial"], ["commercial"]),
        (
            "(name of .+? may)|names may",
            ["name of A B may", "names may"],
            ["name of may", "A may"],
        ),
        (".{0,4}", ["", "1.", "1.1."], ["not for profit"]),
        (".{1,200}", ["a", "a " * 100], ["", "a " * 101]),
        (r"[A-Z]\d+", ["B52", "a " * 30], ["", "a " * 31]),
    ],
)
def test_replaceable_region_accepts_only_text_allowed_by_its_pattern(
    pattern, accepted, refused
):
    automaton = Automaton.of([f'opening <<var;match="{pattern}">> closing'])
    for replacement in (*accepted, *refused):
        matches = automaton.search(
            split_license_words(pa.array([f"opening {replacement} closing"]))
        )
        assert len(matches) == (replacement in accepted), replacement


def test_regions_may_vary_but_required_text_must_match(spark):
    scanned = scan_licenses(table(spark, enumerate(EXPECTED_LICENSES)).coalesce(1))
    rows = sorted(scanned.collect())
    assert [row.labels for row in rows] == list(EXPECTED_LICENSES.values())
    assert rows[0][1:] == (42, [(0, 42, "isc", "grant", True)], ["isc"], 1)
    assert "Exchange" not in get_physical_plan(scanned)


def test_text_with_unicode_punctuation_matches_at_original_word_offsets(spark):
    unicode_text = BSD_TEXT.format("").replace("*", "•").replace('"AS IS"', "“AS IS”")
    expected = {
        "— • —": [],
        unicode_text: [(0, 81, "bsd-2-clause", "grant", False)],
        "See • «CC\u00a0BY\u2011NC» or CC BY-NC": [
            (2, 3, "cc-by-nc", "mention", False),
            (4, 7, "cc-by-nc", "mention", True),
        ],
        "© All rights reserved —": [(1, 4, "all-rights-reserved", "notice", True)],
        "All rights —": [],
        "— reserved, all rights réserved": [],
    }
    rows = sorted(
        scan_licenses(table(spark, enumerate(expected)).coalesce(1)).collect()
    )
    assert [row.matches for row in rows] == list(expected.values())


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(cluster_like):
    notice = f"{generate_text(1, 59_994)} Copyright 2031 Ada. ALL RIGHTS RESERVED"
    rows = [*make_edge_case_rows(0), (20, notice), (21, "copyright under " * 60_000)]
    documents = table(cluster_like, rows)
    scores = scan_licenses(documents).select("doc_id", "score").collect()
    assert_same_rows(scores, [(n, 6 / 60_000 if n == 20 else 0) for n, _ in rows])
    filtered = exclude_licenses(documents, ["all-rights-reserved", "gpl-3"])
    assert_same_rows(
        filtered.collect(), (row for row in documents.collect() if row.doc_id != 20)
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a<<endOptional>>",
        "a<<beginOptional>>b",
    ],
)
def test_rejects_malformed_template(markup):
    with pytest.raises(ValueError, match="region"):
        Automaton.of([markup])


def test_handles_empty_inputs_and_rejects_unknown_label(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
    assert scan_licenses(table(spark, [(1, ISC_TEXT)]), []).first().labels == []
    with pytest.raises(ValueError, match="no template for gpl"):
        exclude_licenses(table(spark, []), ["gpl"])


def test_query_reports_mention_counts_and_positions(spark, medium_dir, tmp_path):
    source_rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    texts = dict(source_rows) | {
        -1: None,
        -2: "cc_by_nc CC-BY-NC\x00under the\nMIT license `cc by nc`",
    }
    rng = random.Random(2)
    fragments = ["cc by nc", "cc", "by nc", " ", " ", "“", "—", "\u00a0", "é"]
    texts |= {-n: "".join(rng.choices(fragments, k=12)) for n in range(3, 400)}
    table(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.license_labels(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and any("gpl-3" in row.labels for row in rows)
    for row in rows:
        lowercase_text = (texts[row.doc_id] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowercase_text)
        mentions = {
            start: label
            for phrase, label in MENTIONS.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row[1:6] == (
            len(words),
            *mention_stats,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
