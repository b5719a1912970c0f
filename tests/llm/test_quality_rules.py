"""Tests for the quality rules, with hand-computed cases on both sides of each threshold."""

import random
import re

from plangauge.llm import queries
from plangauge.llm.quality_rules import (
    QualityThresholds,
    evaluate_documents,
    remove_low_quality,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_text, table

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
FOOTER = "Copyright 2024 by Éditions Example"


def distinct_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_statistics_and_default_thresholds(spark):
    cases = [
        (None, (0, 0, 0, 0, 0, True)),
        (" \n\n \n", (0, 0, 0, 0, 0, True)),
        ("a<b\u00a0é 🙂#\x0b|", (3, 8, 3, 0, 0, True)),
        ("a b\na b\na b \n\n\na b", (8, 8, 0, 2, 8, True)),
        ("a b c x a b c y a b", (10, 10, 0, 0, 6, True)),
        (distinct_words(49), (49, 137, 0, 0, 0, True)),
        (distinct_words(50), (50, 140, 0, 0, 0, False)),
        (distinct_words(25) + " a" * 25, (50, 90, 0, 0, 25, False)),
        (distinct_words(25) + " a" * 26, (51, 91, 0, 0, 26, True)),
        ("ab\n" * 100_000, (100_000, 200_000, 0, 99_999, 100_000, True)),
    ]
    indexed_cases = [*enumerate(cases), (6, cases[6]), (None, cases[6])]
    result = evaluate_documents(
        table(
            spark,
            [(n, text) for n, (text, _) in indexed_cases],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    expected = [(n, *stats, not stats[-1]) for n, (_, stats) in indexed_cases]
    assert_same_rows((row[:8] for row in result.collect()), expected)


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    cluster_like,
):
    thresholds = QualityThresholds(
        min_words=1, max_line_documents=2, max_line_percent=30
    )
    with_boilerplate = [
        (1, f"{generate_text(1, 9)}\n\n{FOOTER}", None, 0),
        (2, f" COPYRIGHT  1999 by éditions example\n{generate_text(2, 5)}", None, 0),
    ]
    mostly_boilerplate = [(3, f"{generate_text(3, 4)}\n{FOOTER}", None, 0)]
    low_count = [(n, f"{generate_text(n, 2)}\n{FOOTER}", "small", 0) for n in (10, 11)]
    low_percent = [
        (n, generate_text(n, 2) + f"\n{FOOTER}" * (n < 23), "large", 0)
        for n in range(20, 30)
    ]
    duplicates = [(n // 2, FOOTER, "mirror", 0) for n in range(80, 90)]
    unchanged = [*low_count, *low_percent, *duplicates, (None, "no id", "small", 0)]
    documents = table(
        cluster_like,
        [*with_boilerplate, *mostly_boilerplate, *unchanged, (99, None, "x", 0)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    cleaned = [
        (n, text, None, len(text))
        for n, text in ((1, f"{generate_text(1, 9)}\n"), (2, generate_text(2, 5)))
    ]
    result = remove_low_quality(documents, thresholds)
    assert result.dtypes == documents.dtypes
    assert_same_rows(
        result.collect(),
        table(cluster_like, [*cleaned, *unchanged], SOURCE_DOCUMENTS_SCHEMA).collect(),
    )


def test_highly_compressed_line_numbers_are_not_broadcast(tight_broadcast):
    thresholds = QualityThresholds(
        min_words=1, max_repeat_percent=100, min_left_percent=0
    )
    menus = "\nHome" * 5000
    documents = table(
        tight_broadcast,
        [(n, generate_text(n, 3) + menus) for n in range(30)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    result = remove_low_quality(documents, thresholds).select("doc_id", "text")
    assert_same_rows(result.collect(), [(n, generate_text(n, 3)) for n in range(30)])
    assert re.findall(r"(\w+Join) .*LeftOuter", get_physical_plan(result)) == [
        "SortMergeJoin"
    ]


def test_boilerplate_removal_matches_reference_on_random_sites(spark):
    rng = random.Random(1)
    menus = [f"{generate_text(1000 + n, 5 + 9 * n)} 0000" for n in range(8)]

    def generate_page(n):
        page_menus = [
            menu for i, menu in enumerate(menus) if rng.random() < 0.5 / (1 + i)
        ]
        variants = [
            line.upper().replace("0000", f"  {1990 + n % 30}")
            for line in page_menus[::2]
        ]
        return "\n".join(
            [*variants, generate_text(n % 280, 20 + n % 280), *page_menus[1::2], ""]
        )

    def normalize(line):
        return tuple(re.sub(r"\d", "0", line.lower()).split())

    rows = [
        (n, generate_page(n), rng.choice(["a", "a", "a", "b", None]))
        for n in range(300)
    ]
    expected, mostly_boilerplate_count = [], 0
    for n, text, host in rows:
        host_pages = [
            set(map(normalize, page.split("\n")))
            for page in {r[1] for r in rows if r[2] == host}
        ]
        threshold = max(10, len(host_pages) * 0.12)
        doc_freq = {
            line: sum(normalize(line) in lines for lines in host_pages)
            for line in text.split("\n")
        }
        cleaned = "\n".join(
            line for line in text.split("\n") if not line or doc_freq[line] <= threshold
        )
        mostly_boilerplate_count += 50 <= len(text.split()) > 2 * len(cleaned.split())
        if 50 <= len(text.split()) <= 2 * len(cleaned.split()):
            expected.append((n, cleaned))
    result = remove_low_quality(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        QualityThresholds(max_line_percent=12),
    )
    assert mostly_boilerplate_count > 5
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_empty_input(cluster_like):
    assert remove_low_quality(
        table(cluster_like, [], SOURCE_DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_query_matches_its_definition(assert_matches_definition):
    assert_matches_definition(queries.rule_verdicts)
