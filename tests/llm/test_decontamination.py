"""Test spaced-seed matching against brute-force window comparison. All items are synthetic."""

import random
import re
from itertools import combinations

import pytest

from plangauge.llm import queries
from plangauge.llm.decontamination import (
    measure_contamination,
    find_overlaps,
    match_benchmark,
    find_skipped_items,
    remove_contaminated,
)
from plangauge.llm.seed_masks import OverlapConfig
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_edge_case_rows, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_text(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def expected_overlaps(rows, items):
    for (doc_id, text), (item_id, item_text) in (
        (row, item) for row in rows for item in items
    ):
        doc_tokens, item_tokens = tokenize_text(text), tokenize_text(item_text)
        length = min(len(item_tokens), 13)
        for start in range(len(doc_tokens) - length + 1):
            mismatches = min(
                sum(
                    a != b
                    for a, b in zip(
                        doc_tokens[start : start + length], item_tokens[offset:]
                    )
                )
                for offset in range(len(item_tokens) - length + 1)
            )
            if mismatches <= (length >= 7) + (length >= 13):
                yield doc_id, item_id, start, length, mismatches


def summarize_overlaps(rows, overlaps):
    for doc_id, _ in rows:
        starts, item_ids = (
            {overlap[i] for overlap in overlaps if overlap[0] == doc_id} for i in (2, 1)
        )
        yield doc_id, bool(item_ids), len(starts), len(item_ids), min(
            item_ids, default=None
        )


def test_overlaps_match_brute_force_reference(cluster_like):
    rng = random.Random(1)
    items = [
        (0, generate_text(0, 13)),
        (1, generate_text(1, 30)),
        (2, generate_text(2, 22, 3)),
    ]
    variants = [
        replace_words(items[0][1], positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    variants += [
        replace_words(items[1][1], rng.sample(range(30), n % 9)) for n in range(40)
    ]
    variants += [replace_words(items[2][1], {n}) for n in range(22)] + [
        items[0][1].partition(" ")[2]
    ]
    rows = [
        (n, f"{generate_text(-n, n % 9, 3)} {variant} {generate_text(n, n % 2)}")
        for n, variant in enumerate(variants)
    ]
    result = find_overlaps(
        table(cluster_like, rows), table(cluster_like, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result.collect(), expected_overlaps(rows, items))
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_items_shorter_than_the_window_match_at_full_length(spark):
    items = [(length, generate_text(length, length)) for length in range(1, 13)]
    variants = [
        replace_words(text, positions)
        for length, text in items
        for positions in [(), *combinations(range(length), 1), (0, length - 1)]
    ]
    rows = [
        (n, f"{generate_text(-n, n % 3, 3)} {variant} {generate_text(n, n % 2, 3)}")
        for n, variant in enumerate(variants)
    ]
    result = find_overlaps(table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    assert_same_rows(result.collect(), expected_overlaps(rows, items))


def test_handles_unsegmented_duplicate_and_null_items_and_edge_case_rows(spark):
    long_text = generate_text(11, 14)
    question = "小明有三个苹果，又买了五个，他现在一共有几个苹果？"
    items = [
        (1, long_text),
        (2, long_text),
        (3, question),
        (4, "?!"),
        (5, None),
        (None, generate_text(13, 13)),
    ]
    items += [(6, "แมวกินปลา")] * 2
    # doc_id -> (text, matching window count, matching item count, lowest matching item ID)
    contaminated = {
        20: ("“" + long_text.upper().replace(" ", ",\n") + "”", 2, 2, 1),
        21: (
            f"{generate_text(5, 30_000)} {generate_text(13, 13)} {long_text}",
            3,
            3,
            1,
        ),
        22: (generate_text(13, 13), 1, 1, None),
        23: (f"问题{question.replace('五', '六')}答案", 10, 1, 3),
        None: ("วันนี้แมวกินปลาทู", 1, 1, 6),
    }
    clean = [
        row
        for row in [*make_edge_case_rows(0), (30, question[:11])]
        if row[0] is not None
    ]
    documents = table(
        spark, [*clean, *((n, case[0]) for n, case in contaminated.items())]
    )
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = [(n, False, 0, 0, None) for n, _ in clean]
    expected += [(n, True, *case[1:]) for n, case in contaminated.items()]
    assert_same_rows(measure_contamination(documents, benchmark).collect(), expected)
    decontaminated = remove_contaminated(documents, benchmark)
    assert_same_rows(decontaminated.collect(), table(spark, clean).collect())
    assert_same_rows(find_skipped_items(benchmark).collect(), [(4, 0), (5, 0)])


def make_template_case(n_items):
    template = generate_text(20, 11)
    short_text = " ".join([*template.split()[:8], "briefly"])
    items = [(n, f"{template} {generate_text(100 + n, 4)}") for n in range(n_items)]
    texts = [
        replace_words(items[n][1], range(n % 15, 15, 6 + n % 5))
        for n in range(100, 115)
    ]
    texts += [
        items[7][1],
        f"{template} no more",
        template,
        short_text,
        generate_text(21, 15),
        generate_text(22, 15),
    ]
    texts.append(f"{items[8][1]} {generate_text(21, 15)}")
    items += [(-1, generate_text(21, 15)), (-2, short_text)]
    return [
        (n, f"{generate_text(-n, n % 4)} {text}") for n, text in enumerate(texts)
    ], items


@pytest.mark.parametrize("n_items", [128, 129, 2000])
def test_counts_all_items_sharing_a_template(spark, n_items):
    rows, items = make_template_case(n_items)
    result = measure_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(
        result.collect(), summarize_overlaps(rows, list(expected_overlaps(rows, items)))
    )


@pytest.mark.parametrize(("session", "crowd"), [("spark", 0), ("cluster_like", 128)])
def test_overlaps_are_independent_of_hot_seed_threshold(request, session, crowd):
    spark, (rows, items) = request.getfixturevalue(session), make_template_case(200)
    result = find_overlaps(
        table(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        OverlapConfig(crowd=crowd),
    )
    assert_same_rows(result.collect(), expected_overlaps(rows, items))


def test_shared_template_does_not_cause_join_explosion(spark):
    rows, items = make_template_case(2000)
    assert (
        match_benchmark(
            table(spark, rows), table(spark, items, ITEMS_SCHEMA)
        ).windows.count()
        < 2000
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("111111",))


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert measure_contamination(
        table(spark, []), table(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        not measure_contamination(table(spark, rows), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )


def test_query_flags_only_documents_that_quote_benchmark_items(spark, medium_dir):
    def extract_ngrams(text, n):
        tokens = tokenize_text(text)
        return set(zip(*(tokens[i:] for i in range(n))))

    items = queries.read_table(spark, medium_dir, "benchmark").collect()
    benchmark_ngrams = {
        n: set().union(*(extract_ngrams(item.text, n) for item in items))
        for n in (4, 13)
    }
    documents = queries.read_table(spark, medium_dir, "documents")
    rows = (
        queries.benchmark_overlaps(spark, medium_dir)
        .join(documents, "doc_id")
        .collect()
    )
    assert len(rows) == documents.count() and any(row.contaminated for row in rows)
    for row in rows:
        n = 4 if row.contaminated else 13
        assert row.contaminated == bool(
            extract_ngrams(row.text, n) & benchmark_ngrams[n]
        )
