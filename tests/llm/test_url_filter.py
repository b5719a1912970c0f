"""Tests for URL filtering against hand-computed cases and brute-force rule matching."""

import random
import re

import pytest

from plangauge.llm import queries, url_filter
from plangauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE,
    WILDCARD,
    evaluate_urls,
    create_rule_table,
)
from plangauge.runtime.workspace import materialize
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "kind string, pattern string, verdict string"
RULES = (
    *queries.SITE_RULES,
    (SITE, "Whole.test", BLOCK),
    (SITE, "tie.test/a", ALLOW),
    (SITE, "tie.test/a", BLOCK),
    (SITE, "odd.test/a+(b)*", BLOCK),
    (WILDCARD, "^casino^", BLOCK),
    (WILDCARD, "^casino^*^review^", ALLOW),
    (WILDCARD, "zz*q", BLOCK),
    (WILDCARD, "://*^ads^*.*/", BLOCK),
    (WILDCARD, None, BLOCK),
    ("unknown", "example", BLOCK),
)
# Synthetic URLs mapped to their expected (host, path, rule, verdict, wildcard).
CASES = {
    None: ("", "", None, ALLOW, None),
    "": ("", "", None, ALLOW, None),
    "example.org/es/": ("", "", None, ALLOW, None),
    "http://example.org": ("example.org", "", None, ALLOW, None),
    "http://example.org?x=/es/": ("example.org", "", None, ALLOW, None),
    "HTTP://A.Example.ORG/es/1#b?c": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
        None,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW, None),
    "http://example.org/en/17": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        BLOCK,
        None,
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW, None),
    "http://É.com/de/?u=http://a.org/": ("É.com", "/de/", "com/de/", BLOCK, None),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW, None),
    "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, ALLOW, None),
    "://com/de/\n": ("com", "/de/\n", "com/de/", BLOCK, None),
    "x://whole.test": ("whole.test", "", "Whole.test", BLOCK, None),
    "x://whole.tester/": ("whole.tester", "/", None, ALLOW, None),
    "x://tie.test/a": ("tie.test", "/a", "tie.test/a", BLOCK, None),
    "x://odd.test/a+(b)*c": ("odd.test", "/a+(b)*c", "odd.test/a+(b)*", BLOCK, None),
    "x://odd.test/aab": ("odd.test", "/aab", None, ALLOW, None),
    "x://my-CASINO.test/": ("my-casino.test", "/", None, BLOCK, "^casino^"),
    "x://casinos.test/": ("casinos.test", "/", None, ALLOW, None),
    "x://casino.test/review": (
        "casino.test",
        "/review",
        None,
        ALLOW,
        "^casino^*^review^",
    ),
    "x://casino.org/": ("casino.org", "/", "org/", ALLOW, "^casino^"),
    "x://ads.test/": ("ads.test", "/", None, BLOCK, "://*^ads^*.*/"),
    "x://t/" + "ads." * 20_000: ("t", "/" + "ads." * 20_000, None, ALLOW, None),
    "x://fuzzy.test/aqua": ("fuzzy.test", "/aqua", None, BLOCK, "zz*q"),
    "x://com/de/"
    + "a/" * 20_000: ("com", "/de/" + "a/" * 20_000, "com/de/", BLOCK, None),
}


def test_known_urls_with_duplicate_and_null_ids(cluster_like):
    pages = [*enumerate(CASES), (1, ""), (None, "x://tie.test/a"), (None, None)]
    result = evaluate_urls(
        table(cluster_like, pages, PAGES_SCHEMA), create_rule_table(cluster_like, RULES)
    )
    assert_same_rows(
        result.collect(), [(page_id, *CASES[url]) for page_id, url in pages]
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_indexed_site_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_site():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    sites = {generate_site() for _ in range(150)}
    urls = [generate_site() for _ in range(400)]
    rules = create_rule_table(
        spark, [(SITE, host + path, BLOCK) for host, path in sites]
    )
    pages = table(
        spark, enumerate(f"x://{host}{path}" for host, path in urls), PAGES_SCHEMA
    )
    for row in evaluate_urls(pages, rules).collect():
        host, path = urls[row.page_id]
        matches = [
            h + p
            for h, p in sites
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert row.rule == max(
            matches, key=lambda rule: (len(rule), rule), default=None
        )


def matches_pattern(pattern, url, pos):
    if not pattern:
        return True
    if pattern[0] == "*":
        return any(
            matches_pattern(pattern[1:], url, next_pos)
            for next_pos in range(pos, len(url) + 1)
        )
    if pattern[0] == "^":
        in_token = 0 < pos < len(url) and url[pos - 1 : pos + 1].isalnum()
        return not in_token and matches_pattern(pattern[1:], url, pos)
    return url[pos : pos + 1].lower() == pattern[0].lower() and matches_pattern(
        pattern[1:], url, pos + 1
    )


def test_wildcard_rules_match_brute_force(spark):
    rng = random.Random(2)
    patterns = {
        "".join(rng.choices("aaBb1./*^^", k=rng.randint(5, 8))) for _ in range(200)
    }
    urls = ["".join(rng.choices("aAb1./-", k=rng.randint(0, 14))) for _ in range(300)]
    rules = table(
        spark, [(WILDCARD, pattern, BLOCK) for pattern in patterns], RULES_SCHEMA
    )
    rows = evaluate_urls(table(spark, enumerate(urls), PAGES_SCHEMA), rules).collect()
    assert len({row.wildcard for row in rows}) > 20
    for row in rows:
        matches = [
            pattern
            for pattern in patterns
            if matches_pattern(f"*{pattern}", urls[row.page_id], 0)
        ]
        assert row.wildcard == max(
            matches, key=lambda rule: (len(rule), rule), default=None
        )


def test_scales_to_100k_rules(cluster_like):
    rules = cluster_like.range(0, 200_000, 2).selectExpr(
        f"'{SITE}' AS kind",
        "concat('host', id, '.test/') AS pattern",
        f"'{BLOCK}' AS verdict",
    )
    pages = cluster_like.range(190_000, 210_000).selectExpr(
        "id AS page_id", "concat('https://www.host', id, '.test/page') AS url"
    )
    blocked = evaluate_urls(pages, rules).filter(f"verdict = '{BLOCK}'").collect()
    assert sorted(row.page_id for row in blocked) == list(range(190_000, 200_000, 2))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_tokens_absent_from_rules_are_filtered_before_shuffle(request, session):
    spark = request.getfixturevalue(session)
    tokens = materialize(spark.sql("SELECT 'org' AS token"))
    plan = get_physical_plan(
        url_filter._count_urls_per_token(
            table(spark, [(1, "x://a.org")], PAGES_SCHEMA), tokens
        )
    )
    plan_above_explode = re.split(r"Generate explode\(array_union", plan)[0]
    assert (
        re.findall("Exchange|BroadcastHashJoin", plan_above_explode)[-1]
        == "BroadcastHashJoin"
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    pages = table(
        spark,
        enumerate(["x://example.org/en/", "x://example.org/", "x://org"]),
        PAGES_SCHEMA,
    )
    rules = create_rule_table(
        spark, [(SITE, "example.org/en/1", BLOCK), (WILDCARD, "*ad*", BLOCK)]
    )
    index = url_filter._index_rules(url_filter._compile_rules(rules), pages)
    token_by_pattern = dict(index.select("pattern", "token").collect())
    assert token_by_pattern == {"example.org/en/1": "en", "*ad*": ""}


def test_empty_pages_or_rules(spark):
    assert evaluate_urls(
        table(spark, [], PAGES_SCHEMA), create_rule_table(spark, RULES)
    ).isEmpty()
    pages = table(spark, [(1, "x://a/")], PAGES_SCHEMA)
    assert (
        evaluate_urls(pages, create_rule_table(spark, []), BLOCK).first().verdict
        == BLOCK
    )


def test_query_matches_its_definition(assert_matches_definition):
    assert_matches_definition(queries.url_verdicts)


def test_skewed_page_is_salted_without_losing_rows(cluster_like):
    duplicates = cluster_like.range(0, 6000, numPartitions=6)
    pages = duplicates.selectExpr("7L AS page_id", "'https://example.org/es/a' AS url")
    result = evaluate_urls(
        pages, create_rule_table(cluster_like, [(SITE, "example.org/es/", BLOCK)])
    )
    assert re.search(
        r"(?s)hashpartitioning\([^)]*_salt.*SPARK_PARTITION_ID",
        get_physical_plan(result),
    )
    assert result.groupBy("page_id", "verdict").count().collect() == [(7, BLOCK, 6000)]
