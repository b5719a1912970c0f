"""URL filtering with allowlists and blocklists of any size, using only built-in Spark functions.

Each rule is compiled to a regex and indexed by one literal token that every matching URL must
contain, choosing the token that is rarest in the input URLs. URLs are joined to this inverted index
by token, and only the candidate rules are evaluated. Tokens that appear in no rule are dropped
before any shuffle, and only URLs that match a rule are aggregated and joined back.

A rule is a row of ``kind, pattern, verdict`` (``allow`` or ``block``). There are two kinds:

* ``site``: a host and a path, such as ``example.org/es/``. Matches that host and its subdomains if
  the URL's path starts with the rule's path. A rule without a path matches every path.
* ``wildcard``: matches anywhere in the URL, ignoring ASCII case. ``*`` matches any text, and ``^``
  matches a token boundary: any position that is not between two ASCII letters or digits.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from plangauge.llm.bloom import BloomFilter
from plangauge.operators.joins import fits_broadcast_decoded, join_hot
from plangauge.runtime.workspace import materialize

SITE, WILDCARD = "site", "wildcard"
ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, adult content, drug spam, advertising, abuse and non-content pages.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^porn^",
    "^xxx^",
    "://*^adult^*.*/",
    "^viagra^",
    "^cheap-pills^",
    "://*^ads^*.*/",
    "^doubleclick^",
    "://*^spam^*.*/",
    "://*^malware^*.*/",
    "://*^phishing^*.*/",
    "/wp-login.php^",
    "/cart/*^checkout^",
    "^sessionid=",
)

# Index key for rules without a complete literal token. It is added to every URL's tokens.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few ``(kind, pattern, verdict)`` tuples; read long lists from files."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<kind: string, pattern: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, wildcard`` for each ``page_id, url`` row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. ``rule`` is the longest matching site rule and ``wildcard`` the longest matching
    wildcard, or null if none match. The verdict comes from the site rule, then the wildcard, then
    the default. Ties on pattern length resolve to block. Duplicate pages and null ids are
    preserved. Rules with a null field or an unknown kind are ignored.
    """
    # Include the partition id in the salt so a hot URL can be split even across duplicate pages.
    salt_key = F.hash("page_id", spark_partition_id()).alias("spread")
    urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    host = _ascii_lower(regexp_extract("url", r"://([^/?#]*)", 1))
    path = regexp_extract("url", r"://[^/?#]*([^?#]*)", 1)
    candidates = _join_candidate_rules(
        urls, materialize(_index_rules(_compile_rules(rules), urls))
    )

    is_site = col("kind") == SITE
    match_text = when(is_site, concat(host, path)).otherwise(_ascii_lower(col("url")))
    priority = struct(length("pattern").alias("length"), "verdict", "pattern")
    best_matches = (
        candidates.filter(regexp_like(match_text, col("regex")))
        .groupBy("url")
        .agg(
            F.max(when(is_site, priority)).alias("site"),
            F.max(when(~is_site, priority)).alias("wildcard"),
        )
    )
    urls_with_salt = urls.select("*", salt_key)
    return join_hot(
        urls_with_salt, materialize(best_matches), "url", "left", spread_by="spread"
    ).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        col("site.pattern").alias("rule"),
        coalesce("site.verdict", "wildcard.verdict", lit(default)).alias("verdict"),
        col("wildcard.pattern").alias("wildcard"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and the complete ``tokens`` that every matching URL must contain."""
    pattern = col("pattern")
    is_site = col("kind") == SITE
    host = _ascii_lower(substring_index(pattern, "/", 1))
    path = regexp_extract(pattern, "(?s)/.*", 0)
    path_regex = when(path == "", r"(?:/|\z)").otherwise(_escape_regex(path))
    site_regex = concat(lit(r"^(?:[^/]*\.)?"), _escape_regex(host), path_regex)
    # Wrap each segment between asterisks in an atomic group to prevent catastrophic backtracking.
    segments = replace(
        _escape_regex(_ascii_lower(pattern), keep="*^"), lit("*"), lit(")(?>.*?")
    )
    segments = replace(segments, lit("^"), lit("(?:(?<![a-z0-9])|(?![a-z0-9]))"))
    wildcard_regex = concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    delimited = when(is_site, concat(lit("."), host, lit("/"), path)).otherwise(pattern)
    token_regex = lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    non_null_rules = rules.select("kind", "pattern", "verdict").dropna()
    return non_null_rules.filter(col("kind").isin(SITE, WILDCARD)).withColumns(
        {
            "regex": when(is_site, site_regex).otherwise(wildcard_regex),
            "tokens": regexp_extract_all(_ascii_lower(delimited), token_regex, 0),
        }
    )


def _index_rules(compiled_rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by its ``token`` that appears in the fewest URLs."""
    rule_cols = ["kind", "pattern", "verdict", "regex"]
    rule_tokens = compiled_rules.select(
        *rule_cols, explode_outer("tokens").alias("token")
    ).fillna(_CATCH_ALL_TOKEN, "token")
    token_counts = materialize(
        _count_urls_per_token(urls, materialize(rule_tokens.select("token").distinct()))
    )
    rules_with_counts = join_hot(
        rule_tokens, token_counts, "token", "left", spread_by="pattern"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    return rules_with_counts.groupBy(*rule_cols).agg(rarest_token.alias("token"))


def _count_urls_per_token(urls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the URLs that contain each of the materialized ``tokens``."""
    return _join_candidate_rules(urls, tokens).groupBy("token").count()


def _join_candidate_rules(urls: DataFrame, token_index: DataFrame) -> DataFrame:
    """Join each ``url`` to a materialized index on its tokens, including the catch-all token.

    A token is a run of ASCII letters and digits.
    """
    tokens = array_union(
        split(_ascii_lower(col("url")), "[^a-z0-9]+"), array(lit(_CATCH_ALL_TOKEN))
    )
    url_tokens = urls.select("url", explode(tokens).alias("token"))
    if fits_broadcast_decoded(token_index):
        return url_tokens.join(broadcast(token_index), "token")
    prefiltered = BloomFilter(token_index, ["token"]).passing(url_tokens)
    tokens_with_salt = prefiltered.withColumn(
        "spread", F.hash("url", spark_partition_id())
    )
    return join_hot(tokens_with_salt, token_index, "token", "inner", spread_by="spread")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column, keep: str = "") -> Column:
    """Escape text for literal use in a regex, leaving the characters in ``keep`` unescaped."""
    return regexp_replace(text, f"([^A-Za-z0-9{keep}])", r"\\$1")
