"""Test that joining findings to documents matches a plain left join while shuffling few rows."""

from plangauge.llm.bloom import BloomFilter, join_findings
from plangauge.runtime.workspace import materialize
from tests.comparison import assert_same_rows


def test_only_matching_rows_and_few_false_positives_reach_the_join(cluster_like):
    df = cluster_like.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    findings = materialize(
        df.filter("value % 10 = 0").selectExpr("key", "-value AS finding")
    )
    expected = [(n or None, n, None if n % 10 else -n) for n in range(20_000)]
    assert_same_rows(join_findings(df, findings, ["key"]).collect(), expected)
    assert 2000 <= BloomFilter(findings, ["key"]).passing(df).count() < 2200
