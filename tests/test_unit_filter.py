"""Test that no query silently ignores the unit filter."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from plangauge.analyses import queries as analyses
from plangauge.audits import queries as audits
from plangauge.cli import main
from plangauge.indicators import queries as indicators
from plangauge.models import queries as models
from plangauge.params import DEFAULT_PARAMS
from plangauge.registry import discover_queries
from plangauge.streaming import queries as streaming


def test_every_query_applies_or_rejects_unit_filter(spark, small_dir):
    def ignores_filter(query):
        try:
            rows = query(
                spark, small_dir, replace(DEFAULT_PARAMS, siglas=("NOWHERE",))
            ).collect()
        except ValueError as exc:
            return "takes no sigla" not in str(exc)
        # A summary with fixed rows may keep its labels, but all metrics must be zero or null.
        return any(
            value and not isinstance(value, str) for row in rows for value in row
        )

    all_queries = discover_queries(
        indicators, audits, analyses, models, streaming
    ).values()
    queries_with_params = [
        query
        for query in all_queries
        if "params" in inspect.signature(query).parameters
    ]
    with ThreadPoolExecutor(8) as pool:
        results = zip(
            queries_with_params, pool.map(ignores_filter, queries_with_params)
        )
        assert [query.__name__ for query, ignored in results if ignored] == []


def test_cli_rejects_unit_filter_for_query_without_params(spark, small_dir, tmp_path):
    period_args = ["--start", "2025-01-01", "--end", "2025-12-31"]
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    assert (
        main(["query", "regime_fill", *period_args, *path_args, "--sigla", "CENTRAL"])
        == 2
    )
    assert not list(tmp_path.iterdir())
