"""Check built-in queries against their SQL definitions on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from plangauge.definitions import get_sql_definition
from plangauge.registry import get_builtin_queries
from tests.comparison import assert_matches_sql

QUERIES = get_builtin_queries()

# Maps each dataset fixture to the Spark session fixture that reads it.
SESSION_BY_DATASET = {
    "medium_dir": "spark",
    "odd_dir": "cluster_like",
    "empty_dir": "spark",
}

# Approximate, model-based and open-ended queries, which are tested separately.
QUERIES_WITHOUT_SQL = {
    "attainment_factors",
    "attainment_percentiles",
    "collaboration_groups",
    "completion_risk",
    "evaluator_leniency",
    "grading_styles",
    "monthly_headcount",
    "standard_regime_share",
}


def compare(name, session, folder):
    assert_matches_sql(
        QUERIES[name](session, folder), get_sql_definition(QUERIES[name]), folder
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since each uses only one or two cores."""
    items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    get_fixture = request.getfixturevalue
    with ThreadPoolExecutor(8) as pool:
        yield {
            (name, dataset): pool.submit(
                compare,
                name,
                get_fixture(SESSION_BY_DATASET[dataset]),
                get_fixture(dataset),
            )
            for name, dataset in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"attainment_factors"}))
def test_query_without_definition_accepts_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
