"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest
from tokenizers import Tokenizer

from plangauge.definitions import get_sql_definition
from plangauge.llm.tokens import END_ID, default_tokenizer_path
from tests.comparison import assert_same_rows


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def assert_matches_definition(spark, medium_dir) -> Callable:
    """Return a function that asserts a built-in query matches its SQL definition."""

    def check_query(query: Callable) -> None:
        with duckdb.connect() as connection:
            for name in ("documents", "pages"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
                )
            expected = connection.sql(get_sql_definition(query))
            result_df = query(spark, medium_dir)
            assert result_df.columns == expected.columns
            assert_same_rows(result_df.collect(), expected.fetchall())

    return check_query
