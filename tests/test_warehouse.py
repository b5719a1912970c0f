"""Bucketed catalog tables give the same results with fewer shuffles."""

import pytest

from plangauge import Tables
from plangauge.indicators import evaluation, hours
from plangauge.jobs.warehouse import publish_tables
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows, get_physical_plan

LINKS_TABLE = "planos_trabalhos_entregas"


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}'")
    return tmp_path.name


def test_bucketing_avoids_shuffling_links_and_evaluations(
    tight_broadcast, medium_dir, database
):
    unbucketed = Tables.read(tight_broadcast, medium_dir)
    bucketed = publish_tables(unbucketed, database, buckets=8)
    assert_same_rows(bucketed.evaluations.collect(), unbucketed.evaluations.collect())
    shuffle_by_query = {
        hours.planned_hours: "hashpartitioning(plano_trabalho_id",
        evaluation.mean_grades: "hashpartitioning(plano_trabalho_consolidacao_id",
    }
    for query, shuffle in shuffle_by_query.items():
        unbucketed_df = query(unbucketed, DEFAULT_PARAMS)
        bucketed_df = query(bucketed, DEFAULT_PARAMS)
        assert shuffle in get_physical_plan(
            unbucketed_df
        ) and shuffle not in get_physical_plan(bucketed_df)
        assert_same_rows(bucketed_df.collect(), unbucketed_df.collect())


def test_table_with_skewed_key_is_not_bucketed(spark, odd_dir, database):
    publish_tables(
        Tables.read(spark, odd_dir), database, buckets=8, names=[LINKS_TABLE]
    )
    assert not any(
        column.isBucket
        for column in spark.catalog.listColumns(f"{database}.{LINKS_TABLE}")
    )
