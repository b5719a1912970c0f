"""Invariants between results that hold for any data, checked on generated edge-case tables."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from plangauge import Tables
from plangauge.analyses.workforce import monthly_capacity
from plangauge.audits.allocation import capacity_balance
from plangauge.audits.consistency import execution_consistency
from plangauge.audits.grading import undecoded_grades
from plangauge.indicators import catalog, evaluation, regime
from plangauge.params import DEFAULT_PARAMS
from plangauge.plans.evaluations import GRADE_COUNTS
from tests.comparison import assert_same_rows
from tests.sample_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables.read(
        spark,
        write_tables(
            tmp_path_factory.mktemp("drawn"), **make_edge_case_tables(seed=11)
        ),
    )


def sum_by_key(df, key_col, value_col):
    totals = Counter()
    for row in df.collect():
        totals[row[key_col]] += row[value_col]
    assert totals
    return totals


def test_regime_shares_sum_to_100_per_unit(tables):
    shares_df = regime.regime_share_by_unit(tables, DEFAULT_PARAMS)
    totals = sum_by_key(shares_df, "unidade_sigla", "proporcao_na_unidade_perc")
    assert all(total == pytest.approx(100, abs=0.04) for total in totals.values())


def test_score_covers_same_deliveries_as_rate_and_is_not_lower(tables):
    rows = (
        execution_consistency(tables, DEFAULT_PARAMS).filter("ciclo_i02 > 0").collect()
    )
    assert rows and all(row.ciclo_confere and row.score_confere for row in rows)


def test_undecoded_grades_account_for_evaluations_missing_from_histogram(tables):
    missing_count = expr(" - ".join(["total_avaliacoes_pt", *GRADE_COUNTS.values()]))
    histograms_df = evaluation.mean_grades(tables, DEFAULT_PARAMS).withColumn(
        "lacking", missing_count
    )
    undecoded_counts = sum_by_key(
        undecoded_grades(tables, DEFAULT_PARAMS), "unidade_sigla", "qtd_avaliacoes"
    )
    assert sum_by_key(histograms_df, "unidade_sigla", "lacking") == undecoded_counts


def test_monthly_capacity_sums_to_yearly_capacity(tables):
    monthly_df = monthly_capacity(tables, DEFAULT_PARAMS)
    yearly_df = capacity_balance(tables, DEFAULT_PARAMS)
    columns = ("unidade_sigla", "horas_disponiveis")
    assert sum_by_key(monthly_df, *columns) == sum_by_key(yearly_df, *columns)


@pytest.mark.parametrize(
    "indicator", catalog.INDICATORS, ids=lambda indicator: indicator.name
)
def test_include_deleted_treats_soft_deleted_rows_as_active(tables, indicator):
    null_timestamp = lit(None).cast("timestamp_ntz")
    restored_tables = Tables(
        lambda name: tables[name].withColumn("deleted_at", null_timestamp)
    )
    assert_same_rows(
        indicator.compute(
            tables, replace(DEFAULT_PARAMS, include_deleted=True)
        ).collect(),
        indicator.compute(restored_tables, DEFAULT_PARAMS).collect(),
    )
