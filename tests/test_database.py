"""Tests for JDBC extraction, using a Derby database embedded in the Spark JVM."""

import pytest

from plangauge import Tables
from plangauge.cli import main
from plangauge.sources.store import Store

TABLE_NAMES = ["unidades", "planos_entregas_entregas", "tipos_avaliacoes_notas"]


def append(url, table_name, df):
    uppercase_df = df.toDF(*map(str.upper, df.columns))
    uppercase_df.write.option("createTableColumnTypes", "ID VARCHAR(64)").jdbc(
        url, table_name, mode="append"
    )


@pytest.fixture
def source(spark, small_dir):
    return Tables.read(spark, small_dir)


@pytest.fixture
def url(spark, source, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    for table_name in TABLE_NAMES:
        append(url, table_name, source[table_name])
    return url


def test_cli_extracts_selected_tables(spark, url, tmp_path):
    output_dir = str(tmp_path / "store")
    assert (
        main(["extract", "--url", url, "--tables", "unidades", "--output", output_dir])
        == 0
    )
    assert Store(spark, output_dir).latest().names == ["unidades"]
