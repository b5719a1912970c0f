"""Queries that incrementally update the live tables from a folder of Parquet tables.

Each call processes the data added since the last call with the same ``output``. If ``output`` is
omitted, the query starts from scratch in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plangauge.params import DEFAULT_PARAMS, Params
from plangauge.plans.evaluations import TOTAL
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.runtime.workspace import new_temp_path
from plangauge.sources.store import Store
from plangauge.sources.tables import Tables
from plangauge.streaming import indicators, progress
from plangauge.streaming.runner import LiveTable, read_stream


def live_unit_grades(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Return each unit's mean grade and inadequate/exceptional rates from the evaluation stream."""
    stream_df = read_stream(spark, data_dir, "avaliacoes")
    table = indicators.live_unit_grades(stream_df, Tables.read(spark, data_dir), params)
    return _run_catch_up(spark, table, output).select(
        *UNIT_COLUMNS,
        col(TOTAL).alias("total_avaliacoes_pt"),
        "media_nota_pt",
        "perc_inadequado",
        "perc_excepcional",
    )


def live_delivery_hours(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Return each delivery's planned hours from the stream of work plan links."""
    stream_df = read_stream(spark, data_dir, "planos_trabalhos_entregas")
    table = indicators.live_delivery_hours(
        stream_df, Tables.read(spark, data_dir), params
    )
    return _run_catch_up(spark, table, output).select(
        "id_entrega", "total_vinculos", "total_horas"
    )


def live_latest_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each delivery's latest progress from the stream of progress entries."""
    stream_df = read_stream(spark, data_dir, "planos_entregas_entregas_progressos")
    table = progress.live_latest_progress(stream_df, Tables.read(spark, data_dir))
    return _run_catch_up(spark, table, output).select(
        "id_entrega",
        "id_progresso",
        "data_progresso",
        "progresso_realizado",
        "concluida",
    )


def live_monthly_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return progress report counts per unit and month from the stream of progress entries."""
    stream_df = read_stream(spark, data_dir, "planos_entregas_entregas_progressos")
    table = progress.live_monthly_reports(stream_df, Tables.read(spark, data_dir))
    return _run_catch_up(spark, table, output)


def _run_catch_up(
    spark: SparkSession, table: LiveTable, output: str | None
) -> DataFrame:
    return table.catch_up(Store(spark, output or new_temp_path(spark, table.name)))
