"""Live tables converge to their SQL definitions regardless of arrival order and job failures."""

import os
import random
import time
import uuid
from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plangauge import Tables
from plangauge.definitions import get_sql_definition
from plangauge.operators import joins
from plangauge.params import DEFAULT_PARAMS
from plangauge.runtime import workspace
from plangauge.sources.schemas import SCHEMAS, SourceError
from plangauge.sources.store import Store
from plangauge.sources.tables import table_path
from plangauge.streaming import indicators, progress, queries
from plangauge.streaming.runner import read_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sample_data import make_edge_case_tables, make_full_year_row, write_rows

ENTRIES = "planos_entregas_entregas_progressos"
LINKS = "planos_trabalhos_entregas"
SOURCE_TABLE_BY_QUERY = {
    queries.live_unit_grades: "avaliacoes",
    queries.live_delivery_hours: LINKS,
    queries.live_latest_progress: ENTRIES,
    queries.live_monthly_reports: ENTRIES,
}


class FileStreamSimulator:
    """A data directory whose streaming source table starts empty and grows one file at a time."""

    def __init__(self, data_dir, source_table, static_tables):
        self.folder = str(data_dir)
        self._streamed = source_table
        self._inbox = data_dir / f"{source_table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in set(SCHEMAS) - {source_table}:
            write_rows(data_dir / f"{name}.parquet", name, static_tables.get(name, []))

    def add(self, rows):
        """Add a file with an mtime a month before the previous file's, to simulate late arrival."""
        file_index = len(list(self._inbox.iterdir()))
        staging_path = self._inbox / "_arriving"
        mtime = time.time() - file_index * 30 * 86400
        write_rows(staging_path, self._streamed, rows)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self._inbox / f"{file_index}.parquet")


def make_enlarged_tables(data_dir):
    """Load the tables and pad them so that even their ids exceed a low broadcast threshold."""
    tables = {
        name: pq.read_table(table_path(data_dir, name)).to_pylist() for name in SCHEMAS
    }
    delivery_plan_id = tables["planos_entregas"][0]["id"]
    for row_id in (str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(4000)):
        tables["planos_trabalhos"].append(make_full_year_row(id=row_id))
        tables["planos_trabalhos_consolidacoes"].append(
            {"id": row_id, "plano_trabalho_id": row_id}
        )
        tables["planos_entregas_entregas"].append(
            {"id": row_id, "plano_entrega_id": delivery_plan_id}
        )
    return tables


@pytest.mark.parametrize(
    "query", SOURCE_TABLE_BY_QUERY, ids=lambda query: query.__name__
)
def test_matches_sql_after_out_of_order_rows_restarts_and_batch_replay(
    spark, tmp_path, query
):
    tables = make_edge_case_tables(seed=3)
    rows = tables[SOURCE_TABLE_BY_QUERY[query]]
    random.Random(9).shuffle(rows)
    source = FileStreamSimulator(
        tmp_path / "data", SOURCE_TABLE_BY_QUERY[query], tables
    )
    output = tmp_path / "live"

    source.add(rows[:300])
    query(spark, source.folder, output=str(output))
    source.add(rows[300:700])
    query(spark, source.folder, output=str(output))
    # Simulate a crash after the second batch was stored but before Spark checkpointed its commit.
    for commit_file in ("1", ".1.crc"):
        (output / "_checkpoint" / "commits" / commit_file).unlink()
    source.add(rows[700:])
    result = query(spark, source.folder, output=str(output))

    assert_matches_sql(result, get_sql_definition(query), source.folder)
    assert Store(spark, str(output)).latest().number == 3


@pytest.mark.parametrize(
    "query", SOURCE_TABLE_BY_QUERY, ids=lambda query: query.__name__
)
def test_small_batches_fetch_only_matching_rows(
    tight_broadcast, medium_dir, tmp_path, query
):
    tables = make_enlarged_tables(medium_dir)
    rows = tables[SOURCE_TABLE_BY_QUERY[query]]
    source = FileStreamSimulator(
        tmp_path / "data", SOURCE_TABLE_BY_QUERY[query], tables
    )
    with mock.patch.object(
        joins, "materialize", wraps=joins.materialize
    ) as materialize_spy:
        for batch in (rows[:80:2], rows[1:80:2]):
            source.add(batch)
            result = query(
                tight_broadcast, source.folder, output=str(tmp_path / "live")
            )
    assert materialize_spy.call_count >= 2
    assert_matches_sql(result, get_sql_definition(query), source.folder)


def test_staging_files_are_cleaned_up_after_many_batches(
    tight_broadcast, medium_dir, tmp_path, monkeypatch
):
    tables = make_enlarged_tables(medium_dir)
    source = FileStreamSimulator(tmp_path / "data", LINKS, tables)
    for batch_index in range(20):
        source.add(tables[LINKS][batch_index:100:20])
    stream = read_stream(tight_broadcast, source.folder, LINKS, files_per_batch=1)
    static_tables = Tables.read(tight_broadcast, source.folder)
    store = Store(tight_broadcast, str(tmp_path / "live"))
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    with mock.patch.object(
        joins, "materialize", wraps=joins.materialize
    ) as materialize_spy:
        result = indicators.live_delivery_hours(
            stream, static_tables, DEFAULT_PARAMS
        ).catch_up(store)
    assert materialize_spy.call_count >= 20 and not list(shared_dir.iterdir())
    definition = get_sql_definition(queries.live_delivery_hours)
    assert_matches_sql(result.drop("esforco"), definition, source.folder)


def test_version_expiry_preserves_running_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plangauge.sources.store.MAX_PENDING_CHANGES", 1)
    source = FileStreamSimulator(
        tmp_path / "data", LINKS, {"planos_trabalhos": [make_full_year_row(id="pt")]}
    )
    for _ in range(5):
        source.add([{"plano_trabalho_id": "pt", "plano_entrega_entrega_id": "d"}])
    stream = read_stream(spark, source.folder, LINKS, files_per_batch=1)
    table = indicators.live_delivery_hours(
        stream, Tables.read(spark, source.folder), DEFAULT_PARAMS
    )
    result = table.catch_up(Store(spark, str(tmp_path / "live"), keep_versions=1))
    assert result.first().total_vinculos == 5
    assert len(list((tmp_path / "live").glob("v*"))) <= 2


def test_failed_batch_is_applied_exactly_once_on_retry(spark, tmp_path):
    plan = {"id": "pt", "data_inicio": "2025-01-02", "data_fim": "2025-01-02"}
    source = FileStreamSimulator(tmp_path / "data", LINKS, {"planos_trabalhos": [plan]})
    link = {
        "plano_trabalho_id": "pt",
        "plano_entrega_entrega_id": "d",
        "forca_trabalho": 0.05,
    }
    for _ in range(3):
        source.add([link])
    stream = read_stream(spark, source.folder, LINKS, files_per_batch=1)
    table = indicators.live_delivery_hours(
        stream, Tables.read(spark, source.folder), DEFAULT_PARAMS
    )
    store = Store(spark, str(tmp_path / "live"))

    def fail_on_second_batch(batch_df, plans, draft):
        table.apply(batch_df, plans, draft)
        if draft.number == 2:
            raise OSError("executor lost")

    with pytest.raises(StreamingQueryException, match="executor lost"):
        replace(table, apply=fail_on_second_batch).catch_up(store)
    metric_cols = ("total_vinculos", "total_horas")
    assert_same_rows(
        store.latest().read(table.name).select(*metric_cols).collect(), [(1, 0.0)]
    )
    # Each link has 0.004 hours, so the total only reaches 0.01 if it is summed before rounding.
    assert_same_rows(table.catch_up(store).select(*metric_cols).collect(), [(3, 0.01)])


def test_missing_source_column_error_includes_column_name(spark, small_dir, tmp_path):
    links = pq.read_table(table_path(small_dir, LINKS)).drop_columns("forca_trabalho")
    pq.write_table(links, table_path(str(tmp_path), LINKS))
    with pytest.raises(SourceError, match="forca_trabalho is missing"):
        read_stream(spark, str(tmp_path), LINKS)


def test_rejects_restart_with_different_params(spark, small_dir, tmp_path):
    queries.live_delivery_hours(spark, small_dir, DEFAULT_PARAMS, str(tmp_path))
    changed_params = replace(DEFAULT_PARAMS, hours_per_day=6)
    with pytest.raises(ValueError, match="use another output"):
        queries.live_delivery_hours(spark, small_dir, changed_params, str(tmp_path))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    source = FileStreamSimulator(tmp_path / "data", ENTRIES, {})
    store = Store(spark, str(tmp_path / "live"))
    stream = read_stream(spark, source.folder, ENTRIES)
    table = progress.live_monthly_reports(stream, Tables.read(spark, source.folder))
    with table.running(store, every="100 milliseconds") as streaming_query:
        for ids, expected_total in (("ab", 2), ("bc", 3)):
            source.add(
                [{"id": row_id, "data_progresso": "2025-03-01"} for row_id in ids]
            )
            streaming_query.processAllAvailable()
            assert (
                store.latest().read(table.name).first().total_registros
                == expected_total
            )
    assert not streaming_query.isActive


def test_static_tables_are_read_once_per_stream_start(spark, tmp_path):
    static_tables = {
        "unidades": [{"id": "u", "sigla": "A"}],
        "planos_entregas": [{"id": "pe", "unidade_id": "u"}],
        "planos_entregas_entregas": [{"id": "d", "plano_entrega_id": "pe"}],
    }
    source = FileStreamSimulator(tmp_path / "data", ENTRIES, static_tables)
    stream = read_stream(spark, source.folder, ENTRIES)
    table = progress.live_monthly_reports(stream, Tables.read(spark, source.folder))
    store = Store(spark, str(tmp_path / "live"))
    entry = {"plano_entrega_entrega_id": "d", "data_progresso": "2025-03-01"}
    with table.running(store, every="100 milliseconds") as streaming_query:
        for row_id in "ab":
            source.add([{"id": row_id, **entry}])
            streaming_query.processAllAvailable()
            for name in static_tables:
                write_rows(tmp_path / "data" / f"{name}.parquet", name, [])
    totals_df = (
        store.latest().read(table.name).select("unidade_sigla", "total_registros")
    )
    assert_same_rows(totals_df.collect(), [("A", 2)])


def test_late_entries_do_not_overwrite_and_invalid_entries_are_quarantined(
    spark, tmp_path
):
    delivery = make_full_year_row(id="d", progresso_esperado=10)
    source = FileStreamSimulator(
        tmp_path / "data", ENTRIES, {"planos_entregas_entregas": [delivery]}
    )
    output = str(tmp_path / "live")
    assert queries.live_latest_progress(spark, source.folder, output).collect() == []

    progress_fields = {"data_progresso": "2025-03-01", "progresso_realizado": 10}
    valid_row = {"plano_entrega_entrega_id": "d", **progress_fields}
    invalid_rows = [
        {**valid_row, "id": "sem_data", "data_progresso": None},
        {**valid_row, "id": "sem_valor", "progresso_realizado": None},
        {**valid_row, "id": "sem_entrega", "plano_entrega_entrega_id": None},
        {**valid_row, "id": "entrega_desconhecida", "plano_entrega_entrega_id": "?"},
    ]
    late_row = {
        **valid_row,
        "id": "older",
        "data_progresso": "2025-02-01",
        "progresso_realizado": 1,
    }
    deleted_row = {"id": "deleted", "deleted_at": "2025-04-01"}
    for batch in (
        [{**valid_row, "id": "newest"}, *invalid_rows, *invalid_rows],
        [late_row, deleted_row, *invalid_rows],
    ):
        source.add(batch)
        latest_df = queries.live_latest_progress(spark, source.folder, output)
        assert_same_rows(
            latest_df.select("id_progresso", "concluida").collect(), [("newest", True)]
        )
    quarantine_df = Store(spark, output).latest().read(progress.QUARANTINE_TABLE)
    reasons = quarantine_df.select("id_progresso", "motivo").collect()
    assert_same_rows(reasons, [(row["id"], row["id"]) for row in invalid_rows])
