"""Stored tables and CSV exports: exact round trips, and atomic commits when a job is interrupted."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from plangauge.runtime.filesystem import FileSystem
from plangauge.runtime.workspace import shared_folder
from plangauge.sources import store as store_module
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Draft, Store
from tests.comparison import assert_same_rows
from tests.sample_data import EDGE_CASE_STRINGS


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def read_as_dict(store, name="t"):
    rows = store.latest().read(name).select("key", "value").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_csv_round_trips_strings_with_spark_and_stdlib_readers(spark, store):
    rng = random.Random(7)
    random_texts = (
        "".join(rng.choices(EDGE_CASE_STRINGS[:-1], k=3)) for _ in range(2000)
    )
    texts = [None, *EDGE_CASE_STRINGS, *random_texts]
    rows = [(None, None), *zip(texts, reversed(texts))]
    with store.change() as draft:
        draft.replace("t", spark.createDataFrame(rows, "a string, b string"), "csv")
    assert_same_rows(store.latest().read("t").collect(), rows)

    parsed = []
    for part_path in sorted(Path(store.latest().folders("t")[0]).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *body = csv.reader(csv_file)
        assert header == ["a", "b"]
        parsed += body
    assert parsed == [[text or "" for text in row] for row in rows]


def test_csv_round_trips_numbers_and_timestamps_exactly(cluster_like, tmp_path):
    # This time falls in a daylight saving gap in the session time zone.
    dst_gap_timestamp = datetime(2025, 9, 7, 0, 30, 0, 123456)
    rows = [
        (12345678.9, Decimal("-0.01"), date(2025, 9, 7), dst_gap_timestamp, True),
        (None,) * 5,
    ]
    schema = "a double, b decimal(5,2), c date, d timestamp_ntz, e boolean"
    with Store(cluster_like, str(tmp_path)).change() as draft:
        draft.replace("t", cluster_like.createDataFrame(rows, schema), "csv")
    assert_same_rows(draft.read("t").collect(), rows)


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, store):
    with store.change() as draft:
        draft.replace_all(
            {"t": make_key_value_df(spark, a=1), "other": make_key_value_df(spark, z=0)}
        )
    with pytest.raises(InterruptedError), store.change() as draft:
        draft.replace("t", make_key_value_df(spark, a=2))
        raise InterruptedError
    assert read_as_dict(store) == {"a": 1}
    assert len(list(Path(store.root).glob("v*"))) == 1

    # Simulate a killed job, which cannot clean up its uncommitted files.
    Draft(spark, store.root, store.latest()).replace("t", make_key_value_df(spark, a=3))
    assert read_as_dict(store) == {"a": 1}
    with store.change() as draft:
        draft.replace("t", make_key_value_df(spark, a=2))
    assert (read_as_dict(store), read_as_dict(store, "other")) == ({"a": 2}, {"z": 0})


def test_upsert_keeps_latest_value_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    expected = {}
    for step in range(5):
        updates = {"always": step, f"k{step % 3}": None if step == 3 else step}
        expected.update(updates)
        with store.change() as draft:
            draft.upsert("t", make_key_value_df(spark, **updates), ["key"])
        assert read_as_dict(store) == expected
        assert len(store.latest().folders("t")) == step % 3 + 1


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    with store.change() as draft:
        draft.replace(
            "t", spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value")
        )
        (base_dir,) = draft.folders("t")
        for step in range(5):
            draft.upsert("t", make_key_value_df(spark, always=step), ["key"])
            assert draft.folders("t")[0] == base_dir and len(draft.folders("t")) <= 3
    assert read_as_dict(store)["always"] == 4


def test_latest_version_lookup_needs_few_existence_checks(spark, store):
    for _ in range(70):
        with store.change():
            pass
    reopened_store = Store(spark, store.root)
    for max_calls in (25, 1):
        with mock.patch.object(
            reopened_store._files, "exists", wraps=reopened_store._files.exists
        ) as exists_spy:
            assert reopened_store.latest().number == 70
        assert exists_spy.call_count <= max_calls


def test_upsert_rejects_missing_columns(spark, store):
    with pytest.raises(SourceError, match="lack value"), store.change() as draft:
        draft.replace("t", make_key_value_df(spark, a=1))
        draft.upsert("t", make_key_value_df(spark, a=2).drop("value"), ["key"])


def test_concurrent_write_conflict_raises_instead_of_losing_update(spark, store):
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.change() as stale_draft:
        stale_draft.replace("t", make_key_value_df(spark, a=1))
        with store.change() as concurrent_draft:
            concurrent_draft.replace("t", make_key_value_df(spark, a=2))
    assert read_as_dict(store) == {"a": 2}


def test_existing_directory_is_never_used_as_scratch_space(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError), fs.fresh_folder(str(tmp_path), keep=False):
        pass
    assert tmp_path.exists()


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(SourceError, match="table t is missing"):
        store.latest().read("t")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def versions_on_disk(store):
    return sorted(
        int(version_dir.name[1:9]) for version_dir in Path(store.root).glob("v*")
    )


def test_expiry_retains_versions_that_are_recent_referenced_or_from_other_runs(
    spark, store
):
    with store.change() as draft:
        draft.replace("t", spark.range(1))
    expiring_store = Store(spark, store.root, keep_versions=2)
    for name, row_count in (("lasting", 2), ("t", 3), ("t", 4), ("t", 5), ("t", 6)):
        with expiring_store.change() as draft:
            draft.replace(name, spark.range(row_count))
    assert versions_on_disk(store) == [1, 2, 5, 6]
    assert [store.latest().read(name).count() for name in ("lasting", "t")] == [2, 6]


def test_preexisting_directory_is_never_removed(spark, tmp_path):
    with pytest.raises(PermissionError, match="not made by this run"):
        FileSystem(spark, str(tmp_path)).remove_own(str(tmp_path))
    assert tmp_path.exists()
