"""Working directories on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plangauge.runtime.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stages_folder: ContextVar[str | None] = ContextVar("stages_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plangauge-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = new_temp_path(spark, purpose)
    with FileSystem(spark, path).fresh_folder(path, keep=False):
        yield path


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[str]:
    """Delete all data materialized in the block on exit. Results must be written before then."""
    with scratch_folder(spark, "stages") as path:
        token = _stages_folder.set(path)
        try:
            yield path
        finally:
            _stages_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as that action completes.

    Otherwise they stay on the executors' disks until the next garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and it gives the planner
    accurate size statistics for deciding whether to broadcast the result.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(rows, _new_stage_path(rows.sparkSession), options)


def materialize_and_clean_up(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate data and shuffle files."""
    path = _new_stage_path(spark)
    with temporary_stages(spark), releasing_shuffles(spark):
        return _write_and_read_back(build(), path, options)


def materialize_partitioned(rows: DataFrame, flag_column: str) -> dict[bool, DataFrame]:
    """Materialize partitioned by a boolean column; return one DataFrame per non-empty partition."""
    spark = rows.sparkSession
    path = _new_stage_path(spark)
    rows.write.partitionBy(flag_column).parquet(path)
    fs = FileSystem(spark, path)
    reader = spark.read.schema(rows.schema).option("basePath", path)
    partition_dirs = {
        True: f"{path}/{flag_column}=true",
        False: f"{path}/{flag_column}=false",
    }
    return {
        value: reader.parquet(subdir)
        for value, subdir in partition_dirs.items()
        if fs.exists(subdir)
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, path: str, options: Mapping[str, str] | None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_stage_path(spark: SparkSession) -> str:
    return f"{_stages_folder.get() or shared_folder(spark)}/stage-{uuid.uuid4().hex}"
