"""Distribution of the library to executors, so Python tasks can import it without an install."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from plangauge.runtime.filesystem import FileSystem
from plangauge.runtime.workspace import new_temp_path

_PACKAGE_DIR = Path(__file__).absolute().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python tasks. Repeat calls on a SparkContext are no-ops.

    If the library runs from an archive, ``--py-files`` has already distributed it to the executors.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        if sc.master.partition("[")[0] == "local":
            python_paths = str(_PACKAGE_DIR.parent), sc.environment.get("PYTHONPATH")
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        else:
            sc.addPyFile(_write_archive(spark))
        _shipped_contexts.add(sc)


def _write_archive(spark: SparkSession) -> str:
    """Zip the package into the shared directory and return the archive's path.

    The archive must remain there for the lifetime of the SparkContext.
    """
    buffer = io.BytesIO()
    path = f"{new_temp_path(spark, _PACKAGE_DIR.name)}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    FileSystem(spark, path).create(path, buffer.getvalue())
    return path
