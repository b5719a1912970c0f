"""Versioned table storage with atomic commits, so an interrupted job cannot corrupt a table.

Each transaction writes to a new folder ``<root>/v<number>-<token>/`` and commits by adding a small
manifest, ``<root>/_manifests/<number>.json``, that lists the folders of every table. Readers use
the latest manifest. They never see partial writes, and a rerun needs no prior cleanup. A failed
transaction removes its own folder, and a long-running job may expire the folders it wrote; nothing
else is ever deleted or overwritten. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from plangauge.operators.reshape import union_by_name
from plangauge.runtime.concurrency import map_concurrently
from plangauge.runtime.filesystem import FileSystem
from plangauge.sources.formats import FORMATS
from plangauge.sources.schemas import SourceError

# Compact the latest change sets once a table has more than this many.
MAX_PENDING_CHANGES = 8


class Version:
    """A snapshot of a store's tables, as defined by one manifest."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: Mapping[str, Any]
    ) -> None:
        self._spark = spark
        self._root = root
        self._tables = dict(manifest.get("tables", {}))
        self.number: int = manifest.get("number", 0)
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))

    @property
    def names(self) -> list[str]:
        """The sorted names of the tables in this version."""
        return sorted(self._tables)

    def manifest(self) -> dict[str, Any]:
        """Return the manifest for this version."""
        return {"number": self.number, "notes": self.notes, "tables": self._tables}

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders: its base data, then its change sets, oldest first."""
        return [f"{self._root}/{folder}" for folder in self._entry(name)["folders"]]

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the latest change for each key."""
        return self._read_from(name, 0)

    def _read_from(self, name: str, first: int) -> DataFrame:
        entry = self._entry(name)
        schema = self.schema(name)
        read = FORMATS[entry["format"]].read
        base_df, *change_dfs = (
            read(self._spark, path, schema) for path in self.folders(name)[first:]
        )
        return (
            _apply_changes(base_df, change_dfs, entry["key"]) if change_dfs else base_df
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise SourceError(f"table {name} is missing from {self._root}")
        return self._tables[name]


class Draft(Version):
    """An uncommitted version, visible only to its writer."""

    def __init__(self, spark: SparkSession, root: str, previous: Version) -> None:
        super().__init__(spark, root, previous.manifest())
        self.number += 1
        self.folder = f"v{self.number:08d}-{uuid.uuid4().hex[:8]}"
        self._writes: Counter[str] = Counter()

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace the entire contents of a table with ``df``."""
        self._tables[name] = self._write(name, df, file_format)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace several tables, writing them concurrently."""
        map_concurrently(
            self._spark,
            lambda name: self.replace(name, tables[name], file_format),
            tables,
        )

    def upsert(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> None:
        """Insert or update rows by a key that must be non-null and unique in ``changes_df``.

        Only the changes are written, so the cost scales with their size rather than the table's.
        They may add new columns, which are null in all other rows.
        """
        entry = self._tables.get(name)
        if entry is None:
            self.replace(name, changes_df)
        elif missing_columns := set(self.schema(name).names) - set(changes_df.columns):
            raise SourceError(
                f"the changes to {name} lack {', '.join(sorted(missing_columns))}"
            )
        else:
            new_entry = self._write(name, changes_df, entry["format"])
            folders = entry["folders"] + new_entry["folders"]
            self._tables[name] = {**new_entry, "key": list(key), "folders": folders}
            if len(folders) - 1 > MAX_PENDING_CHANGES:
                self._merge_newest(name)

    def _merge_newest(self, name: str) -> None:
        """Compact from the oldest folder that is at most twice the size of all newer ones combined.

        Falls back to the last two folders. A large table is never rewritten for small changes.
        """
        entry = self._tables[name]
        fs = FileSystem(self._spark, self._root)
        sizes = [fs.size(folder) for folder in self.folders(name)]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])
        )
        first = next(candidates, len(sizes) - 2)
        compacted = self._write(name, self._read_from(name, first), entry["format"])
        self._tables[name] = {
            **entry,
            "folders": entry["folders"][:first] + compacted["folders"],
        }

    def _write(self, name: str, df: DataFrame, file_format: str) -> dict[str, Any]:
        self._writes[name] += 1
        suffix = f"-{self._writes[name]}" if self._writes[name] > 1 else ""
        folder = f"{self.folder}/{name}{suffix}.{file_format}"
        FORMATS[file_format].write(df, f"{self._root}/{folder}")
        return {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [folder],
        }


class Store:
    """A folder of versioned tables.

    With ``keep_versions``, a folder written by this instance is deleted once none of the latest
    ``keep_versions`` versions references it, so a reader must finish within that many commits.
    Folders written by other runs are retained.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least one version must be kept")
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._known = 0
        self._keep_versions = keep_versions
        self._last_listed: dict[str, int] = {}

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version if there is none.

        Avoids a directory listing. Manifests are numbered consecutively, so this runs an exponential
        search from the last one seen: one probe if there is no newer one, O(log n) otherwise.
        """
        step = 1
        while step:
            found = self._files.exists(self._manifest_path(self._known + step))
            self._known += step if found else 0
            step = 2 * step if found else step // 2
        manifest = (
            self._files.read_text(self._manifest_path(self._known))
            if self._known
            else "{}"
        )
        return Version(self.spark, self.root, json.loads(manifest))

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it only if the block exits without error."""
        previous = self.latest()
        draft = Draft(self.spark, self.root, previous)
        folder = f"{self.root}/{draft.folder}"
        with self._files.fresh_folder(folder, keep=True):
            yield draft
            if self.latest().number != previous.number:
                raise RuntimeError(
                    f"another job changed {self.root} in the meantime; run again"
                )
        manifest = json.dumps(draft.manifest(), default=str)
        self._files.create_text(self._manifest_path(draft.number), manifest)
        if self._keep_versions:
            self._last_listed[folder] = draft.number
            self._expire(draft, up_to=draft.number - self._keep_versions)

    def _expire(self, latest: Version, up_to: int) -> None:
        """Delete folders written by this instance that no version after ``up_to`` references."""
        referenced = {
            path.rpartition("/")[0]
            for name in latest.names
            for path in latest.folders(name)
        }
        for folder, number in list(self._last_listed.items()):
            if folder in referenced:
                self._last_listed[folder] = latest.number
            elif number <= up_to:
                self._files.remove_own(folder)
                del self._last_listed[folder]

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:08d}.json"


def _apply_changes(
    base_df: DataFrame, change_dfs: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Apply change sets, oldest first. Each window partition has at most one row per change set."""
    all_changes_df = union_by_name(
        df.withColumn("_set", lit(i)) for i, df in enumerate(change_dfs)
    )
    latest_df = all_changes_df
    if len(change_dfs) > 1:
        recency_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("_set")))
        latest_df = all_changes_df.withColumn("_age", recency_rank).filter(
            col("_age") == 1
        )
    unchanged_df = base_df.join(all_changes_df, list(key), "left_anti")
    return union_by_name([unchanged_df, latest_df]).select(change_dfs[-1].columns)
