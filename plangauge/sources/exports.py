"""Result exports: CSV for manual review and spreadsheets, Parquet for downstream processing."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from plangauge.params import Params
from plangauge.runtime.workspace import new_temp_path
from plangauge.sources.store import Store, Version


def export(
    results: Mapping[str, DataFrame],
    params: Params,
    output_dir: str | None,
    file_format: str = "csv",
    unfiltered: Collection[str] = (),
) -> Version:
    """Write the results, by default as UTF-8 CSV with a header, and publish them atomically.

    The exports go to a new version directory under ``output_dir``, or under a new path in the
    shared directory if none is given. The manifest records the parameters used for each result.
    A failed run publishes nothing, so it is safe to retry. Use the returned version to read the
    exports back. Results listed in ``unfiltered`` cover all units, regardless of ``params``.
    """
    spark = next(iter(results.values())).sparkSession
    with Store(spark, output_dir or new_temp_path(spark, "exports")).change() as draft:
        draft.replace_all(results, file_format)
        for name in results:
            draft.notes[name] = asdict(
                replace(params, siglas=()) if name in unfiltered else params
            )
    return draft
