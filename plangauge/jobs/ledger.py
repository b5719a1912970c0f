"""Append-only change log of each period's published metrics and their revisions.

Plans and evaluations arrive months late, so metrics keep changing after a period closes. An
*edition* computes all indicators for a set of periods in a single pass and stores only the diff
against the previous state. Stored editions are immutable, so any of them can be reconstructed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from plangauge.indicators.catalog import INDICATORS, REGIME_SHARE
from plangauge.jobs.report import all_headlines
from plangauge.operators.periods import with_period_label, with_periods
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params, Period
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store, Version
from plangauge.sources.tables import Tables

ADDED = "Incluido"
CHANGED = "Alterado"
WITHDRAWN = "Retirado"

_EDITION = "edicao"
_SERIES_KEYS = ("indicador", *UNIT_COLUMNS, "item")
_KEY_COLUMNS = ("periodo", *_SERIES_KEYS)

# Other indicators only display the minimum unit name per acronym, so a rename is not a revision.
_INDICATORS_KEYED_BY_UNIT_NAME = [
    indicator.name for indicator in INDICATORS if "unidade_nome" in indicator.order
]


def publish_edition(
    store: Store, tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Publish the periods' metrics as the next edition and return its change records.

    Each record has the 1-based ``edicao``, the metric key (``periodo, indicador, unidade_sigla,
    unidade_nome, item``), the change type ``mudanca``, and the old and new ``valor`` and
    ``classe``. Other periods, and units outside the unit filter, are unchanged. Raises
    ``ValueError`` if a period was published with different dates or settings, since every metric
    would appear revised.
    """
    run_params = with_periods(params, periods)
    labels = [period.label for period in periods]
    with store.change() as transaction:
        transaction.notes["terms"] = _merge_period_settings(
            transaction, params, periods
        )
        history = [
            _filter_to_run_scope(df, params)
            for df in _read_changes(transaction, labels)
        ]
        transaction.notes["editions"] = [*_get_edition_periods(transaction), labels]
        edition = len(_get_edition_periods(transaction))
        with all_headlines(tables, run_params) as metrics:
            unit_name = when(
                col("indicador").isin(_INDICATORS_KEYED_BY_UNIT_NAME),
                col("unidade_nome"),
            )
            edition_columns = {
                "unidade_nome": unit_name,
                _EDITION: lit(edition),
                "mudanca": lit(ADDED),
            }
            current = with_period_label(metrics, periods).withColumns(edition_columns)
            changes = (
                _detect_changes(union_by_name([current, *history]), edition)
                if history
                else _mark_as_inserts(current)
            )
            transaction.replace(_table(edition), changes)
    return store.latest().read(_table(edition))


def read_published_metrics(
    store: Store, edition: int | None = None, labels: Collection[str] | None = None
) -> DataFrame:
    """Read the metrics as of an edition (default: latest) for the given periods (default: all).

    Each row has the ``edicao`` that last changed it. Only editions covering those periods are read.
    """
    changes = _read_changes(store.latest(), labels, up_to=edition)
    if not changes:
        raise SourceError(f"no such figures have been published in {store.root}")
    latest_states = (
        union_by_name(changes)
        .groupBy(*_KEY_COLUMNS)
        .agg(_latest_state_where(lit(True)).alias("last"))
    )
    active_metrics = latest_states.filter(col("last.mudanca") != WITHDRAWN)
    return active_metrics.select(
        *_KEY_COLUMNS, "last.valor", "last.classe", f"last.{_EDITION}"
    )


def summarize_revisions(changes: DataFrame) -> DataFrame:
    """Count added, changed, withdrawn and reclassified metrics per period and indicator."""
    change_type = col("mudanca")
    is_reclassified = (change_type == CHANGED) & ~col("classe").eqNullSafe(
        col("classe_anterior")
    )
    return changes.groupBy("periodo", "indicador").agg(
        count_if(change_type == ADDED).alias("total_incluidos"),
        count_if(change_type == CHANGED).alias("total_alterados"),
        count_if(change_type == WITHDRAWN).alias("total_retirados"),
        count_if(is_reclassified).alias("total_reclassificados"),
    )


def _mark_as_inserts(metrics: DataFrame) -> DataFrame:
    """Build change records for previously unpublished periods, which need no diff or shuffle."""
    return metrics.selectExpr(
        _EDITION,
        *_KEY_COLUMNS,
        "mudanca",
        "double(NULL) AS valor_anterior",
        "valor",
        "string(NULL) AS classe_anterior",
        "classe",
    )


def _detect_changes(df: DataFrame, edition: int) -> DataFrame:
    """Diff an edition's metrics against the latest prior change record for each key.

    A single shuffle covers both the lookup and the comparison. Each metric has at most one row per
    edition. Partitioning by series co-locates an item's periods, so its long key compresses well
    in the shuffle. The partition count is explicit because AQE would coalesce by compressed size
    and produce partitions too large to sort in memory.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    states = (
        df.repartition(num_partitions, *_SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, "periodo")
        .agg(
            _latest_state_where(col(_EDITION) < edition).alias("old"),
            _latest_state_where(col(_EDITION) == edition).alias("new"),
        )
    )
    in_previous = col("old.mudanca") != WITHDRAWN
    in_current = isnotnull("new")
    has_changed = expr("NOT (old.valor <=> new.valor AND old.classe <=> new.classe)")
    revision_type = when(~in_current, WITHDRAWN).when(has_changed, CHANGED)
    return states.select(
        lit(edition).alias(_EDITION),
        *_KEY_COLUMNS,
        when(in_previous, revision_type).when(in_current, ADDED).alias("mudanca"),
        col("old.valor").alias("valor_anterior"),
        "new.valor",
        col("old.classe").alias("classe_anterior"),
        "new.classe",
    ).filter("mudanca IS NOT NULL")


def _latest_state_where(condition: Column) -> Column:
    state = struct(_EDITION, "mudanca", "valor", "classe")
    return max_by(state, when(condition, col(_EDITION)))


def _filter_to_run_scope(df: DataFrame, params: Params) -> DataFrame:
    """Filter to the rows this run recomputes; the overall regime share ignores the unit filter."""
    if not params.siglas:
        return df
    is_selected = col("unidade_sigla").isin(*params.siglas)
    return df.filter(is_selected | (col("indicador") == REGIME_SHARE.name))


def _merge_period_settings(
    version: Version, params: Params, periods: Sequence[Period]
) -> dict[str, dict]:
    """Merge the periods' dates and settings with those already published, raising on conflict."""
    settings_by_period = dict(version.notes.get("terms", {}))
    for period in periods:
        holidays = {
            day for day in params.extra_holidays if period.start <= day <= period.end
        }
        settings = {
            "days": [str(period.start), str(period.end)],
            "hours_per_day": f"{params.hours_per_day:.2f}",
            "include_deleted": params.include_deleted,
            "extra_holidays": sorted(map(str, holidays)),
        }
        if settings_by_period.setdefault(period.label, settings) != settings:
            raise ValueError(
                f"{period.label} was published with {settings_by_period[period.label]}"
            )
    return settings_by_period


def _read_changes(
    version: Version, labels: Collection[str] | None, up_to: int | None = None
) -> list[DataFrame]:
    """Read changes for the given periods (all if ``None``), one DataFrame per matching edition."""
    editions = _get_edition_periods(version)
    if up_to is not None and not 1 <= up_to <= len(editions):
        raise SourceError(
            f"there is no edition {up_to}; {len(editions)} have been published"
        )
    requested_labels = sorted(
        version.notes.get("terms", {}) if labels is None else labels
    )
    return [
        version.read(_table(edition)).filter(col("periodo").isin(requested_labels))
        for edition, edition_labels in enumerate(editions[:up_to], start=1)
        if not set(edition_labels).isdisjoint(requested_labels)
    ]


def _get_edition_periods(version: Version) -> list[list[str]]:
    """Return the period labels covered by each edition."""
    return version.notes.get("editions", [])


def _table(edition: int) -> str:
    return f"editions/{edition:06d}"
