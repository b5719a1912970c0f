"""Export the official indicators as a full report, a period comparison or a single indicator."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, explode, lit, when

from plangauge.indicators.catalog import (
    INDICATORS,
    REGIME_SHARE,
    Indicator,
    find_indicator,
)
from plangauge.operators.periods import POSITION, with_period_label, with_periods
from plangauge.operators.reshape import create_single_row_df, union_by_name
from plangauge.params import Params, Period
from plangauge.plans.scope import (
    UNIT_COLUMNS,
    restrict_to_selected_units,
    without_unit_filter,
)
from plangauge.plans.work import get_unit_links
from plangauge.runtime.concurrency import map_concurrently
from plangauge.runtime.workspace import cached, temporary_stages
from plangauge.sources.exports import export
from plangauge.sources.schemas import SNAPSHOT_TABLES
from plangauge.sources.store import Version
from plangauge.sources.tables import Tables

REPORT_TABLES = tuple(name for name in SNAPSHOT_TABLES if name != "tipos_avaliacoes")
BY_PERIOD_TABLE = "indicators_by_period"


def export_indicators(
    indicators: Sequence[Indicator],
    tables: Tables,
    params: Params,
    output: str | None,
    audits: Mapping[str, DataFrame] | None = None,
) -> Version:
    """Export indicators, each in its own sort order, together with any audits.

    Summaries shared by several indicators are cached for the run, so they are computed only once.
    The audits and the organisation's regime share always cover all units, to serve as a baseline.
    """
    with _prepare_indicators(indicators, Indicator.ordered, tables, params) as results:
        unfiltered = [REGIME_SHARE.name, *(audits or {})]
        return export(
            {**results, **(audits or {})}, params, output, unfiltered=unfiltered
        )


def full_report(tables: Tables, params: Params, output: str | None = None) -> DataFrame:
    """Export all thirteen result sets and return the row and distinct sigla counts of each."""
    return _summarize_exports(export_indicators(INDICATORS, tables, params, output))


def compare_periods(
    tables: Tables, params: Params, periods: Sequence[Period], output: str | None = None
) -> DataFrame:
    """Export the headline metric of every indicator row for each period, as one CSV table.

    Periods are independent and may overlap: each gives the same rows as a single-period run.
    The tables are scanned and joined as for a single report, regardless of the number of periods.

    Returns the exported ``periodo, indicador, unidade_sigla, unidade_nome, item, valor, classe``.
    Within each item, periods appear in the order given.
    """
    period_params = with_periods(params, periods)
    with all_headlines(tables, period_params) as headlines:
        df = headlines.orderBy("indicador", *UNIT_COLUMNS, "item", POSITION)
        return export(
            {BY_PERIOD_TABLE: with_period_label(df, periods)}, period_params, output
        ).read(BY_PERIOD_TABLE)


@contextmanager
def all_headlines(tables: Tables, params: Params) -> Iterator[DataFrame]:
    """Yield the union of all indicators' ``headlines``. Write it inside the ``with`` block.

    The workload and hours indicators share one cached join of links to plans.
    """
    links_cache = cached(get_unit_links(tables, params))
    with links_cache, _prepare_indicators(
        INDICATORS, Indicator.headlines, tables, params
    ) as results:
        yield union_by_name(results.values())


def answer_request(
    tables: Tables,
    params: Params,
    indicator: str,
    output: str | None = None,
    *,
    periods: Sequence[Period] = (),
    file_format: str = "csv",
) -> DataFrame:
    """Export one indicator, given by code or name, for the period and siglas in ``params``.

    If ``periods`` is given, the export compares those periods instead. Returns the exported rows.
    An unknown sigla matches no rows; an unknown indicator raises an error.
    """
    selected = find_indicator(indicator)
    if selected is REGIME_SHARE and params.siglas:
        raise ValueError(
            f"{selected.name} covers the whole organisation; ask for {selected.code}"
        )
    with temporary_stages(tables.units.sparkSession):
        filtered = restrict_to_selected_units(tables, params)
        df = (
            selected.by_period(filtered, params, periods)
            if periods
            else selected.ordered(filtered, params)
        )
        return export({selected.name: df}, params, output, file_format).read(
            selected.name
        )


@contextmanager
def _prepare_indicators(
    indicators: Sequence[Indicator],
    shape: Callable[[Indicator, Tables, Params], DataFrame],
    tables: Tables,
    params: Params,
) -> Iterator[dict[str, DataFrame]]:
    """Apply ``shape`` to each indicator and yield the results by name, caching shared summaries."""

    def build_result(indicator: Indicator) -> tuple[str, DataFrame]:
        indicator_params = (
            without_unit_filter(params) if indicator is REGIME_SHARE else params
        )
        return indicator.name, shape(indicator, tables, indicator_params)

    basis_counts = Counter(
        indicator.basis for indicator in indicators if indicator.basis
    )
    with ExitStack() as caches:
        for basis in (basis for basis, count in basis_counts.items() if count > 1):
            caches.enter_context(cached(basis(tables, params)))
        yield dict(
            map_concurrently(tables.units.sparkSession, build_result, indicators)
        )


def _summarize_exports(exports: Version) -> DataFrame:
    """Count the rows and distinct siglas in each export.

    An uncounted placeholder row per indicator keeps empty exports in the summary.
    """
    names = [indicator.name for indicator in INDICATORS]
    exported_df = union_by_name(
        exports.read(name).selectExpr(
            f"'{name}' AS indicador",
            "1 AS linha",
            "NULL AS unidade_sigla" if name == REGIME_SHARE.name else "unidade_sigla",
        )
        for name in names
    )
    placeholder_df = create_single_row_df(exported_df.sparkSession).select(
        explode(lit(names))
    )
    sigla_count = when(
        col("indicador") != REGIME_SHARE.name, countDistinct("unidade_sigla")
    )
    return (
        union_by_name([exported_df, placeholder_df.toDF("indicador")])
        .groupBy("indicador")
        .agg(F.count("linha").alias("total_linhas"), sigla_count.alias("total_siglas"))
    )
