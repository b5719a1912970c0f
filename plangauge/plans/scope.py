"""Which rows a run covers, and the unit that each belongs to."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    dense_rank,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from plangauge.functions.text import MISSING_LABEL, fill_missing_text
from plangauge.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from plangauge.operators.periods import POSITION, period_key, get_periods
from plangauge.params import Params
from plangauge.runtime.workspace import materialize
from plangauge.sources.tables import Tables, exclude_deleted

UNIT_COLUMNS = ("unidade_sigla", "unidade_nome")
NAME_RANK_COLUMN = "ordem_do_nome"


def apply_soft_delete_filter(rows: DataFrame, params: Params) -> DataFrame:
    """The undeleted rows, or all of them if the run includes deleted ones."""
    return rows if params.include_deleted else exclude_deleted(rows)


def apply_unit_filter(rows: DataFrame, params: Params) -> DataFrame:
    """The rows of the siglas that the run asks for."""
    return (
        rows.filter(col("unidade_sigla").isin(*params.siglas))
        if params.siglas
        else rows
    )


def without_unit_filter(params: Params) -> Params:
    """The same settings without the unit filter."""
    return replace(params, siglas=())


def require_no_unit_filter(name: str, params: Params) -> None:
    """Stop a run that asks for some units of a result that is not made per unit."""
    if params.siglas:
        raise ValueError(f"{name} covers the whole organisation and takes no sigla")


def whole_organisation(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of tables and settings refuse the unit filter instead of ignoring it."""

    @wraps(compute)
    def checked(
        tables: Tables, params: Params, *args: object, **kwargs: object
    ) -> DataFrame:
        require_no_unit_filter(compute.__name__, params)
        return compute(tables, params, *args, **kwargs)

    return checked


def get_unit_names(tables: Tables) -> DataFrame:
    """Sigla and name by ``unidade_id``. A deleted unit keeps naming its plans."""
    return tables.units.selectExpr(
        "id AS unidade_id", "sigla AS unidade_sigla", "nome AS unidade_nome"
    )


def with_unit(
    rows: DataFrame,
    tables: Tables,
    spread_by: str | None = None,
    *,
    required: bool = False,
) -> DataFrame:
    """Add ``unidade_sigla`` and ``unidade_nome``, each ``N.I.`` if null or unmatched.

    Args:
        spread_by: a column that varies within a unit; leave it out if the rows are already
            summed per unit, so that no unit can be hot.
        required: drop rows without an existing unit instead, and keep null texts.
    """
    how = "inner" if required else "left"
    if spread_by:
        named = lookup(
            rows, get_unit_names(tables), "unidade_id", how, spread_by=spread_by
        )
    else:
        named = rows.join(get_unit_names(tables), "unidade_id", how)
    return named if required else named.fillna(MISSING_LABEL, UNIT_COLUMNS)


def with_name_rank(rows: DataFrame, tables: Tables, spread_by: str) -> DataFrame:
    """``with_unit``, and also ``NAME_RANK``, an integer that sorts like the name within a sigla.

    Spark takes the least of integers by hashing, whereas the least of texts makes it sort.
    """
    ranked = lookup(
        rows, _rank_unit_names(tables), "unidade_id", "left", spread_by=spread_by
    )
    return ranked.fillna(
        {**dict.fromkeys(UNIT_COLUMNS, MISSING_LABEL), NAME_RANK_COLUMN: 0}
    )


def with_name_from_rank(rows: DataFrame, tables: Tables, spread_by: str) -> DataFrame:
    """Add the ``unidade_nome`` that a sigla and its ``NAME_RANK`` stand for."""
    key = concat_ws(" ", NAME_RANK_COLUMN, "unidade_sigla").alias("_name")
    names = _rank_unit_names(tables).dropDuplicates(
        ["unidade_sigla", NAME_RANK_COLUMN, "unidade_nome"]
    )
    named = lookup(
        rows.select("*", key),
        names.select(key, "unidade_nome"),
        "_name",
        "left",
        spread_by=spread_by,
    )
    return named.drop("_name").fillna(MISSING_LABEL, "unidade_nome")


def _rank_unit_names(tables: Tables) -> DataFrame:
    """Each unit with its ``NAME_RANK``. ``N.I.`` is always 0, so unmatched units need no row."""
    name = col("unidade_nome")
    place = dense_rank().over(Window.partitionBy("unidade_sigla").orderBy(name))
    rank = (
        when(name > MISSING_LABEL, place)
        .when(name < MISSING_LABEL, place - 2**31)
        .otherwise(0)
    )
    units = get_unit_names(tables).fillna(MISSING_LABEL, UNIT_COLUMNS)
    # What fits a broadcast fits one task, which needs no shuffle to rank it.
    return (units.coalesce(1) if fits_broadcast(units) else units).withColumn(
        NAME_RANK_COLUMN, rank
    )


def restrict_to_selected_units(tables: Tables, params: Params) -> Tables:
    """The tables with only the chosen units and their plans, written down when first used.

    A few units have few plans. Once that is known from the size of the files, the links,
    deliveries and evaluations are only scanned for them instead of being shuffled. Small tables
    are left as they are. Use it within ``temporary_stages``, so that the copies go afterwards.
    """
    if not params.siglas or fits_broadcast(tables.work_plans):
        return tables

    def open_table(name: str) -> DataFrame:
        rows = tables[name]
        if name == "unidades":
            return materialize(
                rows.filter(fill_missing_text("sigla").isin(*params.siglas))
            )
        if name in ("planos_trabalhos", "planos_entregas"):
            chosen = apply_unit_filter(with_unit(rows, tables, spread_by="id"), params)
            return materialize(chosen.drop(*UNIT_COLUMNS))
        if name == "planos_trabalhos_consolidacoes":
            return prefilter_by_keys(
                rows, view.work_plans.selectExpr("id AS plano_trabalho_id")
            )
        return rows

    view = Tables(open_table)
    return view


def with_unit_metrics(
    rows: DataFrame, figures: DataFrame, tables: Tables, params: Params, spread_by: str
) -> DataFrame:
    """Put figures with one row per sigla and period beside that sigla's rows of the period.

    A window over the sigla would pull the largest unit into one task. There are no more siglas
    than units, so the size of the unit table decides whether the figures can be broadcast. All
    periods of a sigla share one row for the join, which would otherwise scatter an item's periods.
    """
    bound = {"no_larger_than": tables.units, "times": len(get_periods(params))}
    if not period_key(params):
        return lookup(
            rows, figures, "unidade_sigla", "inner", spread_by=spread_by, **bound
        )
    entry = struct(POSITION, struct(*figures.drop(POSITION, "unidade_sigla").columns))
    by_period = map_from_entries(collect_list(entry)).alias("_by_period")
    per_sigla = figures.groupBy("unidade_sigla").agg(by_period)
    beside = lookup(
        rows, per_sigla, "unidade_sigla", "inner", spread_by=spread_by, **bound
    )
    own = beside.withColumn("_own", try_element_at("_by_period", POSITION))
    return own.filter("_own IS NOT NULL").select(*rows.columns, "_own.*")
