"""Planned hours for organisations with unit-specific holidays or workday lengths."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    lit,
    month,
    sequence,
    size,
)

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.operators.joins import lookup
from plangauge.params import Params
from plangauge.plans.hours import (
    EFFORT_PER_DAY,
    build_business_calendar,
    daily_effort,
    effort_to_hours,
    compute_link_effort,
    get_plans_with_business_days,
)
from plangauge.plans.scope import apply_unit_filter, with_unit
from plangauge.plans.work import PLAN_ID_COLUMN, with_delivery_facts
from plangauge.sources.tables import Tables, exclude_deleted

_KEY_COLUMNS = ("unidade_id", "unidade_sigla", "id_entrega")


def local_holiday_hours(tables: Tables, params: Params) -> DataFrame:
    """Compute hours per unit and delivery on the standard calendar and excluding local holidays.

    Each unit observes the national holidays in the holiday table plus those of its city and state.
    To avoid exploding date ranges, each unit gets a small array of business days to exclude.
    """
    holidays_df = _get_business_day_holidays(tables, params)
    day_indices_agg = collect_set("dia").alias("dias")
    national_indices = (
        holidays_df.filter("abrangencia = 'NACIONAL'").agg(day_indices_agg).first().dias
    )
    plans_df = lookup(
        get_plans_with_business_days(tables, params),
        _get_local_holidays_by_unit(holidays_df, tables),
        "unidade_id",
        "left",
        spread_by=PLAN_ID_COLUMN,
    )
    holiday_indices = array_union(
        coalesce("dias", array()), lit(national_indices).cast("array<int>")
    )
    plan_holidays = F.filter(
        holiday_indices,
        lambda day: day.between(col("dia_inicial"), col("dia_limite") - 1),
    )
    plans_df = plans_df.withColumn(
        "dias_locais", col("dias_uteis") - size(plan_holidays)
    )
    totals_df = (
        compute_link_effort(plans_df, tables)
        .groupBy("unidade_id", "id_entrega")
        .agg(
            round_half_up(effort_to_hours(F.sum("esforco"), params)).alias(
                "horas_padrao"
            ),
            round_half_up(
                effort_to_hours(F.sum(col("dias_locais") * daily_effort()), params)
            ).alias("horas_locais"),
        )
    )
    return _join_and_filter_units(totals_df, tables, params).select(
        *_KEY_COLUMNS, "horas_padrao", "horas_locais"
    )


def schedule_by_sigla(
    tables: Tables, prefixes: Sequence[str], hours_per_day: int
) -> DataFrame:
    """Build a schedule of ``hours_per_day`` for units whose acronym has one of the prefixes."""
    prefix_array = lit(list(prefixes)).cast("array<string>")
    units_df = tables.units.filter(
        exists(prefix_array, lambda prefix: col("sigla").startswith(prefix))
    )
    return units_df.select("id", lit(hours_per_day)).toDF("unidade_id", "horas_por_dia")


def workday_hours(tables: Tables, params: Params, schedule: DataFrame) -> DataFrame:
    """Compute hours per unit and delivery using each unit's workday length.

    The result includes the unit's capacity and the delivery's total hours across all units.
    ``schedule`` has one row of ``unidade_id, horas_por_dia`` (to two decimals) for each unit that
    overrides the default workday length in ``params``.
    """
    # Use hundredths of an hour so the sums stay in integer arithmetic.
    workday_hundredths = F.round(
        100 * coalesce("horas_por_dia", lit(params.hours_per_day))
    ).cast("long")
    plans_df = lookup(
        get_plans_with_business_days(tables, params),
        schedule,
        "unidade_id",
        "left",
        spread_by=PLAN_ID_COLUMN,
    )
    plans_df = plans_df.withColumn("jornada", workday_hundredths)
    capacity_df = plans_df.groupBy("unidade_id").agg(
        expr(f"sum(dias_uteis * jornada) * {EFFORT_PER_DAY} AS da_unidade")
    )
    effort_df = (
        compute_link_effort(plans_df, tables)
        .groupBy("unidade_id", "jornada", "id_entrega")
        .agg(expr("sum(esforco * jornada) AS planejado"))
    )
    delivery_totals_df = effort_df.groupBy("id_entrega").agg(
        F.sum("planejado").alias("da_entrega")
    )
    joined_df = with_delivery_facts(
        effort_df, delivery_totals_df, tables, spread_by="unidade_id"
    )
    joined_df = lookup(
        joined_df, capacity_df, "unidade_id", "inner", spread_by="id_entrega"
    )
    hours_factor = lit(Decimal(1) / (100 * EFFORT_PER_DAY))
    return _join_and_filter_units(joined_df, tables, params).select(
        *_KEY_COLUMNS,
        (col("jornada") / 100).alias("horas_por_dia"),
        round_half_up(col("planejado") * hours_factor).alias(
            "horas_planejadas_entrega"
        ),
        round_half_up(col("da_unidade") * hours_factor).alias(
            "total_horas_disponiveis_unidade"
        ),
        percentage(
            col("planejado") * hours_factor, col("da_unidade") * hours_factor
        ).alias("proporcao_horas_perc"),
        round_half_up(col("da_entrega") * hours_factor).alias("total_horas_entrega"),
    )


def _get_business_day_holidays(tables: Tables, params: Params) -> DataFrame:
    """Return holiday occurrences on the period's business days, with the day index in ``dia``."""
    years = explode(
        sequence(lit(params.period.start.year), lit(params.period.end.year))
    )
    occurrence_date = concat_ws(
        "-", "ano", month("data_feriado"), F.day("data_feriado")
    )
    calendar = build_business_calendar(params)
    return (
        exclude_deleted(tables.holidays)
        .filter("data_feriado IS NOT NULL")
        .withColumn("ano", years)
        .filter("feriado_movel IS NOT TRUE OR ano = year(data_feriado)")
        .withColumn("data", occurrence_date.try_cast("date"))
        .withColumn("dia", calendar.days_before("data"))
        .filter(calendar.days_through("data") > col("dia"))
    )


def _get_local_holidays_by_unit(holidays_df: DataFrame, tables: Tables) -> DataFrame:
    """Collect municipal and state holiday indices into ``dias`` for each unit that has a city."""
    cities_df = tables.cities.selectExpr("id AS cidade_id", "uf")
    units_df = lookup(
        tables.unit_cities, cities_df, "cidade_id", "left", spread_by="unidade_id"
    )
    join_key_by_scope = {"MUNICIPAL": "cidade_id", "ESTADUAL": "uf"}
    for scope, join_key in join_key_by_scope.items():
        scope_holidays_df = holidays_df.filter(
            f"abrangencia = '{scope}' AND {join_key} IS NOT NULL"
        )
        location_days_df = scope_holidays_df.groupBy(join_key).agg(
            collect_set("dia").alias(scope)
        )
        units_df = lookup(
            units_df, location_days_df, join_key, "left", spread_by="unidade_id"
        )
    holiday_indices = concat(*(coalesce(scope, array()) for scope in join_key_by_scope))
    return units_df.select("unidade_id", holiday_indices.alias("dias"))


def _join_and_filter_units(df: DataFrame, tables: Tables, params: Params) -> DataFrame:
    return apply_unit_filter(with_unit(df, tables, spread_by="id_entrega"), params)
