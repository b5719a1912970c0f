"""Audit of late-arriving records, used to decide when a period can be closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when

from plangauge.functions.arithmetic import percentage
from plangauge.functions.periods import overlaps
from plangauge.operators.joins import roll_up, sum_by
from plangauge.operators.periods import explode_periods, row_period_end, period_key
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY, delivery_plans
from plangauge.plans.evaluations import TOTAL, get_graded_evaluations, sum_over_units
from plangauge.plans.scope import apply_unit_filter, apply_soft_delete_filter, with_unit
from plangauge.plans.work import PLAN_ID_COLUMN, get_delivery_links, get_plans_in_period
from plangauge.sources.tables import Tables

_ENTRY_DATE_EXPR = "date(created_at) AS dia"
_RECORD_COUNT_EXPR = "1 AS registros"


def entry_delays(tables: Tables, params: Params, coverage: int = 95) -> DataFrame:
    """Count the period's records created after its end date, per sigla and ``tabela``.

    Covers work plans, their links and evaluations, and the deliveries of delivery plans, each
    attributed to its plan's unit. A null ``created_at`` counts as on time. ``dias_ate_cobertura``
    is the minimum number of days after the period end to reach ``coverage`` percent of the records.
    """
    if not 0 < coverage <= 100:
        raise ValueError(
            f"coverage is a percentage above 0 and up to 100; got {coverage}"
        )
    group_keys = [*period_key(params), "unidade_sigla", "tabela"]
    delay = col("atraso")
    record_count = col("registros")
    entries = apply_unit_filter(
        with_unit(_count_entries_per_day(tables, params), tables), params
    )
    entries_with_delay = entries.withColumn(
        "atraso", greatest(datediff("dia", row_period_end(params)), lit(0))
    )

    # Each window partition has one row per distinct delay, regardless of the sigla's record count.
    window = Window.partitionBy(*group_keys)
    running_total = F.sum(record_count).over(window.orderBy(delay))
    total = F.sum(record_count).over(window)
    counts_by_delay = sum_by(entries_with_delay, [*group_keys, "atraso"], ["registros"])
    counts_with_coverage = counts_by_delay.withColumn(
        "coberto", 100 * running_total >= coverage * total
    )
    late_count = F.sum(when(delay > 0, record_count).otherwise(0))
    return counts_with_coverage.groupBy(*group_keys).agg(
        F.sum(record_count).alias("total_registros"),
        late_count.alias("total_tardios"),
        percentage(late_count, F.sum(record_count)).alias("tardios_perc"),
        F.min(when(col("coberto"), delay)).alias("dias_ate_cobertura"),
        F.max(delay).alias("maior_atraso_dias"),
    )


def _count_entries_per_day(tables: Tables, params: Params) -> DataFrame:
    """Count records (``registros``) by table, period, unit id and creation date (``dia``)."""

    def sum_by_unit(plan_counts: DataFrame) -> DataFrame:
        group_keys = [*period_key(params), "unidade_id", "dia"]
        return sum_by(explode_periods(plan_counts, params), group_keys, ["registros"])

    def count_child_records(
        children: DataFrame, plans: DataFrame, join_key: str
    ) -> DataFrame:
        entries = children.selectExpr(join_key, _ENTRY_DATE_EXPR, _RECORD_COUNT_EXPR)
        return sum_by_unit(roll_up(entries, plans, join_key, ["registros"]))

    work_plans = apply_soft_delete_filter(tables.work_plans, params).filter(
        overlaps(params.period)
    )
    links = get_delivery_links(tables, "created_at")
    deliveries = apply_soft_delete_filter(tables.deliveries, params)
    evaluations = get_graded_evaluations(tables, params).selectExpr(
        "*", _ENTRY_DATE_EXPR
    )
    evaluation_counts = sum_over_units(evaluations, tables, params, ["dia"])
    counts_by_table = {
        "planos_trabalhos": sum_by_unit(
            work_plans.selectExpr("*", _ENTRY_DATE_EXPR, _RECORD_COUNT_EXPR)
        ),
        "planos_trabalhos_entregas": count_child_records(
            links, get_plans_in_period(tables, params), PLAN_ID_COLUMN
        ),
        "planos_entregas_entregas": count_child_records(
            deliveries, delivery_plans(tables, params), DELIVERY_PLAN_KEY
        ),
        "avaliacoes": evaluation_counts.withColumnRenamed(TOTAL, "registros"),
    }
    return union_by_name(
        df.withColumn("tabela", lit(name)) for name, df in counts_by_table.items()
    )
