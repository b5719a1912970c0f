"""Completeness audits for missing evaluations, progress reports and work plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    median,
    when,
    zeroifnull,
)

from plangauge.functions.arithmetic import percentage
from plangauge.functions.bands import first_match
from plangauge.functions.periods import within
from plangauge.operators.ordering import find_value_changes
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params
from plangauge.plans.deliveries import (
    DELIVERY_PLAN_KEY,
    get_eligible_deliveries,
    is_complete,
)
from plangauge.plans.evaluations import CONSOLIDATION_KEY, get_graded_evaluations
from plangauge.plans.hours import build_business_calendar, get_plans_with_business_days
from plangauge.plans.progress import (
    PROGRESS_ENTRY_COLUMNS,
    latest_entry,
    progress_entries,
)
from plangauge.plans.scope import (
    apply_unit_filter,
    apply_soft_delete_filter,
    whole_organisation,
    with_unit,
)
from plangauge.plans.work import PLAN_ID_COLUMN
from plangauge.sources.tables import Tables


def evaluation_backlog(tables: Tables, params: Params) -> DataFrame:
    """Summarize the evaluation status of plans that ended in the period, by sigla and plan type.

    A work plan counts as evaluated once all its consolidations are. ``mediana_dias`` is the median
    number of days from a plan's end date to its latest evaluation, over evaluated plans only.
    """
    evaluations = get_graded_evaluations(tables, params)

    def get_latest_evaluation_times(foreign_key: str) -> DataFrame:
        latest = evaluations.groupBy(col(foreign_key).alias("id")).agg(
            F.max("created_at").alias("em")
        )
        return latest.withColumn("feitas", lit(1))

    def get_ended_plans(plans: DataFrame, plan_type: str) -> DataFrame:
        ended_plans = apply_soft_delete_filter(plans, params).filter(
            within("data_fim", params.period)
        )
        return ended_plans.select(
            "id", "unidade_id", "data_fim", lit(plan_type).alias("tipo_plano")
        )

    consolidation_stats = (
        tables.consolidations.join(
            get_latest_evaluation_times(CONSOLIDATION_KEY), "id", "left"
        )
        .groupBy(col(PLAN_ID_COLUMN).alias("id"))
        .agg(
            *map(
                expr,
                ("count(*) AS devidas", "count(feitas) AS feitas", "max(em) AS em"),
            )
        )
    )
    work_plans = get_ended_plans(tables.work_plans, "PT").join(
        consolidation_stats, "id", "left"
    )
    delivery_plans = get_ended_plans(tables.delivery_plans, "PE").join(
        get_latest_evaluation_times(DELIVERY_PLAN_KEY), "id", "left"
    )
    plans = union_by_name(
        [work_plans, delivery_plans.withColumn("devidas", lit(1))]
    ).fillna(0)
    is_evaluated = expr("feitas > 0 AND feitas = devidas")
    return (
        apply_unit_filter(with_unit(plans, tables, spread_by="id"), params)
        .groupBy("tipo_plano", "unidade_sigla")
        .agg(
            count("*").alias("total_planos"),
            expr("count_if(devidas = 0) AS sem_consolidacao"),
            expr("count_if(devidas > 0 AND feitas = 0) AS sem_avaliacao"),
            expr("count_if(feitas > 0 AND feitas < devidas) AS avaliados_em_parte"),
            count_if(is_evaluated).alias("avaliados"),
            percentage(count_if(is_evaluated), count("*")).alias("perc_avaliados"),
            # An exact median is cheap here: it buffers one count per distinct value, not every row.
            median(when(is_evaluated, datediff("em", "data_fim"))).alias(
                "mediana_dias"
            ),
        )
    )


def progress_reconciliation(tables: Tables, params: Params) -> DataFrame:
    """Reconcile each eligible delivery's declared progress with its progress history.

    The completion rate relies on the declared value. This flags completions that the history does
    not support and those that appear only in the history, and counts decreases in progress.
    """
    *order_cols, progress_col = PROGRESS_ENTRY_COLUMNS
    entries = progress_entries(
        apply_soft_delete_filter(tables.progress_entries, params)
    ).select("id_entrega", *PROGRESS_ENTRY_COLUMNS)
    entries = entries.dropna(
        subset=["id_entrega", "data_progresso", progress_col]
    ).distinct()
    history_stats = entries.groupBy("id_entrega").agg(
        count("*").alias("total_registros"),
        latest_entry()[progress_col].alias("progresso_historico"),
    )
    decrease_counts = (
        find_value_changes(entries, "id_entrega", order_cols, progress_col)
        .groupBy("id_entrega")
        .agg(expr("count_if(after < before) AS total_recuos"))
    )
    latest_progress = col("progresso_historico")
    is_complete_in_history = (latest_progress >= col("meta_planejada")).eqNullSafe(True)
    status_rules = {
        "Conclusao sem respaldo": is_complete() & ~is_complete_in_history,
        "Sem historico": latest_progress.isNull(),
        "Conclusao nao declarada": is_complete_in_history & ~is_complete(),
        "Confere": latest_progress == col("meta_executada"),
    }
    return (
        get_eligible_deliveries(tables, params)
        .join(history_stats, "id_entrega", "left")
        .join(decrease_counts, "id_entrega", "left")
        .fillna(0, ["total_registros", "total_recuos"])
        .select(
            "id_entrega",
            "unidade_sigla",
            "total_registros",
            "total_recuos",
            col("meta_executada").alias("progresso_declarado"),
            latest_progress,
            first_match(status_rules, "Divergente").alias("situacao"),
        )
    )


@whole_organisation
def work_plan_gaps(tables: Tables, params: Params) -> DataFrame:
    """Return each range of business days in which a registered person has no work plan.

    Plans with the same start day are merged first, which bounds each person's window partition by
    the number of days in the period. A sentinel row at the period end captures the trailing gap.
    """
    calendar = build_business_calendar(params)
    people = apply_soft_delete_filter(tables.people, params).selectExpr(
        "id AS id_servidor", "situacao_funcional"
    )
    plans_by_start = get_plans_with_business_days(tables, params).groupBy(
        "id_servidor", "dia_inicial"
    )
    sentinel_rows = people.select(
        "id_servidor", lit(calendar.total).alias("dia_inicial")
    )
    person_window = Window.partitionBy("id_servidor").orderBy("dia_inicial")
    max_previous_end = F.max("dia_limite").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        union_by_name(
            [plans_by_start.agg(F.max("dia_limite").alias("dia_limite")), sentinel_rows]
        )
        .select(
            "id_servidor",
            zeroifnull(max_previous_end).alias("de"),
            col("dia_inicial").alias("ate"),
        )
        .filter("de < ate")
    )
    at_start = col("de") == 0
    at_end = col("ate") == calendar.total
    gap_type_rules = {
        "Sem plano": at_start & at_end,
        "Inicial": at_start,
        "Final": at_end,
    }
    return gaps.join(people, "id_servidor").select(
        *people.columns,
        calendar.date_of(col("de")).alias("inicio"),
        calendar.date_of(col("ate") - 1).alias("fim"),
        expr("bigint(ate - de) AS dias_uteis"),
        first_match(gap_type_rules, "Entre planos").alias("tipo_lacuna"),
    )
