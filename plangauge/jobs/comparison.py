"""Compute an indicator, variant or analysis for multiple periods in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plangauge.analyses import execution as execution_readings
from plangauge.analyses import grading as grade_readings
from plangauge.analyses import ownership, panel
from plangauge.audits import allocation, causes, consistency, timeliness
from plangauge.audits import grading as grade_audits
from plangauge.indicators import evaluation, execution, hours, regime, workload
from plangauge.indicators.catalog import INDICATORS
from plangauge.operators.periods import POSITION, with_period_label, with_periods
from plangauge.params import Params, Period
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.plans.work import PLAN_ID_COLUMN
from plangauge.sources.exports import export
from plangauge.sources.tables import Tables

_SIGLA = "unidade_sigla"

# Non-catalog queries that support multiple periods, mapped to their unique key within a period.
ROW_KEYS: dict[Callable[[Tables, Params], DataFrame], tuple[str, ...]] = {
    regime.latest_regime_share: ("modalidade",),
    regime.regime_share_of_headcount: ("modalidade",),
    regime.standard_regime_share: ("modalidade",),
    execution.alternative_statuses: (_SIGLA, "id_entrega"),
    execution.weighted_attainment: (_SIGLA,),
    workload.deliveries_per_person_with_unlinked: (_SIGLA, "id_servidor"),
    hours.plan_hours: (PLAN_ID_COLUMN,),
    hours.hours_share_by_delivery: (_SIGLA, "id_entrega"),
    evaluation.one_sided_units: (_SIGLA, "unidade_id"),
    allocation.capacity_balance: (_SIGLA,),
    causes.allocation_causes: (_SIGLA,),
    causes.merged_delivery_names: (_SIGLA, "nome_entrega"),
    causes.status_sensitivity: (_SIGLA, "limiar"),
    consistency.execution_consistency: (_SIGLA,),
    consistency.deliveries_without_target: (_SIGLA, "id_entrega"),
    timeliness.entry_delays: (_SIGLA, "tabela"),
    grade_audits.undecoded_grades: (*UNIT_COLUMNS, "id_nota"),
    execution_readings.execution_diagnosis: (_SIGLA,),
    execution_readings.coverage_alerts: (_SIGLA,),
    execution_readings.execution_drilldown: (_SIGLA, "id_entrega"),
    grade_readings.scale_profiles: UNIT_COLUMNS,
    grade_readings.grading_diagnosis: (_SIGLA, "unidade_id"),
    ownership.single_owner_share: (_SIGLA,),
    panel.unit_panel: (_SIGLA,),
    panel.regime_performance: ("regime_predominante",),
}

_INDICATORS_BY_NAME = {
    indicator.compute.__name__: indicator for indicator in INDICATORS
}
_OTHER_QUERIES_BY_NAME = {query.__name__: query for query in ROW_KEYS}


def by_period(
    name: str, tables: Tables, params: Params, periods: Sequence[Period]
) -> DataFrame:
    """Return the named query's full result for each period, labelled by ``periodo``.

    Each period's rows match a standalone run, with no more scans or joins than a single period
    needs. Official indicators keep their sort order within each period; other results are sorted
    by row key, then period. Raises ``ValueError`` if the query does not support multiple periods.
    """
    if name in _INDICATORS_BY_NAME:
        return _INDICATORS_BY_NAME[name].by_period(tables, params, periods)
    if name not in _OTHER_QUERIES_BY_NAME:
        supported = ", ".join([*_INDICATORS_BY_NAME, *_OTHER_QUERIES_BY_NAME])
        raise ValueError(
            f"{name} cannot be split by period; choose one of: {supported}"
        )
    query = _OTHER_QUERIES_BY_NAME[name]
    df = query(tables, with_periods(params, periods))
    return with_period_label(df.orderBy(*ROW_KEYS[query], POSITION), periods)


def export_by_period(
    name: str,
    tables: Tables,
    params: Params,
    periods: Sequence[Period],
    output: str | None = None,
) -> DataFrame:
    """Export ``by_period`` as the CSV table ``<name>_by_period``, and return the exported rows."""
    table_name = f"{name}_by_period"
    df = by_period(name, tables, params, periods)
    return export({table_name: df}, with_periods(params, periods), output).read(
        table_name
    )
