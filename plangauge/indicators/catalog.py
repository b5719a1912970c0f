"""Registry of official result sets, with the name, compute function and sort order of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from plangauge.indicators import evaluation, execution, hours, regime, workload
from plangauge.operators.periods import (
    POSITION,
    with_period_label,
    period_key,
    with_periods,
)
from plangauge.params import Params, Period
from plangauge.plans.deliveries import cycle_totals
from plangauge.plans.evaluations import work_plan_grades
from plangauge.plans.hours import unit_delivery_effort
from plangauge.plans.scope import UNIT_COLUMNS
from plangauge.plans.work import unit_assignments
from plangauge.sources.tables import Tables


@dataclass(frozen=True)
class Indicator:
    """Definition of an official result set.

    ``order`` lists the sort columns, with a leading minus for descending. It ends with the result's
    key, so exports are deterministic. ``figure`` names the primary metric column, ``label`` its band
    column, and ``item`` the column that identifies a row within a unit. ``basis`` builds an
    intermediate aggregate that ``compute`` shares with other indicators.
    """

    name: str
    compute: Callable[[Tables, Params], DataFrame]
    order: tuple[str, ...]
    figure: str
    item: str | None = None
    label: str | None = None
    basis: Callable[[Tables, Params], DataFrame] | None = None

    @property
    def code(self) -> str:
        """Short indicator code used by managers, such as ``i05``."""
        return self.name.partition("_")[0]

    def ordered(self, tables: Tables, params: Params) -> DataFrame:
        """Compute the indicator and sort it in export order."""
        return self.compute(tables, params).orderBy(*self._sort_keys())

    def by_period(
        self, tables: Tables, params: Params, periods: Sequence[Period]
    ) -> DataFrame:
        """Compute the indicator for several periods in the given order, labelled by ``periodo``.

        This takes the same number of scans and joins as a single period.
        """
        result_df = self.compute(tables, with_periods(params, periods))
        return with_period_label(
            result_df.orderBy(POSITION, *self._sort_keys()), periods
        )

    def headlines(self, tables: Tables, params: Params) -> DataFrame:
        """Project the result onto the common indicator schema, with nulls for missing columns."""
        result_df = self.compute(tables, params)

        def column_or_null(name: str | None) -> Column:
            return col(name) if name in result_df.columns else lit(None).cast("string")

        return result_df.select(
            *period_key(params),
            lit(self.name).alias("indicador"),
            *(column_or_null(name).alias(name) for name in UNIT_COLUMNS),
            column_or_null(self.item).alias("item"),
            col(self.figure).cast("double").alias("valor"),
            column_or_null(self.label).alias("classe"),
        )

    def _sort_keys(self) -> list[Column]:
        return [
            desc(key[1:]) if key.startswith("-") else asc(key) for key in self.order
        ]


REGIME_SHARE = Indicator(
    "i01_regime_share",
    regime.regime_share,
    ("-total_servidores", "modalidade"),
    figure="proporcao_perc",
    item="modalidade",
)
REGIME_SHARE_BY_UNIT = Indicator(
    "i01_regime_share_unit",
    regime.regime_share_by_unit,
    ("unidade_sigla", "-total_servidores", "modalidade"),
    figure="proporcao_na_unidade_perc",
    item="modalidade",
)
COMPLETION_RATE = Indicator(
    "i02_completion_rate",
    execution.completion_rate,
    ("-taxa_cumprimento_perc", "unidade_sigla"),
    figure="taxa_cumprimento_perc",
    label="grupo_performance",
    basis=cycle_totals,
)
DELIVERY_ATTAINMENT = Indicator(
    "i03_delivery_attainment",
    execution.delivery_attainment,
    ("unidade_sigla", "-taxa_atingimento_perc", "id_entrega"),
    figure="taxa_atingimento_perc",
    item="id_entrega",
    label="status_entrega",
)
ATTAINMENT_INDEX = Indicator(
    "i04_attainment_index",
    execution.attainment_index,
    ("-score_atingimento_perc", "unidade_sigla"),
    figure="score_atingimento_perc",
    label="grupo_performance",
    basis=cycle_totals,
)
DELIVERIES_PER_PERSON = Indicator(
    "i05_deliveries_per_person",
    workload.deliveries_per_person,
    ("unidade_sigla", "-qtd_entregas_por_servidor", "nome_servidor", "id_servidor"),
    figure="qtd_entregas_por_servidor",
    item="id_servidor",
    label="posicao_relativa_media",
    basis=unit_assignments,
)
RESPONSIBILITY_SIZE = Indicator(
    "i06_responsibility_size",
    workload.responsibility_size,
    ("unidade_sigla", "tamanho_grupo_responsavel"),
    figure="total_entregas_na_categoria",
    item="tamanho_grupo_responsavel",
    basis=unit_assignments,
)
PLANNED_HOURS = Indicator(
    "i07_planned_hours",
    hours.planned_hours,
    ("unidade_sigla", "-total_horas_planejadas_entrega", "unidade_nome", "id_entrega"),
    figure="total_horas_planejadas_entrega",
    item="id_entrega",
    basis=unit_delivery_effort,
)
HOURS_SHARE = Indicator(
    "i08_hours_share",
    hours.hours_share,
    ("unidade_sigla", "-proporcao_horas_perc", "nome_entrega"),
    figure="proporcao_horas_perc",
    item="nome_entrega",
    basis=unit_delivery_effort,
)
MEAN_GRADES = Indicator(
    "i09_mean_grade",
    evaluation.mean_grades,
    ("-media_nota_pt", "unidade_sigla", "unidade_nome"),
    figure="media_nota_pt",
    label="faixa_desempenho",
    basis=work_plan_grades,
)
INADEQUATE_SHARE = Indicator(
    "i10_inadequate_share",
    evaluation.inadequate_share,
    ("-perc_inadequado", "unidade_sigla", "unidade_nome"),
    figure="perc_inadequado",
    label="nivel_alerta",
    basis=work_plan_grades,
)
EXCEPTIONAL_SHARE = Indicator(
    "i11_exceptional_share",
    evaluation.exceptional_share,
    ("-perc_excepcional", "unidade_sigla", "unidade_nome"),
    figure="perc_excepcional",
    label="nivel_reconhecimento",
    basis=work_plan_grades,
)
GRADE_COHERENCE = Indicator(
    "i12_pt_pe_coherence",
    evaluation.grade_coherence,
    ("-diferenca_absoluta", "unidade_sigla", "unidade_id"),
    figure="diferenca_absoluta",
    item="unidade_id",
    label="classificacao_coerencia",
    basis=work_plan_grades,
)

REGIME_AXIS = (REGIME_SHARE, REGIME_SHARE_BY_UNIT)
EXECUTION_AXIS = (COMPLETION_RATE, DELIVERY_ATTAINMENT, ATTAINMENT_INDEX)
WORKLOAD_AXIS = (DELIVERIES_PER_PERSON, RESPONSIBILITY_SIZE, PLANNED_HOURS, HOURS_SHARE)
EVALUATION_AXIS = (MEAN_GRADES, INADEQUATE_SHARE, EXCEPTIONAL_SHARE, GRADE_COHERENCE)
INDICATORS = (*REGIME_AXIS, *EXECUTION_AXIS, *WORKLOAD_AXIS, *EVALUATION_AXIS)


def find_indicator(name: str) -> Indicator:
    """Look up an indicator by name or code. Codes resolve to the per-unit result."""
    unit_indicators = (
        indicator for indicator in INDICATORS if indicator is not REGIME_SHARE
    )
    registry = {indicator.code: indicator for indicator in unit_indicators}
    registry.update({indicator.name: indicator for indicator in INDICATORS})
    if name.lower() not in registry:
        raise ValueError(
            f"unknown indicator {name!r}; choose one of: {', '.join(registry)}"
        )
    return registry[name.lower()]
