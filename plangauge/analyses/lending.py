"""Hours that units allocate to other units' deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, when

from plangauge.functions.arithmetic import percentage, round_half_up
from plangauge.operators.joins import lookup
from plangauge.params import Params
from plangauge.plans.deliveries import DELIVERY_PLAN_KEY, with_plan
from plangauge.plans.hours import (
    effort_to_hours,
    compute_link_effort,
    get_plans_with_business_days,
)
from plangauge.plans.scope import whole_organisation
from plangauge.plans.work import PLAN_ID_COLUMN, with_delivery_facts
from plangauge.runtime.workspace import materialize
from plangauge.sources.tables import Tables

_FROM = "unidade_origem_id"
_TO = "unidade_destino_id"


@whole_organisation
def cross_unit_hours(tables: Tables, params: Params) -> DataFrame:
    """Aggregate planned hours by source unit (work plan) and destination unit (delivery owner).

    ``perc_do_destino`` is the source's share of the destination's hours. ``saldo_horas`` is the
    hours the destination receives from the source minus those it provides in return. Unknown units
    are null and have a null balance.
    """
    delivery_owners = with_plan(
        tables.deliveries.selectExpr("id AS id_entrega", DELIVERY_PLAN_KEY),
        tables.delivery_plans.selectExpr(
            f"id AS {DELIVERY_PLAN_KEY}", f"unidade_id AS {_TO}"
        ),
    )
    links = compute_link_effort(get_plans_with_business_days(tables, params), tables)
    flows = materialize(
        with_delivery_facts(links, delivery_owners, tables, spread_by=PLAN_ID_COLUMN)
        .groupBy(col("unidade_id").alias(_FROM), _TO)
        .agg(
            count_distinct("id_servidor").alias("total_servidores"),
            count_distinct("id_entrega").alias("total_entregas"),
            F.sum("esforco").alias("esforco"),
        )
    )
    destination_totals = flows.groupBy(_TO).agg(F.sum("esforco").alias("recebido"))
    unit_pair_window = Window.partitionBy(least(_FROM, _TO), greatest(_FROM, _TO))
    balance = when(col(_FROM) == col(_TO), 0).when(
        col(_FROM) != col(_TO),
        2 * col("esforco") - F.sum("esforco").over(unit_pair_window),
    )
    return lookup(flows, destination_totals, _TO, "inner", spread_by=_FROM).select(
        _FROM,
        _TO,
        "total_servidores",
        "total_entregas",
        round_half_up(effort_to_hours("esforco", params)).alias("horas"),
        percentage(
            effort_to_hours("esforco", params), effort_to_hours("recebido", params)
        ).alias("perc_do_destino"),
        round_half_up(effort_to_hours(balance, params)).alias("saldo_horas"),
    )
