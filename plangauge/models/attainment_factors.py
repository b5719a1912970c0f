"""Multiple regression of delivery attainment on hours, team size and target size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    countDistinct,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from plangauge.operators.regression import fit_least_squares
from plangauge.operators.reshape import create_single_row_df
from plangauge.params import Params
from plangauge.plans.deliveries import get_eligible_deliveries
from plangauge.plans.hours import (
    effort_to_hours,
    compute_link_effort,
    get_plans_with_business_days,
)
from plangauge.sources.tables import Tables


def attainment_factors(tables: Tables, params: Params) -> DataFrame:
    """Regress the attainment percentage of the cycle's deliveries on three log-scaled predictors.

    Hours and team size confound each other when analysed separately; the joint fit isolates their
    effects. Returns one row per term, with null coefficients if they are not identifiable.
    """
    links = compute_link_effort(get_plans_with_business_days(tables, params), tables)
    staffing = links.groupBy("id_entrega").agg(
        F.sum("esforco").alias("esforco"),
        countDistinct("id_servidor").alias("servidores"),
    )
    target = col("meta_planejada").cast("double")
    predictors = {
        "log_horas": log1p(effort_to_hours(greatest("esforco", lit(0)), params)),
        "log_servidores": log1p(zeroifnull("servidores")),
        "log_meta": log(target),
    }
    attainment = 100 * F.abs("meta_executada").cast("double") / target
    deliveries = get_eligible_deliveries(tables, params).join(
        staffing, "id_entrega", "left"
    )
    observations = deliveries.withColumns({**predictors, "atingimento": attainment})
    fit = fit_least_squares(observations, list(predictors), "atingimento")
    terms = (
        struct(lit(term).alias("termo"), lit(value).cast("double").alias("coeficiente"))
        for term, value in zip(["intercepto", *predictors], fit.coefficients)
    )
    return create_single_row_df(deliveries.sparkSession).select(
        inline(array(*terms)), lit(fit.rows).cast("long").alias("total_entregas")
    )
