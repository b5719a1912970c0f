"""Physical plan properties that determine whether the queries scale on a large cluster."""

import re
from dataclasses import replace

import pytest

from plangauge import Tables
from plangauge.analyses import queries as analyses
from plangauge.audits import queries as audits
from plangauge.indicators import catalog, hours, workload
from plangauge.params import DEFAULT_PARAMS
from plangauge.plans.scope import restrict_to_selected_units
from plangauge.registry import discover_queries
from plangauge.runtime.workspace import cached
from tests.comparison import assert_same_rows, get_physical_plan
from tests.sample_data import make_full_year_row, write_tables

ITERATIVE_QUERIES = {
    "unit_paths",
    "unit_rollup",
    "cascade_hours",
    "collaboration_groups",
}
LAZY_QUERIES = {
    name: query
    for name, query in discover_queries(audits, analyses).items()
    if name not in ITERATIVE_QUERIES
}


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_has_no_forced_broadcast_cartesian_product_or_python_udf(
    cluster_like, small_dir, name
):
    plan = get_physical_plan(LAZY_QUERIES[name](cluster_like, small_dir))
    assert not re.findall("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "indicator", catalog.INDICATORS, ids=lambda indicator: indicator.name
)
def test_indicator_has_no_forced_broadcast_cartesian_product_or_python_udf(
    cluster_like, small_dir, indicator
):
    plan = get_physical_plan(
        indicator.ordered(Tables.read(cluster_like, small_dir), DEFAULT_PARAMS)
    )
    assert not re.findall("Broadcast|Cartesian|Python", plan)


def test_filters_are_pushed_down_and_link_text_columns_are_pruned(
    spark, small_dir, capsys
):
    hours.planned_hours(Tables.read(spark, small_dir), DEFAULT_PARAMS).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "IsNull(deleted_at), LessThan(data_inicio,2026-01-01T00:00)" in plan
    pruned_schema = "plano_trabalho_id:string,plano_entrega_entrega_id:string,forca_trabalho:decimal(5,2)"
    assert f"ReadSchema: struct<{pruned_schema}>" in plan


@pytest.mark.parametrize(
    "name", ["delivery_sample", "evaluation_samples", "most_loaded_people"]
)
def test_previews_use_top_k_instead_of_global_sort(cluster_like, small_dir, name):
    plan = get_physical_plan(LAZY_QUERIES[name](cluster_like, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "indicator",
    [ind for ind in catalog.INDICATORS if ind.basis],
    ids=lambda indicator: indicator.name,
)
def test_indicators_reuse_cached_basis(cluster_like, small_dir, indicator):
    tables = Tables.read(cluster_like, small_dir)
    with cached(indicator.basis(tables, DEFAULT_PARAMS)):
        assert "InMemoryRelation" in get_physical_plan(
            indicator.compute(tables, DEFAULT_PARAMS)
        )


@pytest.mark.parametrize(
    "compute",
    [workload.deliveries_per_person, workload.deliveries_per_person_with_unlinked],
)
def test_links_are_joined_once_and_skewed_partition_is_split(spark, tmp_path, compute):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    work_plans = [make_full_year_row(id=str(i), usuario_id=str(i)) for i in range(100)]
    skewed_links_df = session.range(0, 6000, numPartitions=6).selectExpr(
        "string(if(id % 4 = 0, id % 99, 0)) AS plano_trabalho_id",
        "md5(string(id)) AS plano_entrega_entrega_id",
        "NULL AS forca_trabalho",
    )
    tables = Tables.read(session, write_tables(tmp_path, planos_trabalhos=work_plans))
    tables = tables.replacing({"planos_trabalhos_entregas": skewed_links_df})
    workload_df = compute(tables, DEFAULT_PARAMS)
    assert sum(row[workload.LOAD] for row in workload_df.collect()) == 6000
    work_plan_joins = re.findall(
        r"Join(\(skew=true\))? \[plano_trabalho_id", get_physical_plan(workload_df)
    )
    assert work_plan_joins == ["(skew=true)"]


@pytest.mark.parametrize("code", ["i01", "i02", "i05", "i08", "i12"])
def test_filtering_to_small_units_avoids_shuffling_large_tables(
    tight_broadcast, medium_dir, code
):
    tables = Tables.read(tight_broadcast, medium_dir)
    compute = catalog.find_indicator(code).compute
    selected_units = tables.units.filter("sigla < 'B'").select("sigla").collect()
    params = replace(
        DEFAULT_PARAMS, siglas=("N.I.", *(row.sigla for row in selected_units))
    )
    result = compute(restrict_to_selected_units(tables, params), params)
    assert "hashpartitioning(plano_" not in get_physical_plan(result)
    expected = compute(tables, params).collect()
    assert expected
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "compute", [workload.deliveries_per_person, workload.responsibility_size]
)
def test_links_use_hash_aggregation(cluster_like, small_dir, compute):
    assert "SortAggregate" not in get_physical_plan(
        compute(Tables.read(cluster_like, small_dir), DEFAULT_PARAMS)
    )


@pytest.mark.parametrize("name", ["deleted_rows_effect", "figure_correlations"])
def test_workload_and_hours_share_one_links_scan(cluster_like, small_dir, name):
    plan = get_physical_plan(LAZY_QUERIES[name](cluster_like, small_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*plano_entrega_entrega_id", plan)) == 1
    )
