"""Exploratory queries for profiling a newly loaded snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from plangauge.functions.bands import first_match
from plangauge.functions.text import delivery_name
from plangauge.operators.joins import lookup
from plangauge.operators.reshape import union_by_name
from plangauge.plans.scope import UNIT_COLUMNS, get_unit_names
from plangauge.sources.tables import Tables, exclude_deleted

# Maps each catalog table to the (table, foreign key column) that references it.
_CATALOG_FOREIGN_KEYS = {
    "tipos_modalidades": ("planos_trabalhos", "tipo_modalidade_id"),
    "tipos_avaliacoes": ("avaliacoes", "tipo_avaliacao_id"),
}


def regime_catalog(tables: Tables) -> DataFrame:
    """List the regimes defined in this installation, including soft-deleted ones."""
    return tables.regimes.select("id", "nome", "descricao")


def evaluation_types(tables: Tables) -> DataFrame:
    """List the active evaluation types."""
    return exclude_deleted(tables.evaluation_types).select("id", "nome", "descricao")


def catalog_usage(tables: Tables) -> DataFrame:
    """Count the active rows that reference each regime and evaluation type.

    First and last use are the earliest and latest creation dates of those rows. ``total_homonimos``
    counts other entries with an identical name (nulls match), which are merged with it in results.
    """
    is_used = col("total_usos") > 0
    is_deleted = isnotnull("deleted_at")
    status_rules = {
        "Excluido em uso": is_deleted & is_used,
        "Excluido": is_deleted,
        "Em uso": is_used,
    }

    def summarize_usage(catalog: str, table: str, foreign_key: str) -> DataFrame:
        references_by_id = exclude_deleted(tables[table]).groupBy(
            col(foreign_key).alias("id")
        )
        usage_stats = references_by_id.agg(
            count("*").alias("total_usos"),
            F.min("created_at").cast("date").alias("primeiro_uso"),
            F.max("created_at").cast("date").alias("ultimo_uso"),
        )
        catalog_entries = (
            tables[catalog].join(usage_stats, "id", "left").fillna(0, "total_usos")
        )
        return catalog_entries.select(
            lit(catalog).alias("catalogo"),
            "id",
            "nome",
            "total_usos",
            "primeiro_uso",
            "ultimo_uso",
            (count("*").over(Window.partitionBy("nome")) - 1).alias("total_homonimos"),
            first_match(status_rules, "Sem uso").alias("situacao"),
        )

    return union_by_name(
        summarize_usage(catalog, *reference)
        for catalog, reference in _CATALOG_FOREIGN_KEYS.items()
    )


def delivery_sample(tables: Tables, size: int = 200) -> DataFrame:
    """Return a deterministic sample: the first ``size`` deliveries by id, with resolved names."""
    sorted_deliveries = tables.deliveries.select(
        "id", "descricao", "descricao_entrega"
    ).orderBy("id")
    return sorted_deliveries.limit(size).withColumn("nome_entrega", delivery_name())


def delivery_directory(tables: Tables) -> DataFrame:
    """List every delivery with its record status and its executing (not owning) unit."""
    deliveries = lookup(
        tables.deliveries, get_unit_names(tables), "unidade_id", "left", spread_by="id"
    )
    status = when(col("deleted_at").isNull(), "ATIVO").otherwise("EXCLUIDO")
    return deliveries.select(
        "id",
        *UNIT_COLUMNS,
        delivery_name().alias("nome_entrega"),
        status.alias("status_registro"),
    )
