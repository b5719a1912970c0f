"""Publish a snapshot as bucketed tables in the Spark catalog, for repeated querying.

Most of the cost of the workload, hours and grade indicators is the shuffle that joins links and
evaluations to their plans. Bucketing incurs that cost once, at write time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plangauge.runtime.concurrency import map_concurrently
from plangauge.sources.schemas import SNAPSHOT_TABLES
from plangauge.sources.tables import Tables

log = logging.getLogger(__name__)

# The most common join key of each large table.
BUCKET_KEYS = {
    "planos_trabalhos": "id",
    "planos_trabalhos_entregas": "plano_trabalho_id",
    "planos_trabalhos_consolidacoes": "id",
    "avaliacoes": "plano_trabalho_consolidacao_id",
    "planos_entregas": "id",
    "planos_entregas_entregas": "id",
}


def publish_tables(
    tables: Tables, database: str, buckets: int, names: Sequence[str] = SNAPSHOT_TABLES
) -> Tables:
    """Save the tables to ``database`` and return them as read from the catalog.

    The database must exist and must not already contain the tables.

    Spark cannot split a bucket at run time, so a table where one key has more rows than the average
    bucket is saved unbucketed. This keeps skew join handling available for it.
    """
    spark = tables[names[0]].sparkSession

    def save_table(name: str) -> None:
        df = tables[name]
        key = BUCKET_KEYS.get(name)
        target = f"{database}.{name}"
        if key is None or _has_hot_key(df, key, buckets):
            log.info("saving %s without buckets", target)
            df.write.saveAsTable(target, "parquet")
            return
        keyed_df = df.filter(col(key).isNotNull()).repartition(buckets, key)
        keyed_df.write.bucketBy(buckets, key).saveAsTable(target, "parquet")
        # Null keys all hash to one bucket. Write these rows without a shuffle, to separate files
        # that joins can skip using the Parquet statistics.
        null_key_df = df.filter(col(key).isNull())
        null_key_df.write.bucketBy(buckets, key).saveAsTable(
            target, "parquet", mode="append"
        )

    map_concurrently(spark, save_table, names)
    return Tables.in_database(spark, database)


def _has_hot_key(df: DataFrame, key: str, buckets: int) -> bool:
    if key == "id":
        return False
    key_counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    return bool(key_counts.agg(F.max("count") * buckets > F.sum("count")).first()[0])
