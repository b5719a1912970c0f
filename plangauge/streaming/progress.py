"""Streaming progress reports that handle late, out-of-order and duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct, trunc, when

from plangauge.functions.bands import first_match
from plangauge.functions.text import MISSING_LABEL
from plangauge.operators.joins import (
    HOT_KEY_SALTS,
    join_hot,
    lookup,
    prefilter_by_keys,
    sum_by,
)
from plangauge.plans.deliveries import (
    DELIVERY_PLAN_KEY,
    select_reporting_columns,
    is_eligible,
)
from plangauge.plans.progress import (
    PROGRESS_ENTRY_COLUMNS,
    latest_entry,
    progress_entries,
)
from plangauge.plans.scope import with_unit
from plangauge.runtime.workspace import cached, materialize
from plangauge.sources.store import Draft
from plangauge.sources.tables import Tables, exclude_deleted
from plangauge.streaming.runner import LiveTable, build_running_totals_table

LATEST_PROGRESS_TABLE = "latest_progress"
QUARANTINE_TABLE = "quarantine"
_ID_COLUMN = "id_progresso"


def live_latest_progress(entries: DataFrame, tables: Tables) -> LiveTable:
    """Build a live table of each delivery's latest progress and whether it meets the target.

    An older entry never overwrites a newer one. Invalid entries are written to the store's
    ``quarantine`` table with the rejection reason.
    """
    targets_df = select_reporting_columns(tables.deliveries).selectExpr(
        "id_entrega", "meta_planejada", "1 AS existe"
    )
    rejection_rules = {
        "sem_data": col("data_progresso").isNull(),
        "sem_valor": col("progresso_realizado").isNull(),
        "sem_entrega": col("id_entrega").isNull(),
    }
    checked_df = progress_entries(exclude_deleted(entries)).select(
        "id_entrega",
        *PROGRESS_ENTRY_COLUMNS,
        first_match(rejection_rules, None).alias("motivo"),
    )

    def apply_batch(
        batch_df: DataFrame, batch_targets_df: DataFrame, draft: Draft
    ) -> None:
        valid_df = batch_df.filter(col("motivo").isNull())
        latest_df = valid_df.groupBy("id_entrega").agg(latest_entry().alias("novo"))
        with cached(
            latest_df.join(batch_targets_df, "id_entrega", "left")
        ) as joined_df:
            _quarantine_invalid_entries(
                batch_df,
                joined_df.filter(col("existe").isNull()).select("id_entrega"),
                draft,
            )
            _upsert_newer_entries(joined_df.filter(col("existe").isNotNull()), draft)

    return LiveTable(LATEST_PROGRESS_TABLE, checked_df, targets_df, apply_batch)


def live_monthly_reports(entries: DataFrame, tables: Tables) -> LiveTable:
    """Build a live table of total and late progress entry counts per month and owning unit acronym.

    An entry is late if it was created after the month it reports on.
    """
    count_columns = ["total_registros", "registros_tardios"]
    month = trunc(col("data_progresso").cast("date"), "month")
    is_late = trunc(col("created_at").cast("date"), "month") > month
    dated_df = progress_entries(exclude_deleted(entries)).filter(
        col("data_progresso").isNotNull()
    )
    reports_df = dated_df.select(
        _ID_COLUMN,
        "id_entrega",
        month.alias("mes"),
        when(is_late, 1).otherwise(0).alias("registros_tardios"),
    )
    deduplicated_df = _deduplicate_stream(reports_df).withColumn(
        "total_registros", lit(1)
    )
    key = ["mes", "unidade_sigla"]

    def aggregate_batch(batch_df: DataFrame, owners_df: DataFrame) -> DataFrame:
        joined_df = sum_by(batch_df, ["id_entrega", "mes"], count_columns).join(
            owners_df, "id_entrega", "left"
        )
        return sum_by(
            joined_df.fillna(MISSING_LABEL, "unidade_sigla"), key, count_columns
        )

    return build_running_totals_table(
        "monthly_reports",
        deduplicated_df,
        _get_delivery_owners(tables),
        aggregate_batch,
        key,
    )


def _get_delivery_owners(tables: Tables) -> DataFrame:
    """Return the owning ``unidade_sigla`` of each delivery with a plan, including deleted ones."""
    plans_df = tables.delivery_plans.selectExpr(
        f"id AS {DELIVERY_PLAN_KEY}", "unidade_id"
    )
    plan_units_df = with_unit(plans_df, tables, DELIVERY_PLAN_KEY).select(
        DELIVERY_PLAN_KEY, "unidade_sigla"
    )
    deliveries_df = tables.deliveries.selectExpr("id AS id_entrega", DELIVERY_PLAN_KEY)
    join_options = {"spread_by": "id_entrega", "short_values": True}
    return join_hot(
        deliveries_df, plan_units_df, DELIVERY_PLAN_KEY, "inner", **join_options
    ).drop(DELIVERY_PLAN_KEY)


def _quarantine_invalid_entries(
    batch_df: DataFrame, unknown_ids_df: DataFrame, draft: Draft
) -> None:
    """Quarantine entries that failed validation or reference a delivery in ``unknown_ids_df``."""
    # Unknown ids are usually few. Materialize them so their size is known and the batch can
    # avoid a shuffle.
    unknown_ids_df = materialize(unknown_ids_df)
    is_invalid = col("motivo").isNotNull()
    orphans_df = lookup(
        batch_df.filter(~is_invalid),
        unknown_ids_df,
        "id_entrega",
        "inner",
        spread_by=_ID_COLUMN,
    )
    rejected_df = batch_df.filter(is_invalid).unionByName(
        orphans_df.fillna("entrega_desconhecida", "motivo")
    )
    draft.upsert(QUARANTINE_TABLE, rejected_df.distinct(), [_ID_COLUMN])


def _upsert_newer_entries(candidates_df: DataFrame, draft: Draft) -> None:
    """Upsert each delivery's incoming entry (``novo``) unless the stored one is at least as recent."""
    if LATEST_PROGRESS_TABLE in draft.names:
        stored_df = draft.read(LATEST_PROGRESS_TABLE).select(
            "id_entrega", struct(*PROGRESS_ENTRY_COLUMNS).alias("atual")
        )
        stored_df = prefilter_by_keys(stored_df, candidates_df.select("id_entrega"))
        is_newer = col("atual").isNull() | (col("novo") > col("atual"))
        candidates_df = candidates_df.join(stored_df, "id_entrega", "left").filter(
            is_newer
        )
    meets_target = when(
        is_eligible(), col("novo.progresso_realizado") >= col("meta_planejada")
    )
    changes_df = candidates_df.select(
        "id_entrega", "novo.*", meets_target.alias("concluida")
    )
    draft.upsert(LATEST_PROGRESS_TABLE, changes_df, ["id_entrega"])


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by id, emitting each id in the first micro-batch that contains it.

    An entry may be redelivered at any time, so all ids are retained in disk-backed state. To avoid
    skew, rows are first deduplicated with a salt derived from their input partition, so the
    duplicates of one id are not all shuffled to a single task.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % HOT_KEY_SALTS)
    return (
        salted_df.dropDuplicates([_ID_COLUMN, "_salt"])
        .drop("_salt")
        .dropDuplicates([_ID_COLUMN])
    )
