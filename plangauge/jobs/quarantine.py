"""Split plans, deliveries and links into valid tables and a quarantine for units to correct.

All non-deleted rows are validated, regardless of date or status; deleted rows are dropped. Failures
cascade through foreign keys: a delivery needs a valid plan, and a link a valid plan and delivery.
Validation joins only ids and flags, so long text columns are shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, size, when

from plangauge.functions.text import delivery_name
from plangauge.operators.joins import join_hot, join_parents
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize, temporary_stages
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store, Version
from plangauge.sources.tables import Tables, exclude_deleted

QUARANTINE_TABLE = "quarantine"
VALIDATED_TABLES = (
    "planos_entregas",
    "planos_entregas_entregas",
    "planos_trabalhos",
    "planos_trabalhos_entregas",
)


def quarantine_records(store: Store, tables: Tables) -> DataFrame:
    """Write valid rows unchanged under their source table names, along with the quarantine table.

    All five tables are overwritten atomically, and only if ``validate_split`` passes. Returns the
    quarantine table: ``tabela, id, motivo`` for each rule violation, and the ``unidade_id`` of the
    plan itself or the record's parent plan, even if that parent is deleted.
    """
    with temporary_stages(store.spark), store.change() as transaction:
        invalid_dfs = {
            name: df.filter("size(motivos) > 0")
            for name, df in _validate_tables(tables).items()
        }
        valid_dfs = {
            name: join_parents(
                exclude_deleted(tables[name]), df.select("id"), "id", "left_anti"
            )
            for name, df in invalid_dfs.items()
        }
        violations = union_by_name(
            df.selectExpr(
                f"'{name}' AS tabela", "id", "explode(motivos) AS motivo", "unidade_id"
            )
            for name, df in invalid_dfs.items()
        )
        transaction.replace_all({**valid_dfs, QUARANTINE_TABLE: violations})
        validate_split(tables, transaction)
    return transaction.read(QUARANTINE_TABLE)


def validate_split(tables: Tables, version: Version) -> None:
    """Reconcile the valid and quarantined records against the source.

    Raises ``SourceError`` unless each non-deleted row is stored as either valid or quarantined,
    and no other rows are stored.
    """
    tagged_ids = [
        version.read(QUARANTINE_TABLE).selectExpr("tabela", "id", "true AS held")
    ]
    for name in VALIDATED_TABLES:
        for tag, df in (
            ("source", exclude_deleted(tables[name])),
            ("released", version.read(name)),
        ):
            tagged_ids.append(
                df.selectExpr(f"'{name}' AS tabela", "id", f"true AS {tag}")
            )
    is_reconciled = expr(
        "count(source) = 1 AND count(released) + least(count(held), 1) = 1"
    )
    records = (
        union_by_name(tagged_ids)
        .groupBy("tabela", "id")
        .agg(is_reconciled.alias("settled"))
    )
    if mismatches := records.filter("NOT settled").groupBy("tabela").count().collect():
        counts = ", ".join(f"{count} of {name}" for name, count in sorted(mismatches))
        raise SourceError(
            f"records are not released or quarantined exactly once: {counts}"
        )


def filter_to_released(tables: Tables, store: Store) -> Tables:
    """Return a view with the four validated tables replaced by their stored valid rows."""
    version = store.latest()
    return tables.replacing({name: version.read(name) for name in VALIDATED_TABLES})


def _validate_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return ``_apply_validation_rules`` results by table name, with parents before children."""
    delivery_plans = _validate_delivery_plans(tables)
    work_plans = _validate_work_plans(tables)
    deliveries = _validate_deliveries(tables, delivery_plans)
    links = _validate_links(tables, work_plans, deliveries)
    return dict(zip(VALIDATED_TABLES, (delivery_plans, deliveries, work_plans, links)))


def _validate_delivery_plans(tables: Tables) -> DataFrame:
    references = {"unidade_id": tables.units.selectExpr("id", "true AS has_unit")}
    return _apply_validation_rules(
        _join_references(tables.delivery_plans, references), _plan_validation_rules()
    )


def _validate_work_plans(tables: Tables) -> DataFrame:
    references = {
        "unidade_id": tables.units.selectExpr("id", "true AS has_unit"),
        "usuario_id": tables.people.selectExpr("id", "true AS has_person"),
    }
    rules = {**_plan_validation_rules(), "servidor": col("has_person")}
    return _apply_validation_rules(
        _join_references(tables.work_plans, references), rules
    )


def _validate_deliveries(tables: Tables, plans: DataFrame) -> DataFrame:
    references = {
        "plano_entrega_id": plans.select("id", "unidade_id", _is_valid("has_plan"))
    }
    rules = {
        "plano": col("has_plan"),
        "meta": col("progresso_esperado") > 0,
        "nome": delivery_name().isNotNull(),
    }
    return _apply_validation_rules(
        _join_references(tables.deliveries.drop("unidade_id"), references), rules
    )


def _validate_links(
    tables: Tables, plans: DataFrame, deliveries: DataFrame
) -> DataFrame:
    references = {
        "plano_trabalho_id": plans.select("id", "unidade_id", _is_valid("has_plan")),
        "plano_entrega_entrega_id": deliveries.select("id", _is_valid("has_delivery")),
    }
    rules = {
        "plano": col("has_plan"),
        "entrega": col("has_delivery"),
        "forca": expr("forca_trabalho > 0 AND forca_trabalho <= 100"),
    }
    return _apply_validation_rules(_join_references(tables.links, references), rules)


def _plan_validation_rules() -> dict[str, Column]:
    return {
        "unidade": col("has_unit"),
        "vigencia": expr("date(data_inicio) <= date(data_fim)"),
    }


def _join_references(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each foreign key to its parent table's ``id``, splitting skewed keys."""
    joined = df
    for foreign_key, parent_df in references.items():
        hints = {"spread_by": "id", "hot_in": df, "short_values": True}
        joined = join_hot(
            joined,
            parent_df.withColumnRenamed("id", foreign_key),
            foreign_key,
            "left",
            **hints,
        )
    return joined


def _apply_validation_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Materialize ``id, unidade_id`` and ``motivos`` (failed rule names; null for deleted rows)."""
    failed_rules = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    reasons = when(col("deleted_at").isNull(), array_compact(array(*failed_rules)))
    return materialize(df.select("id", "unidade_id", reasons.alias("motivos")))


def _is_valid(alias: str) -> Column:
    return (size("motivos") == 0).alias(alias)
