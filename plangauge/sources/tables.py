"""The set of source tables that every indicator takes as its input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from plangauge.functions.periods import on_or_before
from plangauge.operators.spelling import normalize_spelling
from plangauge.runtime.concurrency import map_concurrently
from plangauge.runtime.filesystem import FileSystem
from plangauge.sources.formats import FORMATS
from plangauge.sources.schemas import SCHEMAS, SourceError, find_schema_errors
from plangauge.sources.store import Store


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables:
    """Source tables by name, loaded lazily on first access."""

    units = _table_property("unidades")
    people = _table_property("usuarios")
    regimes = _table_property("tipos_modalidades")
    delivery_plans = _table_property("planos_entregas")
    deliveries = _table_property("planos_entregas_entregas")
    progress_entries = _table_property("planos_entregas_entregas_progressos")
    work_plans = _table_property("planos_trabalhos")
    links = _table_property("planos_trabalhos_entregas")
    consolidations = _table_property("planos_trabalhos_consolidacoes")
    evaluations = _table_property("avaliacoes")
    evaluation_types = _table_property("tipos_avaliacoes")
    grade_rows = _table_property("tipos_avaliacoes_notas")
    cities = _table_property("cidades")
    unit_cities = _table_property("unidades_cidades")
    holidays = _table_property("feriados")

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        """Accept any function that maps a table name to a DataFrame, such as ``spark.table``."""
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, check: Iterable[str] = ()
    ) -> Tables:
        """Read ``<folder>/<table>.parquet`` with the declared schemas, or a stored snapshot.

        With an explicit schema, Spark silently fills a missing column with nulls. Each table is
        therefore validated on first access: a missing table, a missing column or a type mismatch
        raises ``SourceError``. Tables in ``check`` are validated eagerly, and all their errors are
        reported together.
        """
        snapshot = Store(spark, folder).latest()
        get_schema = (
            snapshot.schema
            if snapshot.names
            else partial(_get_parquet_schema, spark, folder)
        )

        def open_table(name: str) -> DataFrame:
            _validate_schemas(spark, [name], get_schema)
            if snapshot.names:
                return snapshot.read(name)
            return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

        _validate_schemas(spark, check, get_schema)
        return cls(open_table)

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str, names: Iterable[str]) -> Tables:
        """Read and validate ``<folder>/<table>.csv``, using the same CSV dialect as the exports.

        Columns are matched by header name, and a value that cannot be parsed fails the job.
        Values may be multiline, so each file is read by one task: split large tables across files.
        """

        @cache
        def get_csv_schema(name: str) -> StructType:
            declared_fields = {field.name: field for field in SCHEMAS[name]}
            header = _read_stored_schema(spark, folder, name, "csv")
            return StructType(
                [declared_fields.get(field.name, field) for field in header]
            )

        def open_table(name: str) -> DataFrame:
            _validate_schemas(spark, [name], get_csv_schema)
            df = FORMATS["csv"].read(
                spark, table_path(folder, name, "csv"), get_csv_schema(name)
            )
            return df.select(SCHEMAS[name].names)

        _validate_schemas(spark, names, get_csv_schema)
        return cls(open_table)

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Tables:
        """Read the tables from a database in the Spark catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a view with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def without_deleted(self) -> Tables:
        """Return a view that excludes soft-deleted rows from every table.

        The indicators themselves exclude only deleted plans, deliveries and evaluations. With this
        view, deleted links are excluded too, and a reference to any deleted row is unmatched.
        """

        def open_table(name: str) -> DataFrame:
            return (
                exclude_deleted(self[name])
                if "deleted_at" in SCHEMAS[name].names
                else self[name]
            )

        return Tables(open_table)

    def as_known_on(self, as_of_date: date) -> Tables:
        """Return a point-in-time view that drops rows created later and restores rows deleted later.

        Rows with a null ``created_at`` are always included. The tables keep no history, so a row
        updated after ``as_of_date`` shows its current values.
        """

        def open_table(name: str) -> DataFrame:
            df, columns = self[name], SCHEMAS[name].names
            if "created_at" in columns:
                df = df.filter(
                    isnull("created_at") | on_or_before("created_at", as_of_date)
                )
            if "deleted_at" in columns:
                deleted_at = when(
                    on_or_before("deleted_at", as_of_date), col("deleted_at")
                )
                df = df.withColumn("deleted_at", deleted_at)
            return df

        return Tables(open_table)

    def with_unified_spelling(self) -> Tables:
        """Return a view in which unit acronyms and regime names group as in the operational database.

        Values that differ only in case, accents or trailing spaces are normalized to one spelling.
        """
        text_columns = {"unidades": "sigla", "tipos_modalidades": "nome"}

        def open_table(name: str) -> DataFrame:
            df = self[name]
            if name not in text_columns:
                return df
            return normalize_spelling(df, text_columns[name], spread_by="id").select(
                df.columns
            )

        return Tables(open_table)


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.filter("deleted_at IS NULL")


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a source table within ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{file_format}"


def _get_parquet_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Return a table's schema, cached for unchanged single-file tables to avoid a Spark job."""
    path = table_path(folder, name)
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        return _read_cached_schema(spark, folder, name, fs.stamp(path))
    return _read_stored_schema(spark, folder, name, "parquet")


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, folder: str, name: str, _stamp: tuple
) -> StructType:
    return _read_stored_schema(spark, folder, name, "parquet")


def _read_stored_schema(
    spark: SparkSession, folder: str, name: str, file_format: str
) -> StructType:
    """Read a table's schema from its files."""
    try:
        return (
            FORMATS[file_format]
            .read(spark, table_path(folder, name, file_format))
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise SourceError(f"table {name} is missing from {folder}") from error
        raise


def _validate_schemas(
    spark: SparkSession, names: Iterable[str], get_schema: Callable[[str], StructType]
) -> None:
    def find_table_errors(name: str) -> list[str]:
        try:
            return find_schema_errors(name, get_schema(name))
        except SourceError as error:
            return [str(error)]

    errors = [
        message
        for messages in map_concurrently(spark, find_table_errors, names)
        for message in messages
    ]
    if errors:
        raise SourceError("; ".join(errors))
