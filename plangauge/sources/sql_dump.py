"""Parse a SQL dump into typed DataFrames without loading it into a database.

The input is ``mysqldump`` output: UTF-8 text with table definitions and single-line ``INSERT``
statements. Newlines inside values are escaped, so the input is splittable at any line and even a
single large file is read in parallel. Everything else (comments, settings, views, triggers,
other tables) is ignored; no SQL is executed.

Parsing a line can depend on earlier lines: it may be inside a comment, a stored routine between
``DELIMITER`` lines, or a table definition. The scan therefore also writes an *outline*, a narrow
table of metadata for the relevant lines, used to resolve parser state without shuffling data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    inline,
    instr,
    last,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StructField

from plangauge.operators.joins import join_parents
from plangauge.runtime.workspace import materialize, new_temp_path
from plangauge.sources.schemas import TIMESTAMP, SCHEMAS, TEXT, SourceError

# Possessive quantifiers keep matching in linear time and constant stack for values of any length.
_QUOTED_STRING = r"'(?:[^'\\]++|\\.)*+'"
_ROW = rf"\((?:[^()']++|{_QUOTED_STRING})*+\)"
_VALUE = rf"(?s)(?:[^(),']++|{_QUOTED_STRING})++"
_LITERAL = (
    rf"(?is)\A(?:(?:{_QUOTED_STRING})++|NULL|TRUE|FALSE|[-+]?[\d.]++(?:e[-+]?\d++)?)\z"
)
_COMMENT = r"(?>/\*.*?\*/)"
_SPACE_OR_COMMENTS = rf"(?:\s|{_COMMENT})*+"
_QUOTED_IDENTIFIER = r'`[^`]*+`|"(?:[^"\\]++|\\.)*+"'
_CODE_TOKEN = rf"""(?:[^;'"`/#-]++|{_QUOTED_STRING}|{_QUOTED_IDENTIFIER}|{_COMMENT}|/(?!\*)|-(?!-(?!\S)))"""
# Matches a line's next statement, even if truncated. Whitespace and comments yield empty captures.
_NEXT_STATEMENT = rf"""(?s)[\s\uFEFF;]++|{_COMMENT}|(?:#|--(?!\S)|/\*).*|({_CODE_TOKEN}*+(?:;|['"`].*)?)"""
_BLOCK_COMMENT_START = rf"(?s)\A(?:{_CODE_TOKEN}|;)*+/\*"
_TABLE_NAME = r'(?:[`"]?[\w$-]+[`"]?\.)?[`"]?([^\s`"(;]+)[`"]?'
_MODIFIERS = (
    rf"(?:{_SPACE_OR_COMMENTS}(?:LOW_PRIORITY|HIGH_PRIORITY|DELAYED|IGNORE|INTO)\b)*+"
)
_INSERT_PREFIX = (
    rf"(?is)\A(?:INSERT|REPLACE)\b(?!\s*\(){_MODIFIERS}{_SPACE_OR_COMMENTS}"
)
_INSERT = rf"{_INSERT_PREFIX}{_TABLE_NAME}{_SPACE_OR_COMMENTS}(?:\(([^)]*)\))?{_SPACE_OR_COMMENTS}VALUES?"
# Matches the next row and its trailing comma or final semicolon. Other text yields an empty capture.
_NEXT_ROW = rf"(?s)\s*+({_ROW})\s*+(?:,(?!\s*+\z)|;\s*+\z)|.+"

_DELIMITER = r"(?i)\A\s*DELIMITER\s+(\S+)"
_CREATE_TABLE = rf"(?is)\A\uFEFF?{_SPACE_OR_COMMENTS}CREATE TABLE{_SPACE_OR_COMMENTS}(?:IF NOT EXISTS )?{_TABLE_NAME}"
_COLUMN_DEFINITION = r"\A\s*`([^`]+)` "
_OUTLINE = "dump-outline"

# Backslash escape sequences in string literals, keyed by the character after the backslash.
_ESCAPES = {"0": "\0", "b": "\b", "t": "\t", "n": "\n", "r": "\r", "Z": "\x1a"}


def read_dump(
    spark: SparkSession,
    path: str,
    table_names: Sequence[str],
    staging_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Read the requested tables from a dump file or directory, using their declared schemas.

    The dump is scanned once and its raw rows are written, partitioned by table, to the new
    directory ``staging_dir``, which backs the returned DataFrames. A missing table raises
    ``SourceError``. A truncated statement, a missing column or a value that cannot be cast fails
    the Spark job with a descriptive message; malformed rows are never dropped.
    """
    staging_dir = staging_dir or new_temp_path(spark, "dump-rows")
    extracted = _split_lines(spark.read.text(path), table_names)
    extracted.write.partitionBy("tabela").parquet(staging_dir)
    staged = spark.read.schema(extracted.schema).parquet(staging_dir)
    outline = _with_line_context(
        staged.filter(col("tabela") == _OUTLINE).select("linha", "marcas.*")
    )
    columns_by_table = _extract_table_columns(outline, table_names)
    missing = [name for name in table_names if name not in columns_by_table]
    if missing:
        raise SourceError(
            "; ".join(f"table {name} is missing from {path}" for name in missing)
        )
    inactive_lines = materialize(
        outline.filter("inactive AND size(tables) > 0").select("linha")
    )
    raw_rows = join_parents(staged, inactive_lines, "linha", "left_anti")
    return {
        name: _parse_rows(
            raw_rows.filter(col("tabela") == name), name, columns_by_table[name]
        )
        for name in table_names
    }


def _split_lines(lines: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Extract the requested tables' raw rows (``texto``) and relevant line metadata (``marcas``)."""
    line = col("value")
    closes_comment = line.contains("*/")
    after_comment = when(closes_comment, substr(line, instr(line, "*/") + 2))
    opens_comment = line.contains("/*") & line.rlike(_BLOCK_COMMENT_START)
    # Parser state transitions that apply to subsequent lines; null means no change.
    transitions = {
        "comment": when(opens_comment, True).when(
            ~after_comment.rlike(_BLOCK_COMMENT_START), False
        ),
        "routine": _extract_group(line, _DELIMITER) != ";",
        "definition": when(line.startswith(")"), "").otherwise(
            _extract_group(line, _CREATE_TABLE)
        ),
    }
    markers = {
        **transitions,
        "column": _extract_group(line, _COLUMN_DEFINITION),
        "inserts_after_close": when(
            size(_extract_inserts(after_comment, table_names)) > 0, True
        ),
    }
    annotated_lines = lines.select(
        monotonically_increasing_id().alias("linha"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        _extract_inserts(line, table_names).alias("inserts"),
        *(marker.alias(name) for name, marker in markers.items()),
    ).filter(
        " OR ".join(
            ["size(inserts) > 0", *(f"`{name}` IS NOT NULL" for name in markers)]
        )
    )

    line_metadata = struct(
        "file", "block", col("inserts.tabela").alias("tables"), *markers
    )
    outline_entry = array(struct(lit(_OUTLINE).alias("tabela"), lit("").alias("sql")))
    statements = annotated_lines.select(
        "linha", line_metadata.alias("marcas"), inline(concat(outline_entry, "inserts"))
    )
    row_texts = regexp_extract_all(
        regexp_replace("sql", _INSERT, ""), lit(_NEXT_ROW), 1
    )
    return statements.select(
        "tabela",
        "linha",
        when(col("tabela") == _OUTLINE, col("marcas")).alias("marcas"),
        regexp_replace(regexp_extract("sql", _INSERT, 2), r'[`"\s]', "").alias(
            "colunas"
        ),
        row_texts.alias("textos"),
    ).select(
        "tabela", "linha", "marcas", "colunas", explode_outer("textos").alias("texto")
    )


def _extract_inserts(line: Column, table_names: Sequence[str]) -> Column:
    """Return an array of the line's inserts whose target table is requested or cannot be parsed."""

    def with_table(sql: Column) -> Column:
        table = when(
            sql.rlike(_INSERT_PREFIX),
            regexp_extract(sql, _INSERT_PREFIX + _TABLE_NAME, 1),
        )
        return struct(table.alias("tabela"), sql.alias("sql"))

    statements = transform(
        regexp_extract_all(line, lit(_NEXT_STATEMENT), 1), with_table
    )
    return F.filter(
        statements, lambda statement: statement["tabela"].isin("", *table_names)
    )


def _extract_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _with_line_context(outline: DataFrame) -> DataFrame:
    """Flag lines in comments or routines as ``inactive`` and add the enclosing table definition."""
    outline = materialize(_with_parser_state(outline, ["comment"])).fillna(
        False, "in_comment"
    )
    state_columns = ["routine", "definition"]
    active_transitions = {
        name: when(~col("in_comment"), col(name)) for name in state_columns
    }
    annotated = _with_parser_state(
        outline.withColumns(active_transitions), state_columns
    )
    return materialize(
        annotated.withColumn("inactive", expr("in_comment OR in_routine IS TRUE"))
    )


def _with_parser_state(outline: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Add ``in_<column>``, forward-filling each state column from earlier lines of the same file.

    Each file block is sorted independently; only one row per block propagates state across blocks.
    """

    def previous_non_null(name: str, window: Window) -> Column:
        return last(name, True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    end_states = (
        expr(f"max_by({c}, IF({c} IS NULL, NULL, linha)) AS {c}") for c in state_columns
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_states = outline.groupBy("file", "block").agg(*end_states)
    block_states = block_states.withColumns(
        {f"in_{c}": previous_non_null(c, file_window) for c in state_columns}
    )
    block_window = Window.partitionBy("file", "block").orderBy("linha")
    line_states = {
        f"in_{c}": coalesce(previous_non_null(c, block_window), f"in_{c}")
        for c in state_columns
    }
    return outline.join(
        block_states.drop(*state_columns), ["file", "block"]
    ).withColumns(line_states)


def _extract_table_columns(
    outline: DataFrame, table_names: Sequence[str]
) -> dict[str, list[str]]:
    """Return the ordered DDL columns of each requested table the dump defines or inserts into."""
    unparseable_lines = outline.filter(
        "NOT inactive AND array_contains(tables, '') "
        "OR in_comment AND in_routine IS NOT TRUE AND inserts_after_close"
    )
    if line := unparseable_lines.first():
        raise SourceError(
            f"an INSERT after byte {line.block} of {line.file} names no table on its line, "
            "or shares that line with the end of a longer comment"
        )
    referenced_table = explode(
        concat("tables", array(coalesce("definition", "in_definition")))
    )
    is_column_definition = col("column").isNotNull() & (
        col("name") == col("in_definition")
    )
    column_position = when(
        is_column_definition, struct("file", "block", "linha", "column")
    )
    table_columns = (
        outline.filter("NOT inactive")
        .withColumn("name", referenced_table)
        .filter(col("name").isin(*table_names))
        .groupBy("name")
        .agg(array_distinct(array_sort(collect_list(column_position))["column"]))
    )
    return dict(table_columns.collect())


def _parse_rows(
    raw_rows: DataFrame, table: str, ddl_columns: Sequence[str]
) -> DataFrame:
    """Parse raw rows into typed columns. An INSERT's column list overrides ``ddl_columns``."""
    insert_columns = col("colunas")
    text = col("texto")
    schema = SCHEMAS[table]
    validated_text = _value_or_raise(
        text, text != "", f"an INSERT into {table} is cut off or not on one line"
    )
    tokenized = raw_rows.select(
        when(insert_columns == "", ",".join(ddl_columns))
        .otherwise(insert_columns)
        .alias("colunas"),
        regexp_extract_all(validated_text, lit(_VALUE), 0).alias("valores"),
    )
    counts_match = size("valores") == size(split("colunas", ","))
    mismatch_message = (
        f"a row of {table} does not have one value for each of its columns"
    )
    ordered_values = expr(
        f"array({', '.join(_column_value_expr(table, name) for name in schema.names)})"
    )
    return (
        tokenized.withColumn(
            "valores", _value_or_raise(col("valores"), counts_match, mismatch_message)
        )
        .select(
            transform(
                ordered_values, lambda value: _decode_literal(table, value)
            ).alias("textos")
        )
        .selectExpr(
            *(f"textos[{index}] AS {name}" for index, name in enumerate(schema.names))
        )
        .selectExpr(*(_cast_expr(table, field) for field in schema))
    )


def _column_value_expr(table: str, column: str) -> str:
    """Build a SQL expression that looks up a column's raw value, failing if the column is missing."""
    position = f"nullif(find_in_set('{column}', colunas), 0)"
    missing_error = f"raise_error('column {table}.{column} is missing')"
    return f"element_at(valores, coalesce({position}, {missing_error}))"


def _cast_expr(table: str, field: StructField) -> str:
    """Build a SQL expression that casts a column to its declared type. Zero dates become null."""
    name = field.name
    if field.dataType == TEXT:
        return name
    has_value = (
        f"{name} NOT LIKE '0000-00-00%'"
        if field.dataType == TIMESTAMP
        else f"{name} IS NOT NULL"
    )
    cast_value = f"try_cast({name} AS {field.dataType.simpleString()})"
    cast_error = f"raise_error('column {table}.{name} cannot hold ' || quote({name}))"
    return f"IF({has_value}, coalesce({cast_value}, {cast_error}), NULL) AS {name}"


def _decode_literal(table: str, raw_value: Column) -> Column:
    """Decode a SQL literal to its string value. An unquoted NULL becomes null."""
    literal = trim(raw_value)
    unquoted = substring(literal, 2, length(literal) - 2)
    error_message = concat(lit(f"a value for {table} is not a literal: "), literal)
    return (
        when(~literal.rlike(_LITERAL), raise_error(error_message))
        .when(~literal.startswith("'"), when(upper(literal) != "NULL", literal))
        .when(literal.contains("\\") | literal.contains("''"), _unescape(unquoted))
        .otherwise(unquoted)
    )


def _unescape(text: Column) -> Column:
    # Resolve doubled quotes and escapes that only drop the backslash in one left-to-right pass.
    text = regexp_replace(text, r"(?s)(\\[0btnrZ\\%_])|\\(.)|'(')", "$1$2$3")
    # "\/" is now a safe placeholder for an escaped backslash, so it cannot start another escape.
    replacements = {
        "\\\\": "\\/",
        **{f"\\{key}": char for key, char in _ESCAPES.items()},
        "\\/": "\\",
    }
    for escape, replacement in replacements.items():
        text = replace(text, lit(escape), lit(replacement))
    return text


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    return when(condition, value).otherwise(raise_error(message))
