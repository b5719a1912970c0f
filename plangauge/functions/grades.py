"""Parsing for the grade catalog, which stores each label as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    get_json_object,
    lit,
    try_element_at,
    when,
)

# Official grading scale, mapping each grade to its label.
GRADE_LABELS = {
    1: "Não executado",
    2: "Inadequado",
    3: "Adequado",
    4: "Alto desempenho",
    5: "Excepcional",
}
GRADES = tuple(GRADE_LABELS)

# Spark's JSON parser accepts single quotes and trailing text, so validate before parsing.
_JSON_STRING_PATTERN = (
    r'\A[ \t\r\n]*"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"[ \t\r\n]*\z'
)


def json_unquote(text: Column) -> Column:
    """Unquote and unescape a valid JSON string once; return any other text unchanged."""
    return when(text.rlike(_JSON_STRING_PATTERN), get_json_object(text, "$")).otherwise(
        text
    )


def parse_grade(raw_grade: Column) -> Column:
    """Parse a stored label or digit into a grade from 1 to 5; return null if unrecognised."""
    map_entries = (
        f"'{label}', {grade}, '{grade}', {grade}"
        for grade, label in GRADE_LABELS.items()
    )
    grade_map = expr(f"map({', '.join(map_entries)})")
    return try_element_at(grade_map, btrim(json_unquote(raw_grade), lit('"')))
