"""Reference SQL definitions of the built-in queries, using their default parameters.

Each package stores them in its ``sql`` folder, one file per query, in the DuckDB dialect. They
favor clarity over performance, and the tests validate the Spark implementations against them.
A ``-- uses: a, b`` directive makes other definitions available as CTEs. An ``-- includes: a``
directive inlines that entire definition, which then reads the tables in the enclosing scope.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDES_PATTERN = re.compile(r"^-- includes: (\w+)$", re.MULTILINE)


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's standalone SQL statement, or ``None`` if it has no SQL equivalent."""
    return (
        _build_standalone_query(query.__name__) if query.__name__ in _files() else None
    )


def with_definitions(statement: str, names: Iterable[str]) -> str:
    """Prepend the named definitions and their dependencies to a SELECT statement as CTEs."""
    resolved: dict[str, str] = {}
    for name in names:
        _collect_with_dependencies(name, resolved)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in resolved.items())
    return f"WITH {ctes}\n{statement}"


def _build_standalone_query(name: str) -> str:
    return with_definitions(f"SELECT * FROM {name}", [name])


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_with_dependencies(name: str, resolved: dict[str, str]) -> None:
    """Add a definition to ``resolved`` after recursively adding its dependencies."""
    if name not in resolved:
        sql = _files()[name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                _collect_with_dependencies(dependency, resolved)
        resolved[name] = _INCLUDES_PATTERN.sub(
            lambda match: _build_standalone_query(match[1]), sql
        )
