"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from plangauge.analyses import queries as analyses
from plangauge.audits import queries as audits
from plangauge.indicators import queries as indicators
from plangauge.jobs import queries as jobs
from plangauge.models import queries as models
from plangauge.streaming import queries as streaming


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return discover_queries(indicators, audits, analyses, models, jobs, streaming)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
