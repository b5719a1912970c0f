"""Workforce and performance indicators for work-planning data, computed with Apache Spark."""

from plangauge.params import Params, Period
from plangauge.runtime.session import build_session
from plangauge.sources.tables import Tables

__all__ = ["Params", "Period", "Tables", "build_session"]
