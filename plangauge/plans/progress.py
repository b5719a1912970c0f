"""Delivery progress history. Each entry is a cumulative snapshot, not an increment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

PROGRESS_ENTRY_COLUMNS = (
    "data_progresso",
    "created_at",
    "id_progresso",
    "progresso_realizado",
)


def progress_entries(df: DataFrame) -> DataFrame:
    """Rename the progress history columns to their reporting names."""
    column_mapping = {"id": "id_progresso", "plano_entrega_entrega_id": "id_entrega"}
    return df.withColumnsRenamed(column_mapping)


def latest_entry() -> Column:
    """Return an aggregate that selects the entry with the latest ``data_progresso``, as a struct.

    Ties are broken by the latest ``created_at`` (nulls sort as oldest), then by the highest id.
    """
    return F.max(struct(*PROGRESS_ENTRY_COLUMNS))
