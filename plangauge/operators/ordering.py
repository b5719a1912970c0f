"""Change detection over ordered rows that scales to very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, spark_partition_id, when


def find_value_changes(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return value changes between consecutive rows of each group, as ``key, before, after``.

    ``order_by`` must be unique within a group and ``value_col`` must be non-null. A plain ``lag``
    would sort an entire group in one task, so rows are range-partitioned evenly, regardless of
    skew, and each partition is processed independently. Only the first and last rows of each
    partition are then compared to detect changes across partition boundaries.
    """
    partitioned = (
        df.select(key, *order_by, col(value_col).alias("after"))
        .repartitionByRange(key, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    window = Window.partitionBy(key, "_range").orderBy(*order_by)
    lagged = partitioned.withColumns(
        {
            "before": lag("after").over(window),
            "_last": lead("after").over(window).isNull(),
        }
    )
    has_changed = col("before") != col("after")
    is_boundary = col("before").isNull() | col("_last")
    boundary_window = Window.partitionBy(
        key, when(~is_boundary, col("_range"))
    ).orderBy(*order_by)
    return (
        lagged.filter(is_boundary | has_changed)
        .withColumn("before", coalesce("before", lag("after").over(boundary_window)))
        .filter(has_changed)
        .select(key, "before", "after")
    )
