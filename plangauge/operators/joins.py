"""Many-to-one joins on potentially skewed keys, such as the head office or a catch-all delivery.

Nothing is broadcast without a size check against ``spark.sql.autoBroadcastJoinThreshold``.
Above that threshold, there are four strategies for handling hot keys:

* ``lookup`` salts every key, for a lookup table much smaller than the rows that reference it;
* ``join_hot`` detects the hot keys in materialized rows and salts only those;
* ``roll_up`` pre-aggregates by key, when only totals are needed;
* ``join_parents`` relies on adaptive query execution (AQE), when neither side can be replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from plangauge.runtime.workspace import materialize

# The small side is replicated once per salt. AQE splits any partitions that are still too large.
SALTS = 16

# Minimum share of rows for a hot key, so at most 100 rows are replicated HOT_KEY_SALTS times.
HOT_KEY_SHARE = 0.01
HOT_KEY_SALTS = 256

# The broadcast threshold applies to on-disk size; decoded rows may exceed it by this factor.
MAX_EXPANSION = 8


def fits_broadcast(rows: DataFrame, times: int = 1) -> bool:
    """Check whether the total size of the plan's sources is within the broadcast threshold.

    Spark's own estimate multiplies the sizes of a join's sides, so it is too high after one lookup.
    A source of unknown size, such as JDBC, never fits. ``times`` is the number of copies to fit.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return times * source_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast_decoded(rows: DataFrame) -> bool:
    """Check ``fits_broadcast`` and the decoded size, as repetitive text can compress without limit.

    Measuring triggers a Spark job, but only for data that is small on disk and variable-width.
    """
    if not fits_broadcast(rows):
        return False
    if all(
        isinstance(field.dataType, (NumericType, BooleanType)) for field in rows.schema
    ):
        return True
    decoded_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return (
        decoded_bytes
        <= MAX_EXPANSION * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_parents(
    rows: DataFrame, parents: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a large table with one row per key.

    Unless the table can be broadcast, both sides feed directly from a shuffle into the join. AQE
    needs this plan shape to split a skewed partition across tasks.
    """
    return rows.join(
        broadcast(parents) if fits_broadcast(parents) else parents, key, how
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    no_larger_than: DataFrame | None = None,
    times: int = 1,
) -> DataFrame:
    """Inner or left join to a table with one row per key: broadcast if it fits, otherwise salted.

    The join is null-safe, so a group's aggregates match its rows even when the group key is null.

    Args:
        spread_by: a column of ``rows`` that varies within a key. Its hash is used as a
            deterministic salt, so a retried task sends its rows to the same partitions.
        no_larger_than: a materialized table whose size is an upper bound for ``table``. Pass it
            when ``table`` is a small aggregate of large tables.
        times: the maximum number of rows in ``table`` per row of ``no_larger_than``.
    """
    aliases = {
        name: f"_key_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    aliased_table = table.withColumnsRenamed(aliases)
    key_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    if fits_broadcast(table if no_larger_than is None else no_larger_than, times):
        return rows.join(broadcast(aliased_table), expr(key_condition), how).drop(
            *aliases.values()
        )
    replicated = aliased_table.selectExpr(
        "*", f"explode(sequence(0, {SALTS - 1})) AS _salt"
    )
    salt_condition = f"pmod(hash({spread_by}), {SALTS}) = _salt"
    joined = rows.join(replicated, expr(f"{key_condition} AND {salt_condition}"), how)
    return joined.drop(*aliases.values(), "_salt")


def join_hot(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    hot_in: DataFrame | None = None,
    short_values: bool = False,
) -> DataFrame:
    """Join like ``join_parents``, salting the few hot keys expected in the materialized ``rows``.

    AQE detects skew by size in bytes, and narrow rows sharing a key compress so well that it
    under-splits them. Detecting the hot keys here costs one scan of the key column.

    Args:
        hot_in: materialized rows to scan for hot keys, when ``rows`` is derived from them.
        short_values: skip the decoded size check, as ``parents`` has only ids, names and numbers.
    """
    if (fits_broadcast if short_values else fits_broadcast_decoded)(parents):
        return rows.join(broadcast(parents), key, how)
    hot_keys = (
        (rows if hot_in is None else hot_in).freqItems([key], HOT_KEY_SHARE).first()[0]
    )
    num_salts = when(col(key).isin(hot_keys), HOT_KEY_SALTS).otherwise(1)
    # Null keys never match, so they can be salted without replicating any parent rows.
    num_row_salts = when(col(key).isNull(), HOT_KEY_SALTS).otherwise(num_salts)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_row_salts))
    replicated = parents.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if fits_broadcast(parents):
        replicated = replicated.hint(
            "merge"
        )  # Prevent an auto-broadcast based on file size.
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def roll_up(
    rows: DataFrame, parents: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Join additive measures to the parent columns, for further aggregation by the caller.

    If the join needs a shuffle, the rows are pre-aggregated by key. The join reuses that shuffle,
    and each hot key is reduced to a single row.
    """
    if fits_broadcast(parents):
        return rows.join(broadcast(parents), key).drop(key)
    aggregated = sum_by(
        rows, [name for name in rows.columns if name not in measures], measures
    )
    return aggregated.join(parents, key).drop(key)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table by a small key set with a broadcast semi join; otherwise return it as is.

    ``keys`` must use the table's column names. The result is materialized so that later joins see
    its reduced size. This is only an optimization and never replaces a join.
    """
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return materialize(table.join(broadcast(keys), keys.columns, "left_semi"))


def sum_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the measures by key, keeping their column names, along with any extra aggregates."""
    sums = (expr(f"sum({name}) AS {name}") for name in measures)
    return rows.groupBy(*keys).agg(*sums, *extra_aggs)
