"""Reproducible k-means on numeric columns.

MLlib's k-means seeds from per-partition samples and may leave a group empty. Published groupings
must come out the same on any cluster, so here seeds are drawn by hash and centres are summed as
decimals. Each step is one aggregation that returns at most ``k`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

Point = tuple[float, ...]


def k_means(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's ``group`` and its ``distance`` to that group's mean.

    There are ``k`` non-empty groups, or one per distinct point if there are fewer. No other
    group's mean is nearer by more than twice the tolerance. ``key`` must be unique, and
    ``points`` is read several times, so it should be stored or cached.
    """
    centres = _init_centres(points, key, features, [], k)
    means = _compute_centroids(points, features, centres) if centres else []
    while (
        len(means) < len(centres)
        or max(map(math.dist, centres, means), default=0) > tolerance
    ):
        centres = _init_centres(points, key, features, means, len(centres))
        means = _compute_centroids(points, features, centres)
    grouped = points.withColumn("group", _nearest_centre(features, centres))
    return grouped.withColumn(
        "distance", sqrt(get(_squared_distances(features, means), "group"))
    )


def _init_centres(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    centres: Sequence[Point],
    k: int,
) -> list[Point]:
    """Add centres up to ``k``, drawing points in proportion to their squared gap (k-means++)."""
    centres = list(centres)
    while len(centres) < k:
        gap = array_min(_squared_distances(features, centres)) if centres else lit(1.0)
        uniform = (pmod(xxhash64(key, lit(len(centres))), lit(2**52)) + 1) / 2**52
        # The least of exponential draws with these rates is a draw in proportion to them.
        drawn = (
            points.filter(gap > 0)
            .orderBy(-log(uniform) / gap, key)
            .select(*features)
            .first()
        )
        if drawn is None:
            break
        centres.append(tuple(drawn))
    return centres


def _compute_centroids(
    points: DataFrame, features: Sequence[str], centres: list[Point]
) -> list[Point]:
    """The mean of the points nearest to each centre, for the centres that have any."""
    sums = (F.sum(col(name).cast("decimal(28,18)")) for name in features)
    groups = (
        points.groupBy(_nearest_centre(features, centres))
        .agg(count("*"), *sums)
        .collect()
    )
    return [
        tuple(float(total / size) for total in totals)
        for _, size, *totals in sorted(groups)
    ]


def _nearest_centre(features: Sequence[str], centres: Sequence[Point]) -> Column:
    gaps = _squared_distances(features, centres)
    return (array_position(gaps, array_min(gaps)) - 1).cast("int")


def _squared_distances(features: Sequence[str], centres: Sequence[Point]) -> Column:
    gaps = (
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)" for name, value in zip(features, centre)
        )
        for centre in centres
    )
    return expr(f"CAST(array({', '.join(gaps)}) AS array<double>)")
