"""Distributed solver for sparse linear systems with one unknown per DataFrame row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from plangauge.operators.joins import join_hot
from plangauge.runtime.workspace import materialize


def solve_symmetric(
    unknowns: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve a positive definite system with Jacobi-preconditioned conjugate gradients.

    Each iteration needs one join and one materialization: the Chronopoulos and Gear (1989)
    recurrences allow all three aggregates to be observed during the write. Returns ``id, value``.

    Args:
        unknowns: ``id``, the matrix's ``diagonal`` and the right-hand side ``target``.
        off_diagonal: materialized ``id, other, weight`` entries from both triangles of the matrix.
        tolerance: convergence threshold for the maximum absolute residual.
    """
    zeros = ("0d AS value", "0d AS direction", "0d AS image")
    state = unknowns.selectExpr("id", "diagonal", "double(target) AS residual", *zeros)
    previous = None
    for _ in range(max_iterations):
        scaled = state.selectExpr("id AS other", "residual / diagonal AS scaled")
        terms = join_hot(
            off_diagonal, scaled, "other", "inner", spread_by="id", short_values=True
        )
        row_sums = terms.groupBy("id").agg(expr("sum(weight * scaled) AS pull"))
        metrics = Observation()
        state = materialize(
            state.join(row_sums, "id", "left")
            .selectExpr(*state.columns, "residual + coalesce(pull, 0) AS product")
            .observe(
                metrics,
                expr("coalesce(max(abs(residual)), 0) AS worst"),
                expr("sum(residual * residual / diagonal) AS norm"),
                expr("sum(product * residual / diagonal) AS curvature"),
            )
        )
        max_residual, norm, curvature = (
            metrics.get[name] for name in ("worst", "norm", "curvature")
        )
        if max_residual <= tolerance:
            return state.select("id", "value")
        beta = norm / previous[0] if previous else 0.0
        alpha = norm / (curvature - (beta * norm / previous[1] if previous else 0.0))
        previous = norm, alpha
        direction_sql = f"(residual / diagonal + {beta!r}d * direction)"
        matvec_sql = f"(product + {beta!r}d * image)"
        state = state.selectExpr(
            "id",
            "diagonal",
            f"residual - {alpha!r}d * {matvec_sql} AS residual",
            f"value + {alpha!r}d * {direction_sql} AS value",
            f"{direction_sql} AS direction",
            f"{matvec_sql} AS image",
        )
    raise ArithmeticError(
        f"no solution within {tolerance} after {max_iterations} steps"
    )
