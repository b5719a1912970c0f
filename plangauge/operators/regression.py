"""Single-pass ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """Regression result: the row count, and the intercept followed by one slope per predictor."""

    rows: int
    coefficients: tuple[float | None, ...]


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], response: str
) -> LinearFit:
    """Regress the response on non-null predictors.

    All coefficients are ``None`` if there is no unique solution, whereas MLlib would silently
    return one of the many solutions of a singular problem. Spark computes the means and
    covariances, and only that small matrix is solved on the driver.
    """
    columns = [*predictors, response]
    count, means, covariances, all_predictors_vary = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({x}, {y})' for x in predictors for y in columns)})",
        " AND ".join(f"min({name}) < max({name})" for name in predictors),
    ).first()
    singular_fit = LinearFit(count, (None,) * len(columns))
    if not all_predictors_vary:
        return singular_fit
    cov_matrix = np.reshape(covariances, (len(predictors), len(columns)))
    cov_xx = cov_matrix[:, :-1]
    cov_xy = cov_matrix[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return singular_fit
    slopes = np.linalg.solve(cov_xx, cov_xy)
    return LinearFit(
        count, (float(means[-1] - slopes @ means[:-1]), *map(float, slopes))
    )
