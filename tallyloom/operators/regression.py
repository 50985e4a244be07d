"""Least squares in a single aggregation, using means and covariances as sufficient statistics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, lit

from tallyloom.functions.numeric import all_finite, finite, row_total

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Column means and population covariances. A constant column's covariances are exactly 0."""

    means: np.ndarray
    covariance: np.ndarray


class DescentStep(NamedTuple):
    """The coefficients and mean squared training error after ``step`` gradient descent updates."""

    step: int
    slope: float
    intercept: float
    cost: float


def compute_joint_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute moments over rows where all ``cols`` are finite, or zeros if there are no such rows."""
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    means, has_variance, pair_covariances = (
        df.filter(all_finite(cols))
        .select(
            array(*map(avg, cols)),
            array(*(F.min(name) < F.max(name) for name in cols)),
            array(*(covar_pop(cols[i], cols[j]) for i, j in pairs)),
        )
        .first()
    )
    covariance = np.zeros((len(cols), len(cols)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        if has_variance[i] and has_variance[j]:
            covariance[i, j] = covariance[j, i] = pair_covariance
    return Moments(np.array([mean or 0.0 for mean in means]), covariance)


def least_squares(moments: Moments) -> np.ndarray | None:
    """Regress the last column on the others and return the slopes, or None if not unique."""
    feature_cov = moments.covariance[:-1, :-1]
    target_cov = moments.covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not (np.isfinite(moments.covariance).all() and stddevs.all()):
        return None
    correlation = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, target_cov / stddevs) / stddevs


def linear_regression(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit a linear model with an intercept on the complete rows and add ``prediction`` to all rows.

    The prediction is null where a feature is missing, and for every row if the fit is not unique.
    """
    moments = compute_joint_moments(df, [*features, target])
    slopes = least_squares(moments)
    if slopes is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    means = moments.means.tolist()
    terms = [
        (finite(f) - mean) * slope
        for f, mean, slope in zip(features, means, slopes.tolist())
    ]
    return df.withColumn("prediction", row_total(terms) + means[-1])


def gradient_descent(
    moments: Moments,
    learning_rate: float = 0.1,
    max_steps: int = 10_000,
    min_cost: float = 0.01,
    tolerance: float = 0.0001,
) -> list[DescentStep]:
    """Fit a line by gradient descent on mean squared error, starting from zero coefficients.

    The cost and gradient are exact functions of the moments of x and y, so no step rescans the data.
    """
    mean_x, mean_y = moments.means.tolist()
    (var_x, covariance), (_, var_y) = moments.covariance.tolist()

    def evaluate_step(step: int, slope: float, intercept: float) -> DescentStep:
        bias = slope * mean_x + intercept - mean_y
        cost = var_y - 2 * slope * covariance + slope * slope * var_x + bias * bias
        return DescentStep(step, slope, intercept, cost)

    history = [evaluate_step(0, 0.0, 0.0)]
    while len(history) <= max_steps and history[-1].cost >= min_cost:
        _, slope, intercept, cost = history[-1]
        bias = slope * mean_x + intercept - mean_y
        half_slope_grad = slope * var_x - covariance + bias * mean_x
        history.append(
            evaluate_step(
                len(history),
                slope - learning_rate * 2 * half_slope_grad,
                intercept - learning_rate * 2 * bias,
            )
        )
        if abs(history[-1].cost - cost) < tolerance:
            break
    return history
