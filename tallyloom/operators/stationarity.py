"""Stationarity tests that run on one series at a time inside Spark tasks."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf
from pyspark.sql.types import StructType

from tallyloom.functions.columns import collect_list_ordered
from tallyloom.functions.numeric import evaluate_polynomial
from tallyloom.operators.timeseries import Series
from tallyloom.runtime import spread

SIGNIFICANCE_LEVEL = 0.05
KPSS_CRITICAL_5 = 0.463
# Relative tolerance below which a singular value or residual is treated as rounding error.
_ZERO_TOLERANCE = 1e-10

# MacKinnon (1994), constant-only case: the p-value's z-score as a polynomial in the test statistic,
# highest power first, for statistics <= -1.61 and > -1.61 respectively.
_SMALL_P_COEFFS = (0.038269, 1.4412, 2.1659)
_LARGE_P_COEFFS = (-0.010368, -0.12745, 0.93202, 1.7339)
# MacKinnon (2010), constant-only case: critical values as polynomials in 1 / observations.
_CRITICAL_VALUE_COEFFS = {
    "critical_1": (-79.433, -16.786, -6.5393, -3.43035),
    "critical_5": (-40.04, -4.234, -2.8903, -2.86154),
    "critical_10": (0.0, -2.809, -1.5384, -2.56677),
}


def collect_series_arrays(df: DataFrame, series: Series) -> DataFrame:
    """Collect each series into a time-ordered ``history`` array and distribute rows across cores."""
    history = (
        collect_list_ordered(series.value, series.ts)
        .cast("array<double>")
        .alias("history")
    )
    return spread(df.groupBy(*series.keys).agg(history))


def make_series_udf(func: Callable[..., dict], schema: str) -> Callable:
    """Wrap a function of one series' columns in a pandas UDF that returns a struct.

    Fields missing from the function's result are null.
    """
    return_type = StructType.fromDDL(schema)

    @pandas_udf(return_type)
    def apply(*columns: pd.Series) -> pd.DataFrame:
        results = [func(*row) for row in zip(*columns)]
        return pd.DataFrame(
            {n: [r.get(n) for r in results] for n in return_type.names}, dtype=object
        )

    return apply


def adf_test(df: DataFrame, series: Series) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, selecting the lag order by AIC.

    Results are null for a series if any candidate regression fits perfectly or is rank-deficient.
    """
    adf_udf = make_series_udf(
        _compute_adf,
        "lags_used int, observations int, statistic double, p_value double",
    )
    inverse_n = 1 / col("observations")
    return (
        collect_series_arrays(df, series)
        .select(*series.keys, adf_udf("history").alias("test"))
        .select(*series.keys, "test.*")
        .withColumns(
            {
                name: evaluate_polynomial(inverse_n, coeffs)
                for name, coeffs in _CRITICAL_VALUE_COEFFS.items()
            }
        )
        .withColumn("stationary", col("p_value") <= SIGNIFICANCE_LEVEL)
    )


def _compute_adf(values: np.ndarray) -> dict:
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    common_sample_size = len(values) - 1 - max_lags
    if common_sample_size <= max_lags + 2:
        return {}
    r_factor = _lag_regression_r_factor(values, max_lags)
    singular_values = np.linalg.svd(r_factor, compute_uv=False)
    if singular_values[-1] <= _ZERO_TOLERANCE * singular_values[0]:
        return {}
    # The candidate models are nested, so one QR factorization gives every residual sum of squares.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin(
            common_sample_size * np.log(rss / common_sample_size)
            + 2 * np.arange(max_lags + 1)
        )
    )
    r_factor = _lag_regression_r_factor(values, lags)
    observations = len(values) - 1 - lags
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(observations - lags - 2)
    statistic = float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return {
        "lags_used": lags,
        "observations": observations,
        "statistic": statistic,
        "p_value": _unit_root_p_value(statistic),
    }


def _lag_regression_r_factor(values: np.ndarray, lags: int) -> np.ndarray:
    """Return R from the QR factorization of [constant, lagged level, lagged diffs, diff]."""
    normalized = (values - values.mean()) / (np.ptp(values) or 1.0)
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(normalized), lags + 1)[
        :, ::-1
    ]
    lagged_level = normalized[lags:-1]
    design = np.column_stack(
        [np.ones_like(lagged_level), lagged_level, diffs[:, 1:], diffs[:, 0]]
    )
    return np.linalg.qr(design, mode="r")


def _unit_root_p_value(statistic: float) -> float:
    if not -18.83 <= statistic <= 2.74:
        return float(statistic > 0)
    z_score = np.polyval(
        _SMALL_P_COEFFS if statistic <= -1.61 else _LARGE_P_COEFFS, statistic
    )
    return 0.5 * math.erfc(-z_score / math.sqrt(2))


def is_constant_after_differencing(values: np.ndarray, d: int) -> bool:
    """Return whether the series is constant, up to rounding error, after differencing ``d`` times."""
    return np.ptp(np.diff(values, d)) <= 16 * np.spacing(np.abs(values).max())


def kpss_statistic(values: np.ndarray) -> float:
    """Compute the level KPSS statistic with Bartlett weights (Kwiatkowski et al. 1992)."""
    n = len(values)
    residuals = values - values.mean()
    lags = min(math.floor(4 * (n / 100) ** 0.25), n - 1)
    scaled_long_run_var = residuals @ residuals + 2 * sum(
        (1 - lag / (lags + 1)) * (residuals[lag:] @ residuals[:-lag])
        for lag in range(1, lags + 1)
    )
    return float((np.cumsum(residuals) ** 2).sum() / (n * scaled_long_run_var))


def select_differencing_order(values: np.ndarray, max_d: int) -> int:
    """Return the lowest order at which the series is constant or passes KPSS, capped at ``max_d``."""
    for d in range(max_d):
        if (
            is_constant_after_differencing(values, d)
            or kpss_statistic(np.diff(values, d)) <= KPSS_CRITICAL_5
        ):
            return d
    return max_d
