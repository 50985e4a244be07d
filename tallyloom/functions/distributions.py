"""Tail probabilities and critical values.

Spark first aggregates the data to one statistic per group, so the pandas UDFs here run only on
aggregated rows. The normal quantile is needed per input row and is therefore a native expression.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    least,
    lit,
    log,
    pandas_udf,
    signum,
    sqrt,
    when,
)
from pyspark.sql.types import DoubleType

from tallyloom.functions.columns import ColumnOrName, column
from tallyloom.functions.numeric import evaluate_polynomial

Z_95 = 1.959964

# Acklam's rational approximation of the normal quantile (relative error 1.2e-9): numerator and
# denominator coefficients for the central region, then for the tails.
_CENTRAL_COEFFICIENTS = (
    (
        -39.69683028665376,
        220.9460984245205,
        -275.9285104469687,
        138.3577518672690,
        -30.66479806614716,
        2.506628277459239,
    ),
    (
        -54.47609879822406,
        161.5858368580409,
        -155.6989798598866,
        66.80131188771972,
        -13.28068155288572,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        -0.007784894002430293,
        -0.3223964580411365,
        -2.400758277161838,
        -2.549732539343734,
        4.374664141464968,
        2.938163982698783,
    ),
    (
        0.007784695709041462,
        0.3224671290700398,
        2.445134137142996,
        3.754408661907416,
        1.0,
    ),
)
_TAIL_PROBABILITY = 0.02425
_TOLERANCE = 1e-15


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) of ``probability``."""
    offset = probability - 0.5
    tail_prob = least(probability, 1 - probability)
    offset_sq = offset * offset
    tail_arg = sqrt(-2 * log(tail_prob))
    central_z = (
        offset
        * evaluate_polynomial(offset_sq, _CENTRAL_COEFFICIENTS[0])
        / evaluate_polynomial(offset_sq, _CENTRAL_COEFFICIENTS[1])
    )
    tail_z = (
        -signum(offset)
        * evaluate_polynomial(tail_arg, _TAIL_COEFFICIENTS[0])
        / evaluate_polynomial(tail_arg, _TAIL_COEFFICIENTS[1])
    )
    return when(tail_prob < _TAIL_PROBABILITY, tail_z).otherwise(central_z)


def chi_square_sf(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the survival function (upper-tail probability) of the chi-square distribution."""
    return _apply_scalar_function(_chi_square_sf, statistic, df)


def f_sf(
    statistic: ColumnOrName, df_top: ColumnOrName, df_bottom: ColumnOrName
) -> Column:
    """Return the survival function (upper-tail probability) of the F distribution."""
    return _apply_scalar_function(_f_sf, statistic, df_top, df_bottom)


def t_two_sided_p_value(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic; ``df`` may be fractional."""
    return f_sf(column(statistic) ** 2, lit(1), df)


def t_critical(alpha: float, df: ColumnOrName) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``."""
    return _apply_scalar_function(
        lambda df: _invert_sf(lambda t: _f_sf(t * t, 1, df), alpha), df
    )


def studentized_range_critical(
    alpha: float, groups: ColumnOrName, df: ColumnOrName
) -> Column:
    """Return the critical studentized range of ``groups`` means at significance level ``alpha``."""
    return _apply_scalar_function(
        lambda k, df: _invert_sf(lambda q: _studentized_range_sf(q, k, df), alpha),
        groups,
        df,
    )


def _apply_scalar_function(
    function: Callable[..., float], *arguments: ColumnOrName
) -> Column:
    """Apply ``function`` once per distinct row of a batch; null unless all arguments are finite."""

    @pandas_udf(DoubleType())
    def distribution(rows: pd.Series) -> pd.Series:
        cached_function = cache(function)
        values = [
            cached_function(*row.tolist()) if np.isfinite(row).all() else None
            for row in rows
        ]
        return pd.Series(values, dtype="float64")

    arg_columns = [
        coalesce(column(arg).cast("double"), lit(math.nan)) for arg in arguments
    ]
    return distribution(array(*arg_columns))


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) by Lentz's method, given infinite (a, b) terms."""
    tiny = 1e-300
    value = c = b0 or tiny
    d = 0.0
    for a, b in terms:
        c = b + a / c or tiny
        d = 1 / (b + a * d or tiny)
        value *= c * d
        if not abs(c * d - 1) > _TOLERANCE:
            break
    return value


def _stirling_error(x: float) -> float:
    """Return ln Gamma(x) minus Stirling's approximation, which avoids cancellation for large x."""
    if x > 100:
        return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return math.lgamma(x) - (x - 0.5) * math.log(x) + x - 0.5 * math.log(2 * math.pi)


def _log_ratio(numerator: float, denominator: float, difference: float) -> float:
    """Return ln(numerator / denominator), given an accurate value of their difference."""
    if abs(difference) < denominator / 2:
        return math.log1p(difference / denominator)
    return math.log(numerator / denominator)


def _incomplete_beta(x: float, y: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function for small x, where y = 1 - x."""

    def terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    total, delta = a + b, x * b - y * a
    exponent = a * _log_ratio(x * total, a, delta) + b * _log_ratio(
        y * total, b, -delta
    )
    exponent += _stirling_error(total) - _stirling_error(a) - _stirling_error(b)
    prefactor = math.exp(exponent) * math.sqrt(a * b / (2 * math.pi * total))
    return prefactor / (a * _continued_fraction(1.0, terms()))


def _f_sf(statistic: float, df_top: float, df_bottom: float) -> float:
    if df_top <= 0 or df_bottom <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    a, b = df_bottom / 2, df_top / 2
    x = a / (a + b * statistic)
    y = b * statistic / (a + b * statistic)
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, y, a, b)
    return 1 - _incomplete_beta(y, x, b, a)


def _chi_square_sf(statistic: float, df: float) -> float:
    if df <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    a, x = df / 2, statistic / 2
    exponent = a * _log_ratio(x, a, x - a) + (a - x) - _stirling_error(a)
    prefactor = math.exp(exponent) * math.sqrt(a / (2 * math.pi))
    if x > a + 1:
        terms = ((m * (a - m), x + 2 * m + 1 - a) for m in count(1))
        return prefactor / _continued_fraction(x + 1 - a, terms)
    term = series = 1 / a
    while term > series * _TOLERANCE:
        a += 1
        term *= x / a
        series += term
    return 1 - prefactor * series


def _studentized_range_sf(q: float, groups: float, df: float) -> float:
    """Integrate numerically over the minimum normal mean and the log sample standard deviation."""
    if df <= 0:
        return math.nan
    normal_cdf = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)))
    z_min = np.linspace(-8, 8, 81)
    density = np.exp(-(z_min**2) / 2)
    bound = 6 / math.sqrt(df)
    log_scale = np.arange(-bound - 25 / df, bound, min(0.1, bound / 16))
    weight = np.exp(df * (log_scale - np.expm1(2 * log_scale) / 2))
    interval_prob = normal_cdf(z_min + q * np.exp(log_scale)[:, None]) - normal_cdf(
        z_min
    )
    range_cdf = groups * interval_prob ** (groups - 1) @ density / density.sum()
    return 1 - float(weight @ range_cdf / weight.sum())


def _invert_sf(sf: Callable[[float], float], probability: float) -> float:
    """Solve ``sf(x) = probability`` by bisection, for a decreasing survival function ``sf``."""
    low, high = 0.0, 1.0
    if math.isnan(sf(high)):
        return math.nan
    while sf(high) > probability:
        low, high = high, 2 * high
    for _ in range(42):
        mid = (low + high) / 2
        low, high = (mid, high) if sf(mid) > probability else (low, mid)
    return (low + high) / 2
