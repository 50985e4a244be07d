"""Non-seasonal ARIMA for many series, distributed by Spark. Each task fits one series at a time.

Coefficients maximise the conditional Gaussian likelihood. Order selection uses the stepwise search
of Hyndman and Khandakar (2008), starting from (0, 0).
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, log, size

from tallyloom.functions.distributions import Z_95, chi_square_sf
from tallyloom.operators.stationarity import (
    select_differencing_order,
    is_constant_after_differencing,
    make_series_udf,
    collect_series_arrays,
)
from tallyloom.operators.timeseries import Series

MAX_ITERATIONS = 60
MIN_IMPROVEMENT = 1e-7
# Upper bound on the modulus of inverse roots, which keeps models stationary and invertible.
MAX_INVERSE_ROOT = 0.999
# Gradients are treated as linearly dependent if their correlation matrix has a smaller eigenvalue.
SINGULARITY_TOLERANCE = 1e-12

_ORDER_SEARCH_SCHEMA = """train_days int, d int, p int, q int, ar array<double>, ma array<double>, aic double,
    baseline_aic double, tried array<struct<p: int, q: int, aic: double>>"""
_FORECAST_SCHEMA = """ar array<double>, ma array<double>, constant double, sigma double,
    converged boolean, residuals array<double>, forecast array<double>, half_width array<double>,
    terms array<struct<term: string, estimate: double, std_error: double>>"""


class ArmaModel(NamedTuple):
    """A fitted ARMA model. Residuals exclude the first ``len(ar)`` observations."""

    ar: np.ndarray
    ma: np.ndarray
    constant: float
    residuals: np.ndarray
    aic: float
    converged: bool = True


def auto_arima(
    df: DataFrame, series: Series, max_p: int = 5, max_d: int = 2, max_q: int = 5
) -> DataFrame:
    """Select each series' order: ``d`` by KPSS tests, then ``p`` and ``q`` stepwise by AIC.

    Returns one row per series with its ``history``, the selected model, and all evaluated orders
    in ``tried``. An order's AIC is null if its fit failed.
    """
    search_udf = make_series_udf(
        partial(_search_order, max_p=max_p, max_d=max_d, max_q=max_q),
        _ORDER_SEARCH_SCHEMA,
    )
    models_df = collect_series_arrays(df, series).withColumn(
        "model", search_udf("history")
    )
    return models_df.select(*series.keys, "history", "model.*")


def arima_forecast(orders_df: DataFrame, horizon: str) -> DataFrame:
    """Fit each row's ``(p, d, q)`` to its ``history`` and forecast ``horizon`` steps.

    Adds the struct ``fit`` with the coefficients, the training residuals and, for each step, the
    mean ``forecast`` and the ``half_width`` of its 95% interval. Its fields are null if the fit
    fails. Only undifferenced models have a constant. ``converged`` is false if the fit was still
    improving after ``MAX_ITERATIONS`` iterations.
    """
    forecast_udf = make_series_udf(_forecast, _FORECAST_SCHEMA)
    order_cols = (coalesce(name, lit(-1)) for name in "pdq")
    return orders_df.withColumn("fit", forecast_udf("history", *order_cols, horizon))


def coefficient_tests(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a z-test and confidence interval per ``term`` of each :func:`arima_forecast` model.

    The terms are ``const`` (the process mean), ``ar1``..., ``ma1``... and ``sigma2``. Standard
    errors use the outer product of the per-observation log-likelihood gradients (OPG), and are null
    if that matrix is singular. Failed fits and constant series produce no rows.
    """
    num_obs = size("fit.residuals")
    num_params = size("fit.terms")
    log_likelihood = -num_obs / 2 * (log(2 * math.pi * col("fit.sigma") ** 2) + 1)
    estimate = col("estimate")
    std_error = col("std_error")
    return models_df.select("*", inline("fit.terms")).select(
        *keys,
        "term",
        *"pdq",
        estimate,
        std_error,
        (estimate / std_error).alias("z_value"),
        chi_square_sf((estimate / std_error) ** 2, lit(1)).alias("p_value"),
        (estimate - Z_95 * std_error).alias("ci_low"),
        (estimate + Z_95 * std_error).alias("ci_high"),
        num_obs.alias("observations"),
        log_likelihood.alias("log_likelihood"),
        (2 * num_params - 2 * log_likelihood).alias("aic"),
        (num_params * log(num_obs) - 2 * log_likelihood).alias("bic"),
    )


def _search_order(history: np.ndarray, max_p: int, max_d: int, max_q: int) -> dict:
    d = select_differencing_order(history, max_d)
    result = {"train_days": len(history), "d": d}
    if is_constant_after_differencing(history, d):
        return result | {"p": 0, "q": 0, "ar": [], "ma": [], "tried": []}
    differenced = np.diff(history, d)
    fits: dict[tuple[int, int], ArmaModel | None] = {}
    current_order, best_order = None, (0, 0)
    while best_order != current_order:
        current_order = best_order
        for p, q in product(
            *(range(max(order - 1, 0), order + 2) for order in current_order)
        ):
            if p <= max_p and q <= max_q and (p, q) not in fits:
                fits[p, q] = fit_arma(differenced, p, q, with_constant=d < 2)
        best_order = min(
            fits, key=lambda order: fits[order].aic if fits[order] else math.inf
        )
    result["tried"] = [
        {"p": p, "q": q, "aic": fit and fit.aic} for (p, q), fit in fits.items()
    ]
    if best_fit := fits[best_order]:
        result |= {
            "p": best_order[0],
            "q": best_order[1],
            "ar": best_fit.ar,
            "ma": best_fit.ma,
            "aic": best_fit.aic,
        }
        result["baseline_aic"] = fits[0, 0] and fits[0, 0].aic
    return result


def _forecast(history: np.ndarray, p: int, d: int, q: int, horizon: int) -> dict:
    if min(p, d, q) < 0:
        return {}
    differenced = np.diff(history, d)
    if p == q == 0:
        constant = 0.0 if d else history[-1] + np.mean(history - history[-1])
        model = ArmaModel(
            np.empty(0), np.empty(0), constant, differenced - constant, math.nan
        )
    elif not (model := fit_arma(differenced, p, q, with_constant=d == 0)):
        return {}
    # Multiply the AR and differencing polynomials to get a single recursion on the original scale.
    lag_polynomial = np.convolve(np.r_[1.0, -model.ar], np.poly(np.ones(d)))
    ma_terms = np.convolve(model.residuals, np.r_[1.0, model.ma])[
        len(model.residuals) :
    ]
    extended = np.r_[
        history, model.constant + np.r_[ma_terms, np.zeros(horizon)][:horizon]
    ]
    for step in range(len(history), len(extended)):
        extended[step] -= lag_polynomial[:0:-1] @ extended[step - p - d : step]
    sigma = math.sqrt(np.mean(model.residuals**2))
    impulse_response = np.convolve(
        _invert_polynomial(lag_polynomial, horizon), np.r_[1.0, model.ma]
    )[:horizon]
    return model._asdict() | {
        "sigma": sigma,
        "forecast": extended[len(history) :],
        "half_width": Z_95 * sigma * np.sqrt(np.cumsum(impulse_response**2)),
        "terms": (
            []
            if is_constant_after_differencing(history, d)
            else _summarize_coefficients(differenced, model, with_mean=d == 0)
        ),
    }


def _summarize_coefficients(
    values: np.ndarray, model: ArmaModel, with_mean: bool
) -> list[dict]:
    p = len(model.ar)
    q = len(model.ma)
    residuals = model.residuals
    variance = np.mean(residuals**2)
    mean = model.constant / (1 - model.ar.sum())
    estimates = {"const": mean} if with_mean else {}
    for prefix, coefficients in (("ar", model.ar), ("ma", model.ma)):
        estimates |= {
            f"{prefix}{lag}": value for lag, value in enumerate(coefficients, start=1)
        }
    mean_regressor = np.full((len(residuals), int(with_mean)), 1 - model.ar.sum())
    regressors = np.c_[
        mean_regressor,
        _build_lag_matrix(values - mean, p)[p:],
        _build_lag_matrix(residuals, q),
    ]
    jacobian = _make_inverse_ma_filter(model.ma, len(residuals))(regressors.T)
    gradients = (
        np.vstack([jacobian * residuals, (residuals**2 / variance - 1) / 2]) / variance
    )
    norms = np.linalg.norm(gradients, axis=1)
    std_errors = [None] * len(norms)
    if norms.all() and norms[-1] * variance > SINGULARITY_TOLERANCE:
        correlation = gradients @ gradients.T / np.outer(norms, norms)
        if np.linalg.eigvalsh(correlation)[0] > SINGULARITY_TOLERANCE:
            std_errors = np.sqrt(np.linalg.inv(correlation).diagonal()) / norms
    term_stats = zip((estimates | {"sigma2": variance}).items(), std_errors)
    return [
        {"term": term, "estimate": value, "std_error": std_error}
        for (term, value), std_error in term_stats
    ]


def fit_arma(
    values: np.ndarray, p: int, q: int, with_constant: bool
) -> ArmaModel | None:
    """Fit an ARMA(p, q) model by conditional sum of squares.

    Returns None if the series is too short for the order, or if the residual variance is
    effectively zero.
    """
    num_obs = len(values) - p
    num_params = p + q + with_constant
    if num_obs <= num_params + 1:
        return None
    mean = values.mean() if with_constant else 0.0
    target = values[p:] - mean
    regressors = np.c_[
        _build_lag_matrix(values - mean, p)[p:], np.ones((num_obs, int(with_constant)))
    ]
    white_noise_fit = np.empty(0), target, True
    params, residuals, converged = (
        _fit_least_squares(target, regressors, p, q) if num_params else white_noise_fit
    )
    variance = residuals @ residuals / num_obs
    if not variance > 1e-20 * np.mean((values - mean) ** 2):
        return None
    ar = params[:p]
    ma = params[num_params - q :]
    constant = params[p] + mean * (1 - ar.sum()) if with_constant else 0.0
    aic = len(values) * (math.log(2 * math.pi * variance) + 1) + 2 * (num_params + 1)
    return ArmaModel(ar, ma, float(constant), residuals, aic, converged)


def _fit_least_squares(
    target: np.ndarray, regressors: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run Levenberg-Marquardt, starting from a white noise model.

    Returns the coefficients (MA last), the residuals and whether the fit converged.
    """
    num_regressors = regressors.shape[1]
    params = np.zeros(num_regressors + q)
    residuals = target
    damping = 1e-3
    inverse_ma_filter = _make_inverse_ma_filter(params[num_regressors:], len(target))
    for _ in range(MAX_ITERATIONS):
        jacobian = inverse_ma_filter(
            np.vstack([regressors.T, _build_lag_matrix(residuals, q).T])
        )
        hessian = jacobian @ jacobian.T
        neg_gradient = jacobian @ residuals
        previous_sse = residuals @ residuals
        while damping < 1e8:
            ridge = np.diag(damping * hessian.diagonal() + 1e-300)
            trial_params = params + np.linalg.solve(hessian + ridge, neg_gradient)
            if _is_stable(-trial_params[:p]) and _is_stable(
                trial_params[num_regressors:]
            ):
                inverse_ma_filter = _make_inverse_ma_filter(
                    trial_params[num_regressors:], len(target)
                )
                trial_residuals = inverse_ma_filter(
                    target - regressors @ trial_params[:num_regressors]
                )
                if trial_residuals @ trial_residuals < previous_sse:
                    params = trial_params
                    residuals = trial_residuals
                    damping = max(damping / 3, 1e-9)
                    break
            damping *= 5
        if previous_sse - residuals @ residuals <= MIN_IMPROVEMENT * previous_sse:
            return params, residuals, True
    return params, residuals, False


def _is_stable(coefficients: np.ndarray) -> bool:
    """Return whether the inverse roots of 1 + c1 B + c2 B^2 + ... lie within ``MAX_INVERSE_ROOT``.

    Uses the Schur-Cohn test.
    """
    terms = [
        c / MAX_INVERSE_ROOT**power
        for power, c in enumerate(coefficients.tolist(), start=1)
    ]
    while terms:
        reflection = terms.pop()
        if not abs(reflection) < 1:
            return False
        terms = [
            (a - reflection * b) / (1 - reflection * reflection)
            for a, b in zip(terms, reversed(terms))
        ]
    return True


def _build_lag_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    """Return a matrix whose column j is ``values`` lagged by j + 1 steps, padded with zeros."""
    matrix = np.zeros((len(values), num_lags))
    for lag in range(1, num_lags + 1):
        matrix[lag:, lag - 1] = values[:-lag]
    return matrix


def _invert_polynomial(polynomial: np.ndarray, length: int) -> np.ndarray:
    """Compute the power series of 1 / polynomial, doubling the number of terms per iteration."""
    series = np.ones(1)
    while len(series) < length:
        remainder = np.append(np.convolve(series, polynomial)[len(series) :], 0.0)
        series = np.concatenate(
            [series, -np.convolve(series, remainder)[: len(series)]]
        )
    return series[: max(length, 1)]


def _make_inverse_ma_filter(
    ma: np.ndarray, length: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the inverse MA filter to each row of ``length`` values."""
    if not ma.any():
        return lambda signals: signals
    fft_size = 1 << (2 * length).bit_length()
    frequency_response = np.fft.rfft(
        _invert_polynomial(np.append(1.0, ma), length), fft_size
    )
    return lambda signals: np.fft.irfft(
        np.fft.rfft(signals, fft_size) * frequency_response, fft_size
    )[..., :length]
