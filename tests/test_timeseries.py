"""Test time series operators and forecasts.

Results are checked against hand-written cases, brute-force reference implementations and
simulated processes with known parameters.
"""

import datetime
import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.operators import timeseries
from tallyloom.operators.arima import (
    arima_forecast,
    auto_arima,
    coefficient_tests,
    fit_arma,
)
from tallyloom.operators.recurrent import Lstm, fit_lstm, lstm_forecast
from tallyloom.operators.stationarity import (
    adf_test,
    kpss_statistic,
    collect_series_arrays,
)
from tests.support import get_executed_plan, collect_dicts, collect_tuples

SERIES = timeseries.Series(("key",), "day", "x")
START_DATE = datetime.date(2022, 1, 1)


@pytest.fixture(scope="module")
def panel(table):
    def make_panel(**series):
        rows = [
            (k, START_DATE + datetime.timedelta(n), x)
            for k, xs in series.items()
            for n, x in enumerate(xs)
        ]
        return table(rows, "key string, day date, x double")

    return make_panel


def _collect_in_time_order(df, column):
    return [row[column] for row in collect_dicts(df, "key", "day")]


def _simulate_arma(ar, ma, length, seed=0):
    shocks = np.random.default_rng(seed).normal(size=length)
    values = np.zeros(length)
    for t in range(1, length):
        values[t] = ar * values[t - 1] + shocks[t] + ma * shocks[t - 1]
    return values


def test_smoothing_backfills_leading_rows_and_requires_full_window(panel):
    smoothed = timeseries.smooth_series(panel(a=range(1, 10), b=[1, 2]), SERIES)
    assert get_executed_plan(smoothed).count("Exchange") == 1
    assert _collect_in_time_order(smoothed, "smoothed") == [4] * 7 + [5, 6, None, None]


def test_fill_gaps_does_not_cross_series_boundaries(panel):
    df = panel(a=[None, 1, None], b=[None, 2])
    assert _collect_in_time_order(timeseries.fill_gaps(df, SERIES), "x") == [
        None,
        1,
        1,
        None,
        2,
    ]
    assert _collect_in_time_order(
        timeseries.fill_gaps(df, SERIES, "backward"), "x"
    ) == [1, 1, None, 2, 2]


def test_resample_weekly_fills_missing_weeks_with_zero(panel):
    df = panel(a=[None, 1, 1, *[None] * 13, 1]).dropna()
    weeks = collect_tuples(timeseries.resample_weekly(df, SERIES), "week_end", "x")
    assert [(week_end.day, total) for week_end, total in weeks] == [
        (2, 1),
        (9, 1),
        (16, 0),
        (23, 1),
    ]


@pytest.mark.parametrize("pattern", [[3, -1, 0, 2, -4, 1, -1], [2, -3, 0, 1]])
def test_decomposition_recovers_linear_trend_and_seasonality(panel, pattern):
    values = [10 + 2 * t + seasonal for t, seasonal in enumerate(pattern * 4)]
    components = timeseries.seasonal_decompose(
        panel(a=values, short=pattern), SERIES, len(pattern)
    )
    assert _collect_in_time_order(components, "seasonal") == pytest.approx(
        pattern * 4, abs=1e-9
    )
    assert _collect_in_time_order(components, "trend") == pytest.approx(
        [10 + 2 * t for t in range(len(values))]
    )


def test_time_split_uses_62_of_90_days_for_training(panel):
    horizons = _collect_in_time_order(
        timeseries.time_split(panel(a=range(90)), SERIES), "horizon"
    )
    assert horizons == list(range(-61, 29))


def test_qq_points_pair_sorted_values_with_normal_quantiles(panel):
    values = [3.0, -1.0, 3.0, 7.0]
    points = collect_tuples(
        timeseries.qq_points(panel(a=values), SERIES), "position", "x", "line_value"
    )
    fitted = NormalDist(np.mean(values), np.std(values))
    assert points == [
        pytest.approx((n, x, fitted.inv_cdf(n / 5)))
        for n, x in enumerate(sorted(values), 1)
    ]


def _adf_by_separate_fits(values):
    diffs = np.diff(values)
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)

    def fit_ols(lags, start):
        indices = np.arange(start, len(diffs))
        design = np.column_stack(
            [
                indices * 0 + 1,
                values[indices],
                *(diffs[indices - k - 1] for k in range(lags)),
            ]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[indices])
        std_error = math.sqrt(
            rss / (len(indices) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(indices) * math.log(rss / len(indices)) + 2 * lags,
            len(indices),
            coefficients[1] / std_error,
        )

    best_lags = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
    return best_lags, *fit_ols(best_lags, best_lags)[1:]


def test_adf_matches_separate_regressions_and_returns_null_for_perfect_fits(panel):
    series = {
        "calm": 50 + _simulate_arma(0.3, 0.6, 300),
        "walk": _simulate_arma(1.0, 0.0, 120),
        "tiny": _simulate_arma(0.9, 0, 30),
    }
    df = panel(**series, constant=[2] * 50, line=[t / 7 for t in range(50)])
    results = {row["key"]: row for row in collect_dicts(adf_test(df, SERIES))}
    for key, values in series.items():
        actual = [
            results[key][column]
            for column in ("lags_used", "observations", "statistic")
        ]
        assert actual == pytest.approx(_adf_by_separate_fits(values))
    assert [
        results[key]["stationary"] for key in ("calm", "walk", "constant", "line")
    ] == [True, False, None, None]
    critical_values = [results["calm"][f"critical_{level}"] for level in (1, 5, 10)]
    assert critical_values == pytest.approx([-3.453, -2.871, -2.572], abs=0.002)


def test_kpss_statistic_matches_hand_computed_value():
    assert kpss_statistic(np.array([1.0, 2.0, 3.0, 4.0])) == pytest.approx(
        8.5 / (4 * 6.25)
    )


def test_fit_arma_recovers_true_coefficients():
    model = fit_arma(20 + _simulate_arma(0.7, 0.4, 4000), 1, 1, with_constant=True)
    assert (model.ar[0], model.ma[0], model.residuals.std()) == pytest.approx(
        (0.7, 0.4, 1), abs=0.04
    )
    assert model.constant / (1 - model.ar[0]) == pytest.approx(20, abs=0.3)
    assert fit_arma(np.arange(6.0), 3, 3, with_constant=True) is None


def test_auto_arima_selects_stable_model_at_local_aic_minimum(panel):
    walk = np.cumsum(_simulate_arma(0.5, 0, 300, seed=2))
    df = panel(
        calm=_simulate_arma(0.4, 0, 300, seed=2),
        flat=[3] * 40,
        line=np.arange(40) / 7,
        walk=walk,
    )
    stationary, constant, linear, walk = collect_dicts(auto_arima(df, SERIES), "key")
    assert [model["d"] for model in (stationary, constant, linear, walk)] == [
        0,
        0,
        1,
        1,
    ]
    assert [(m["p"], m["q"], m["ar"], m["aic"]) for m in (constant, linear)] == [
        (0, 0, [], None)
    ] * 2
    for model in (stationary, walk):
        aic_by_order = {
            (order["p"], order["q"]): order["aic"] for order in model["tried"]
        }
        neighbors = product(
            *(range(max(model[n] - 1, 0), min(model[n] + 2, 6)) for n in "pq")
        )
        assert (
            model["aic"]
            == min(aic_by_order[order] for order in neighbors)
            < model["baseline_aic"]
        )
        roots = np.r_[
            np.roots([1, *np.negative(model["ar"])]), np.roots([1, *model["ma"]])
        ]
        assert len(roots) == model["p"] + model["q"] and (abs(roots) < 1).all()


def test_arima_forecasts_match_closed_form_solutions(table):
    history = (5 + _simulate_arma(0.7, 0.4, 200)).tolist()
    orders = [
        (0, 0, 1, 0, [1.0, 3.0, 1.0, 3.0]),
        (1, 0, 2, 0, [1.0, 2.0, 3.0]),
        (2, 1, 0, 1, history),
    ]
    df = table(
        [*orders, (3, None, 1, None, history)],
        "k int, p int, d int, q int, history array<double>",
    )
    fits = collect_dicts(arima_forecast(df.withColumn("ahead", lit(3)), "ahead"), "k")
    walk, linear, arma, failed = (row["fit"] for row in fits)
    assert (walk["forecast"], linear["forecast"], failed["forecast"]) == (
        [3, 3, 3],
        [4, 5, 6],
        None,
    )
    assert walk["half_width"] == pytest.approx(1.959964 * 2 * np.sqrt([1, 2, 3]))
    (ar,) = arma["ar"]
    (ma,) = arma["ma"]
    constant = arma["constant"]
    first_forecast = constant + ar * history[-1] + ma * arma["residuals"][-1]
    assert arma["forecast"][:2] == pytest.approx(
        [first_forecast, constant + ar * first_forecast]
    )
    assert arma["half_width"][1] == pytest.approx(
        1.959964 * arma["sigma"] * math.hypot(1, ar + ma)
    )


def test_standard_errors_match_outer_product_of_numerical_gradients(table):
    shocks = np.random.default_rng(5).normal(0, 2, 301)
    history = [10.0]
    for current, previous in zip(shocks[1:], shocks):
        history.append(10 + 0.6 * (history[-1] - 10) + current + 0.3 * previous)
    rows = [("arma", history, 1, 0, 1, 3), ("line", list(range(40)), 0, 1, 0, 3)]
    rows += [("zigzag", [0, 1] * 20, 0, 1, 0, 3), ("failed", history, None, 0, None, 3)]
    orders = table(
        rows, "key string, history array<double>, p int, d int, q int, ahead int"
    )
    results = collect_dicts(
        coefficient_tests(arima_forecast(orders, "ahead"), ["key"]), "key", "term"
    )
    *terms, singular = results

    def loglike_obs(ar, mean, ma, variance):
        residuals = [0.0]
        for current, previous in zip(history[1:], history):
            residuals.append(
                current - mean - ar * (previous - mean) - ma * residuals[-1]
            )
        return -(np.log(2 * np.pi * variance) + np.square(residuals[1:]) / variance) / 2

    params = np.array([term["estimate"] for term in terms])
    gradients = np.array(
        [
            (loglike_obs(*params + h) - loglike_obs(*params - h)) / 2e-6
            for h in 1e-6 * np.eye(4)
        ]
    )
    expected = np.sqrt(np.linalg.inv(gradients @ gradients.T).diagonal())
    assert [term["term"] for term in results] == [
        "ar1",
        "const",
        "ma1",
        "sigma2",
        "sigma2",
    ]
    assert [term["std_error"] for term in terms] == pytest.approx(expected, rel=1e-4)
    assert terms[2]["p_value"] == pytest.approx(
        2 * NormalDist().cdf(-terms[2]["z_value"]), abs=1e-10
    )
    assert terms[0]["bic"] == pytest.approx(
        4 * math.log(300) - 2 * loglike_obs(*params).sum()
    )
    assert (singular["key"], singular["std_error"], singular["p_value"]) == (
        "zigzag",
        None,
        None,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, 66)
    windows = rng.normal(size=(5, 4))
    targets = rng.normal(0, 0.2, (5, 2))

    def loss(params):
        return np.mean((Lstm(params, 3, 4, 2).forward(windows)[0] - targets) ** 2) / 2

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(66)
    ]
    assert Lstm(weights, 3, 4, 2).gradient(windows, targets) == pytest.approx(
        expected, abs=1e-8
    )


def test_lstm_outperforms_naive_forecast_on_periodic_holdout_data(panel):
    series = {
        f"s{n}": 10 * (n + 1) * np.exp(np.sin(np.arange(320) / 3 + n) / 2)
        for n in range(12)
    }
    train_df = panel(**{key: values[:300] for key, values in series.items()})
    histories = collect_series_arrays(train_df, SERIES).withColumn("ahead", lit(20))
    for row in collect_dicts(
        lstm_forecast(histories, fit_lstm(train_df, SERIES), "ahead")
    ):
        holdout = series[row["key"]][300:]
        assert (
            np.abs(row["forecast"] - holdout).mean()
            < np.abs(row["history"][-1] - holdout).mean() / 3
        )
