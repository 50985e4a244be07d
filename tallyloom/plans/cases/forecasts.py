"""Forecasts of smoothed cases, per state or nationwide, trained on the first 70% of the days."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    when,
)

from tallyloom.operators import timeseries
from tallyloom.operators.arima import arima_forecast, auto_arima, coefficient_tests
from tallyloom.operators.profiling import histogram, kernel_density
from tallyloom.operators.recurrent import fit_lstm, lstm_forecast
from tallyloom.operators.stationarity import adf_test
from tallyloom.plans.cases.reports import load_national_series
from tallyloom.plans.cases.series import RESIDUALS, SMOOTHED, load_smoothed_cases
from tallyloom.runtime import run_in_parallel, materialize
from tallyloom.sources.reports import Tables, publish_report

MIN_DAYS = 30
RESIDUAL_BINS = 40
STATE_KEYS = list(SMOOTHED.keys)


def load_modelling_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load smoothed series of at least ``MIN_DAYS`` days, with a chronological train/test split."""
    return _split_eligible_series(load_smoothed_cases(spark, folder))


def _split_eligible_series(smoothed: DataFrame) -> DataFrame:
    days = smoothed.select(*STATE_KEYS, SMOOTHED.ts, SMOOTHED.value)
    return timeseries.time_split(days, SMOOTHED).filter(col("day_count") >= MIN_DAYS)


def _filter_training_days(days: DataFrame) -> DataFrame:
    return days.filter(col("horizon") <= 0)


def _fit_state_models(days: DataFrame) -> DataFrame:
    """Return one row per state with its history, selected ARIMA order and refitted model."""
    with_bounds = days.withColumns(
        {
            "test_days": col("day_count") - col("train_days"),
            "first_day": date_sub(SMOOTHED.ts, col("train_days") + col("horizon") - 1),
        }
    )
    series = replace(SMOOTHED, keys=(*STATE_KEYS, "test_days", "first_day"))
    return materialize(
        arima_forecast(
            auto_arima(_filter_training_days(with_bounds), series), "test_days"
        )
    )


def _explode_candidate_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*STATE_KEYS, "d", inline("tried")).withColumn(
        "failed", isnull("aic")
    )


def _join_forecasts_to_actuals(
    days: DataFrame, models: DataFrame, **array_cols: str
) -> DataFrame:
    """Explode each state's forecast arrays by horizon and join them to ``actual`` test values."""
    exploded = models.withColumn("horizon", explode(sequence(lit(1), "test_days")))
    value_cols = [
        get(source, col("horizon") - 1).alias(name)
        for name, source in array_cols.items()
    ]
    forecasts = exploded.select(*STATE_KEYS, "horizon", "p", "d", "q", *value_cols)
    actuals = days.select(
        *STATE_KEYS, "horizon", SMOOTHED.ts, col(SMOOTHED.value).alias("actual")
    )
    return actuals.join(forecasts, [*STATE_KEYS, "horizon"])


def case_adf_test(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test each state's smoothed series for stationarity.

    The published table also includes the 1% and 10% critical values.
    """
    adf_results = adf_test(load_modelling_series(spark, folder), SMOOTHED)
    published = publish_report(spark, output, {"stationarity": adf_results})
    return published["stationarity"].drop("critical_1", "critical_10")


def case_random_walk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's error metrics for a naive forecast of its last training value."""
    return timeseries.random_walk_backtest(load_smoothed_cases(spark, folder), SMOOTHED)


def case_arima_order_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select each state's ARIMA order by stepwise search, and also publish all candidate orders."""
    orders = materialize(
        auto_arima(
            _filter_training_days(load_modelling_series(spark, folder)), SMOOTHED
        ).drop("history")
    )
    tables = {
        "orders": orders.drop("tried"),
        "orders_tried": _explode_candidate_orders(orders),
    }
    return publish_report(spark, output, tables)["orders"]


def _build_forecast_tables(days: DataFrame, models: DataFrame) -> dict:
    """Build the forecast, error metric, model and residual diagnostic tables."""
    predictions = materialize(
        _join_forecasts_to_actuals(
            days, models, forecast="fit.forecast", margin="fit.half_width"
        )
    )
    errors = timeseries.evaluate_forecast(predictions, "actual", "forecast", STATE_KEYS)
    forecast = col("forecast")
    has_forecast = col("forecast").isNotNull()
    forecasts = predictions.join(errors, STATE_KEYS).select(
        *STATE_KEYS,
        SMOOTHED.ts,
        "actual",
        when(has_forecast, col("p")).alias("p"),
        "d",
        when(has_forecast, col("q")).alias("q"),
        forecast,
        (forecast - col("margin")).alias("lower"),
        (forecast + col("margin")).alias("upper"),
        "rmse",
        "meets_target",
    )
    fit_cols = ["fit.ar", "fit.ma", "fit.constant", "fit.sigma", "fit.converged"]
    residuals = _explode_residuals(models)
    return {
        "forecasts": forecasts,
        "errors": errors,
        "models": models.select(
            *STATE_KEYS, *"pdq", *fit_cols, isnull("fit.sigma").alias("failed")
        ),
        "stationarity": adf_test(days, SMOOTHED),
        "residuals": residuals,
        "residual_histogram": lambda: histogram(
            residuals, "residual", RESIDUAL_BINS, STATE_KEYS
        ),
        "residual_quantiles": timeseries.qq_points(residuals, RESIDUALS),
        "ljung_box": timeseries.ljung_box(residuals, RESIDUALS),
    }


def _build_coefficient_tables(models: DataFrame) -> dict:
    residuals = _explode_residuals(models)
    return {
        "coefficient_tests": coefficient_tests(models, STATE_KEYS),
        "residual_histogram": lambda: histogram(
            residuals, "residual", RESIDUAL_BINS, STATE_KEYS
        ),
        "residual_density": lambda: kernel_density(residuals, "residual", STATE_KEYS),
    }


def _explode_residuals(models: DataFrame) -> DataFrame:
    day = date_add("first_day", col("p") + col("d") + col("place")).alias(RESIDUALS.ts)
    residuals = models.select(
        "*", posexplode("fit.residuals").alias("place", "residual")
    )
    return residuals.select(*STATE_KEYS, day, "residual")


def run_arima_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> Tables:
    """Select, fit and evaluate an ARIMA model per state, with residual diagnostics."""
    days = materialize(load_modelling_series(spark, folder))
    return publish_report(
        spark, output, _build_forecast_tables(days, _fit_state_models(days))
    )


def case_arima_coefficient_tests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each state's ARIMA coefficient significance tests and information criteria.

    Also publishes the histogram and kernel density estimate of each model's training residuals.
    """
    models = _fit_state_models(load_modelling_series(spark, folder))
    return publish_report(spark, output, _build_coefficient_tables(models))[
        "coefficient_tests"
    ]


def run_national_forecast(
    spark: SparkSession,
    cases_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Fit an ARIMA model to the national series in a case CSV; publish forecasts and diagnostics.

    ``days`` has one row per day with its residual or forecast. The other tables mirror the
    per-state forecast tables, with a single state named ``national``.
    """
    series = load_national_series(spark, cases_csv, multiline).withColumnRenamed(
        "scope", *STATE_KEYS
    )
    days = materialize(_split_eligible_series(series))
    models = _fit_state_models(days)
    tables = _build_forecast_tables(days, models) | _build_coefficient_tables(models)
    order_cols = {name: when(~col("failed"), col(name)) for name in "pq"}
    model = (
        tables["models"]
        .withColumns(order_cols)
        .select(*STATE_KEYS, "p", "d", "q", "ar", "ma")
    )
    model = model.join(tables["errors"], STATE_KEYS)
    join_keys = [*STATE_KEYS, SMOOTHED.ts]
    forecast_cols = ["forecast", "lower", "upper"]
    joined = (
        days.join(model, STATE_KEYS)
        .join(tables["residuals"], join_keys, "left")
        .join(tables["forecasts"].select(*join_keys, *forecast_cols), join_keys, "left")
    )
    tables |= {
        "days": joined.select(
            SMOOTHED.ts,
            when(col("horizon") > 0, "test").otherwise("train").alias("split"),
            col(SMOOTHED.value).alias("actual"),
            *(
                "p",
                "d",
                "q",
                "ar",
                "ma",
                "residual",
                *forecast_cols,
                "mse",
                "rmse",
                "mae",
                "meets_target",
            ),
        ),
        "errors": model.drop("ar", "ma"),
        "orders_tried": _explode_candidate_orders(models),
        "autocorrelation": timeseries.partial_autocorrelation(days, SMOOTHED),
    }
    return publish_report(spark, output, tables)


def case_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's ARIMA forecast for the test period, with 95% prediction intervals."""
    return run_arima_forecast(spark, folder)["forecasts"]


def case_lstm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test-period forecasts and errors of a shared LSTM and per-state ARIMA models."""
    days = materialize(load_modelling_series(spark, folder))
    fit_fns = [
        lambda: _fit_state_models(days),
        lambda: fit_lstm(_filter_training_days(days), SMOOTHED),
    ]
    models = lstm_forecast(
        *run_in_parallel(spark, lambda fit: fit(), fit_fns), horizon="test_days"
    )
    predictions = _join_forecasts_to_actuals(
        days, models, lstm_forecast="forecast", arima_forecast="fit.forecast"
    )
    comparison = predictions = materialize(predictions.drop("horizon", "p", "d", "q"))
    for model in ("lstm", "arima"):
        errors = timeseries.evaluate_forecast(
            predictions, "actual", f"{model}_forecast", STATE_KEYS
        )
        metric_cols = [
            col(metric).alias(f"{model}_{metric}") for metric in ("rmse", "mae")
        ]
        comparison = comparison.join(
            errors.select(*STATE_KEYS, *metric_cols), STATE_KEYS
        )
    return comparison.withColumn("lstm_is_better", col("lstm_rmse") < col("arima_rmse"))
