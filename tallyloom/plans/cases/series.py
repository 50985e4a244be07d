"""Preparation and time series analysis of daily case counts per state."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lag, lit, row_number, when

from tallyloom.operators import timeseries
from tallyloom.operators.profiling import describe, kernel_density, compute_zero_share
from tallyloom.operators.quantiles import filter_high_outliers
from tallyloom.operators.relational import filter_since
from tallyloom.operators.timeseries import DAYS_PER_WEEK, Series
from tallyloom.runtime import materialize
from tallyloom.sources.tables import load_table

REPORT_SCHEMA = "report_date date, state_name string, cases_new int"
START_DATE = datetime.date(2022, 1, 1)

CASES = Series(keys=("state_name",), ts="report_date", value="cases")
SMOOTHED = CASES.of("smoothed")
RESIDUALS = CASES.of("residual")


def filter_recent_reports(reports: DataFrame) -> DataFrame:
    """Keep reports on or after ``START_DATE`` and rename ``cases_new`` to ``cases``."""
    return filter_since(reports, CASES.ts, START_DATE).withColumnRenamed(
        "cases_new", CASES.value
    )


def load_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Load gap-filled daily totals per state, including duplicates and negative corrections."""
    return timeseries.resample_daily(
        filter_recent_reports(load_table(spark, folder, "case_counts")), CASES
    )


def load_smoothed_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily totals with a trailing 7-day mean, for states with at least a week of data."""
    return timeseries.smooth_series(load_daily_cases(spark, folder), CASES).dropna(
        subset="smoothed"
    )


def load_random_walk_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first differences of the smoothed series.

    Differences are computed from the integer counts entering and leaving the rolling window, so
    mathematically equal differences are also equal in floating point.
    """
    lagged_cases = lag(CASES.value, DAYS_PER_WEEK).over(CASES.in_time)
    diff = coalesce((col(CASES.value) - lagged_cases) / DAYS_PER_WEEK, lit(0.0))
    has_full_week = count("*").over(CASES.whole) >= DAYS_PER_WEEK
    residual = when(has_full_week & (row_number().over(CASES.in_time) > 1), diff)
    return (
        load_daily_cases(spark, folder)
        .withColumn("residual", residual)
        .dropna(subset="residual")
    )


def case_series_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Build gap-filled daily series per state with rolling statistics, smoothing and leads."""
    return timeseries.add_lead_columns(
        timeseries.smooth_series(load_daily_cases(spark, folder), CASES), SMOOTHED
    )


def case_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily cases per state: exact quartiles, moments and the share of zero days."""
    daily = materialize(load_daily_cases(spark, folder))
    key_cols = list(CASES.keys)
    stats = describe(daily, [CASES.value], key_cols).drop("column_name", "missing")
    return stats.join(compute_zero_share(daily, CASES.value, key_cols), key_cols)


def case_high_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a state's cases exceed its upper IQR fence."""
    daily = materialize(load_daily_cases(spark, folder).drop("was_filled"))
    return filter_high_outliers(daily, CASES.value, CASES.keys)


def case_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of each state's daily cases."""
    return kernel_density(
        materialize(load_daily_cases(spark, folder)), CASES.value, CASES.keys
    )


def case_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean cases by day of week for each state."""
    return timeseries.weekday_profile(load_daily_cases(spark, folder), CASES)


def case_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's smoothed cases with the same day of the previous year."""
    return timeseries.year_over_year(load_smoothed_cases(spark, folder), SMOOTHED)


def case_seasonal_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each state's daily cases into trend, weekly seasonality and residual."""
    return timeseries.seasonal_decompose(load_daily_cases(spark, folder), CASES)


def case_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ACF, its 95% confidence bands, and the PACF of the smoothed cases."""
    return timeseries.partial_autocorrelation(
        load_smoothed_cases(spark, folder), SMOOTHED
    ).drop("n")


def case_residual_ljung_box(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Ljung-Box test at weekly lags on each state's random-walk residuals."""
    return timeseries.ljung_box(load_random_walk_residuals(spark, folder), RESIDUALS)


def case_residual_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute normal Q-Q plot points for each state's random-walk residuals."""
    return timeseries.qq_points(load_random_walk_residuals(spark, folder), RESIDUALS)
