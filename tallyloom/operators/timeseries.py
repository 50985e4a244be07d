"""Operators for multiple daily time series in long format: ``(keys, ts, value)``.

Raw records are summed per day before any window function runs. A series therefore has at most one
row per day, however many records its key has, and all windows share one shuffle on the keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofyear,
    desc,
    explode,
    first,
    floor,
    get,
    inline,
    last,
    lead,
    least,
    lit,
    posexplode_outer,
    regr_slope,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    year,
    zip_with,
)

from tallyloom.functions.columns import collect_list_ordered
from tallyloom.functions.dates import WEEKDAYS, week_end
from tallyloom.functions.distributions import Z_95, chi_square_sf, normal_quantile
from tallyloom.functions.vectors import dot
from tallyloom.runtime import spread

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Series:
    """The key, date and value column names of a time series."""

    keys: tuple[str, ...]
    ts: str
    value: str

    def of(self, value: str) -> "Series":
        """Return a copy with a different value column."""
        return replace(self, value=value)

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def in_time(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by date."""
        return self.whole.orderBy(self.ts)


def _fill_missing_dates(totals: DataFrame, series: Series, step: int) -> DataFrame:
    """Insert forward-filled rows for missing dates and flag them with ``was_filled``."""
    gap = datediff(lead(series.ts).over(series.in_time), series.ts)
    return (
        totals.withColumn("_gap", coalesce(gap, lit(step)))
        .withColumn("_offset", explode(sequence(lit(0), col("_gap") - step, lit(step))))
        .select(
            *series.keys,
            date_add(series.ts, "_offset").alias(series.ts),
            series.value,
            (col("_offset") > 0).alias("was_filled"),
        )
    )


def resample_daily(df: DataFrame, series: Series) -> DataFrame:
    """Sum values per day, forward-filling missing days and flagging them with ``was_filled``."""
    valid_df = df.dropna(subset=[*series.keys, series.ts, series.value])
    totals = valid_df.groupBy(*series.keys, series.ts).agg(
        F.sum(series.value).alias(series.value)
    )
    return _fill_missing_dates(totals, series, step=1)


def resample_weekly(df: DataFrame, series: Series) -> DataFrame:
    """Sum values per Monday-to-Sunday week, labelled by ``week_end``; fill missing weeks with 0."""
    weekly = replace(series, ts="week_end")
    totals = (
        df.dropna(subset=[*series.keys, series.ts])
        .groupBy(*series.keys, week_end(series.ts).alias(weekly.ts))
        .agg(F.sum(series.value).alias(series.value))
    )
    total = coalesce(when(~col("was_filled"), col(series.value)), lit(0))
    return (
        _fill_missing_dates(totals, weekly, DAYS_PER_WEEK)
        .withColumn(series.value, total)
        .drop("was_filled")
    )


def fill_gaps(df: DataFrame, series: Series, direction: str = "forward") -> DataFrame:
    """Fill nulls with the previous non-null value (``forward``) or the next one (``backward``)."""
    order = {"forward": asc, "backward": desc}[direction](series.ts)
    window = series.whole.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(
        series.value, last(series.value, ignorenulls=True).over(window)
    )


def add_rolling_stats(
    df: DataFrame, series: Series, n: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add ``rolling_mean`` and sample ``rolling_std`` over a trailing window of ``n`` rows.

    Both are null unless the window contains ``n`` non-null values.
    """
    window = series.in_time.rowsBetween(1 - n, Window.currentRow)
    is_full = count(series.value).over(window) == n
    return df.withColumns(
        {
            "rolling_mean": when(is_full, avg(series.value).over(window)),
            "rolling_std": when(is_full, stddev_samp(series.value).over(window)),
        }
    )


def smooth_series(df: DataFrame, series: Series, n: int = DAYS_PER_WEEK) -> DataFrame:
    """Apply :func:`add_rolling_stats` and add ``smoothed``: the mean, forward- then back-filled."""
    rolling = add_rolling_stats(df, series, n).withColumn(
        "smoothed", col("rolling_mean")
    )
    smoothed = series.of("smoothed")
    return fill_gaps(fill_gaps(rolling, smoothed, "forward"), smoothed, "backward")


def add_lead_columns(
    df: DataFrame, series: Series, lags: Sequence[int] = (1, DAYS_PER_WEEK)
) -> DataFrame:
    """Add ``next_<lag>`` for each lag, holding the value that many rows ahead."""
    lead_cols = {
        f"next_{lag}": lead(series.value, lag).over(series.in_time) for lag in lags
    }
    return df.withColumns(lead_cols)


def weekday_profile(df: DataFrame, series: Series) -> DataFrame:
    """Return one row per series with its ``day_count`` and its mean for each weekday."""
    means = [
        avg(when(weekday(series.ts) == index, col(series.value))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    return df.groupBy(*series.keys).agg(
        count("*").cast("int").alias("day_count"), *means
    )


def year_over_year(df: DataFrame, series: Series) -> DataFrame:
    """Return values by ``calendar_year`` and ``day_of_year``, with the ``previous_year`` value."""
    days = df.select(
        *series.keys,
        year(series.ts).alias("calendar_year"),
        dayofyear(series.ts).alias("day_of_year"),
        series.value,
    )
    window = Window.partitionBy(*series.keys, "day_of_year").orderBy("calendar_year")
    return days.withColumn(
        "previous_year", F.max(series.value).over(window.rangeBetween(-1, -1))
    )


def seasonal_decompose(
    df: DataFrame, series: Series, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Decompose each series into additive ``trend``, ``seasonal`` and ``residual`` components.

    Series must have no gaps; those shorter than two periods are dropped. The trend is a centred
    moving average, extrapolated linearly at the start from its first ``period`` values and at the
    end from the ``period`` values before its last.
    """
    half_period = period // 2
    value = col(series.value)
    step = col("_step")
    length = col("_length")
    centred_mean = col("_centred")

    def moving_average(offset: int) -> Column:
        return avg(value).over(series.in_time.rowsBetween(offset, offset + period - 1))

    def extrapolate_trend(first_step: Column | int) -> Column:
        points = when(step.between(first_step, first_step + period - 1), centred_mean)
        slope = regr_slope(points, step).over(series.whole)
        return avg(points).over(series.whole) + slope * (
            step - first_step - (period - 1) / 2
        )

    indexed = df.select(
        *series.keys,
        series.ts,
        value,
        row_number().over(series.in_time).alias("_step"),
        count("*").over(series.whole).alias("_length"),
        (
            (moving_average(-half_period) + moving_average(half_period + 1 - period))
            / 2
        ).alias("_centred"),
    ).filter(length >= 2 * period)
    trend = (
        when(step <= half_period, extrapolate_trend(half_period + 1))
        .when(
            step > length - half_period,
            extrapolate_trend(length - half_period - period),
        )
        .otherwise(centred_mean)
    )
    phase_window = Window.partitionBy(*series.keys, step % period)
    seasonal_mean = avg(when(step <= period, col("_phase"))).over(series.whole)
    return (
        indexed.withColumn("trend", trend)
        .withColumn("_phase", avg(value - col("trend")).over(phase_window))
        .withColumn("seasonal", col("_phase") - seasonal_mean)
        .withColumn("residual", value - col("trend") - col("seasonal"))
        .drop("_step", "_length", "_centred", "_phase")
    )


def autocorrelation(df: DataFrame, series: Series, lags: int = 50) -> DataFrame:
    """Compute ``acf`` and its 95% Bartlett band for each ``lag`` below the series length ``n``.

    Constant series are dropped.
    """
    value = col(series.value)
    summaries = df.groupBy(*series.keys).agg(
        collect_list_ordered(series.value, series.ts).alias("_values"),
        avg(value).alias("_mean"),
        (F.min(value) < F.max(value)).alias("_varies"),
    )
    centred = spread(summaries.filter("_varies")).select(
        *series.keys,
        size("_values").alias("n"),
        transform("_values", lambda x: x - col("_mean")).alias("_deviations"),
    )

    def sum_lagged_products(lag: Column) -> Column:
        num_pairs = col("n") - lag
        return dot(
            F.slice("_deviations", 1, num_pairs),
            F.slice("_deviations", lag + 1, num_pairs),
        )

    lag_range = sequence(lit(0), least(lit(lags), col("n") - 1))
    correlations = (
        centred.select(
            *series.keys, "n", transform(lag_range, sum_lagged_products).alias("_sums")
        )
        # posexplode_outer stops Spark from recomputing the sums for an inferred non-empty filter.
        .select("*", posexplode_outer("_sums").alias("lag", "_sum"))
        .filter(col("lag") > 0)
        .select(
            *series.keys, "lag", "n", try_divide("_sum", get("_sums", 0)).alias("acf")
        )
    )
    lag_window = series.whole.orderBy("lag")
    prior_sum_sq = F.sum(col("acf") ** 2).over(
        lag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    variance = (1 + 2 * coalesce(prior_sum_sq, lit(0.0))) / col("n")
    return correlations.withColumn("acf_band", Z_95 * sqrt(variance))


def partial_autocorrelation(df: DataFrame, series: Series, lags: int = 50) -> DataFrame:
    """Apply :func:`autocorrelation` and add the Yule-Walker ``pacf`` for lags below ``n / 2``."""
    acf = col("_acf")

    def durbin_levinson_step(state: Column, order: Column) -> Column:
        """Compute the AR coefficients for ``order`` from those for ``order - 1``."""
        prior_acf = F.slice(acf, 1, order - 1)
        previous = state["coefficients"]
        numerator = get(acf, order - 1) - dot(previous, reverse(prior_acf))
        reflection_coef = try_divide(numerator, 1 - dot(previous, prior_acf))
        correction = zip_with(
            reverse(previous),
            array_repeat(reflection_coef, order - 1),
            lambda a, b: a * b,
        )
        updated = zip_with(previous, correction, lambda a, b: a - b)
        return struct(
            array_append(updated, reflection_coef).alias("coefficients"),
            array_append(state["partials"], reflection_coef).alias("partials"),
        )

    empty_array = array().cast("array<double>")
    initial_state = struct(
        empty_array.alias("coefficients"), empty_array.alias("partials")
    )
    rows = sort_array(collect_list(struct("lag", "n", "acf", "acf_band")))
    pacf = when(2 * col("lag") < col("n"), get("_partials", col("lag") - 1))
    return (
        autocorrelation(df, series, lags)
        .groupBy(*series.keys)
        .agg(rows.alias("_rows"))
        .withColumn("_acf", col("_rows.acf"))
        .withColumn(
            "_partials",
            aggregate("_rows.lag", initial_state, durbin_levinson_step)["partials"],
        )
        .select(*series.keys, "_partials", inline("_rows"))
        .withColumn("pacf", pacf)
        .drop("_partials")
    )


def ljung_box(
    df: DataFrame, series: Series, lags: Sequence[int] = (7, 14, 21, 28, 35)
) -> DataFrame:
    """Run the Ljung-Box autocorrelation test up to each lag, with ``lag`` degrees of freedom."""
    n = col("n").cast("double")
    running_sum = F.sum(col("acf") ** 2 / (n - col("lag"))).over(
        series.whole.orderBy("lag")
    )
    return (
        autocorrelation(df, series, max(lags))
        .select(
            *series.keys, "lag", "n", (n * (n + 2) * running_sum).alias("q_statistic")
        )
        .filter(col("lag").isin(*lags))
        .withColumn("p_value", chi_square_sf("q_statistic", "lag"))
    )


def qq_points(df: DataFrame, series: Series) -> DataFrame:
    """Return Q-Q plot data: ranked values, normal quantiles and the reference line."""
    value = col(series.value)
    window = series.whole
    position = row_number().over(window.orderBy(value))
    ranked = df.select(
        *series.keys,
        position.alias("position"),
        value,
        (position / (count("*").over(window) + 1)).alias("_share"),
        avg(value).over(window).alias("_mean"),
        stddev_pop(value).over(window).alias("_deviation"),
    )
    return (
        ranked.withColumn("normal_quantile", normal_quantile(col("_share")))
        .withColumn(
            "line_value", col("_mean") + col("_deviation") * col("normal_quantile")
        )
        .drop("_share", "_mean", "_deviation")
    )


def time_split(df: DataFrame, series: Series, train_fraction: float = 0.7) -> DataFrame:
    """Add ``day_count``, ``train_days`` and ``horizon``, which is positive on the test days."""
    day_count = count("*").over(series.whole).cast("int")
    train_days = floor(day_count * train_fraction).cast("int")
    horizon = row_number().over(series.in_time) - train_days
    return df.withColumns(
        {"day_count": day_count, "train_days": train_days, "horizon": horizon}
    )


def forecast_error_metrics(
    actual: str, forecast: str, target: float = 0.15
) -> list[Column]:
    """Return aggregate expressions for MSE, RMSE, MAE and the mean actual value.

    ``meets_target`` is true when RMSE is below ``target`` times that mean.
    """
    error = col(actual) - col(forecast)
    mse = avg(error * error)
    return [
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(actual).alias("test_mean"),
        (sqrt(mse) < target * avg(actual)).alias("meets_target"),
    ]


def evaluate_forecast(
    df: DataFrame, actual: str, forecast: str, keys: Sequence[str], target: float = 0.15
) -> DataFrame:
    """Compute :func:`forecast_error_metrics` per series."""
    return df.groupBy(*keys).agg(*forecast_error_metrics(actual, forecast, target))


def random_walk_backtest(
    df: DataFrame, series: Series, train_fraction: float = 0.7
) -> DataFrame:
    """Backtest a naive forecast of the last training value, as a baseline for fitted models."""
    value = col(series.value)
    horizon = col("horizon")
    first_diff = value - F.lag(value).over(series.in_time)
    days = time_split(df, series, train_fraction).withColumns(
        {
            "forecast": F.max(when(horizon == 0, value)).over(series.whole),
            "_train_step": when(horizon <= 0, first_diff),
            "_actual": when(horizon > 0, value),
        }
    )
    sigma = sqrt(avg(col("_train_step") ** 2))
    return days.groupBy(*series.keys, "train_days").agg(
        F.max(horizon).alias("test_days"),
        first("forecast").alias("forecast"),
        sigma.alias("sigma"),
        (Z_95 * sigma * sqrt(F.max(horizon))).alias("final_half_width"),
        *forecast_error_metrics("_actual", "forecast"),
    )
