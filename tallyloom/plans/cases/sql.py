"""DuckDB reference SQL for the case queries."""

from tallyloom.plans.sql_parts import chi_square_p_value_sql


def daily_series_cte(key_expr: str) -> str:
    """Build the CTEs for a ``daily`` table with one series per value of ``key_expr``."""
    return f"""
totals AS (
    SELECT {key_expr} AS state_name, report_date, sum(cases_new)::BIGINT AS cases FROM case_counts
    WHERE report_date >= DATE '2022-01-01' AND {key_expr} IS NOT NULL AND cases_new IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT state_name,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM totals GROUP BY state_name
),
daily AS (
    SELECT calendar.*, cases, totals.report_date < calendar.report_date AS was_filled,
        row_number() OVER (PARTITION BY calendar.state_name ORDER BY calendar.report_date) AS t,
        count(*) OVER (PARTITION BY calendar.state_name) AS n
    FROM calendar ASOF JOIN totals
        ON calendar.state_name = totals.state_name AND calendar.report_date >= totals.report_date
)"""


_DAILY_CTE = daily_series_cte("state_name")
_SMOOTHED_CTE = f"""{_DAILY_CTE},
weeks AS (
    SELECT a.state_name, a.t, sum(b.cases)::BIGINT AS week_sum, stddev_samp(b.cases) AS week_std
    FROM daily a CROSS JOIN range(7) back(days)
    JOIN daily b ON a.state_name = b.state_name AND b.t = greatest(a.t, 7) - days
    GROUP BY ALL HAVING count(*) = 7
),
smooth AS (SELECT *, week_sum / 7 AS smoothed FROM daily JOIN weeks USING (state_name, t)),
residuals AS (
    SELECT a.state_name, a.t, a.n - 1 AS n, (a.week_sum - b.week_sum) / 7 AS residual
    FROM smooth a JOIN smooth b ON a.state_name = b.state_name AND a.t = b.t + 1
)"""


def _autocorrelation_cte(table: str, value_col: str) -> str:
    return f"""
deviations AS (
    SELECT state_name, t, n, {value_col} - avg({value_col}) OVER (PARTITION BY state_name) AS d FROM {table}
    QUALIFY count(DISTINCT {value_col}) OVER (PARTITION BY state_name) > 1
),
correlations AS (
    SELECT a.state_name, lag::INT AS lag, a.n::INT AS n,
        sum(a.d * b.d) / (SELECT sum(d * d) FROM deviations WHERE state_name = a.state_name) AS acf
    FROM deviations a CROSS JOIN range(1, 51) lags(lag)
    JOIN deviations b ON a.state_name = b.state_name AND b.t = a.t + lag
    GROUP BY a.state_name, lag, a.n
)"""


CASE_SERIES_PREPARE = f"""
WITH {_SMOOTHED_CTE}
SELECT state_name, report_date, cases, was_filled,
    CASE WHEN t >= 7 THEN week_sum / 7 END AS rolling_mean,
    CASE WHEN t >= 7 THEN week_std END AS rolling_std,
    week_sum / 7 AS smoothed,
    lead(week_sum / 7, 1) OVER in_time AS next_1, lead(week_sum / 7, 7) OVER in_time AS next_7
FROM daily LEFT JOIN weeks USING (state_name, t)
WINDOW in_time AS (PARTITION BY state_name ORDER BY t)
"""

CASE_STATE_SUMMARY = f"""
WITH {_DAILY_CTE}
SELECT state_name, count(*) AS n, avg(cases) AS mean, stddev_samp(cases) AS stddev,
    min(cases)::DOUBLE AS minimum, quantile_cont(cases, 0.25) AS q1, median(cases) AS median,
    quantile_cont(cases, 0.75) AS q3, max(cases)::DOUBLE AS maximum,
    count(*) FILTER (cases = 0) AS zero_count, 100 * zero_count / count(*) AS zero_percent
FROM daily GROUP BY state_name
"""

STATE_WEEKLY_RANKING = """
SELECT state_name,
    coalesce(sum(cases_new), 0) / (1 + date_diff('day',
        date_trunc('week', min(report_date)), date_trunc('week', max(report_date))) / 7)
            AS avg_weekly,
    row_number() OVER (ORDER BY avg_weekly DESC, state_name) AS state_rank
FROM case_counts WHERE report_date >= DATE '2022-01-01' AND state_name IS NOT NULL
GROUP BY state_name
"""

CASE_HIGH_OUTLIERS = f"""
WITH {_DAILY_CTE},
fences AS (
    SELECT state_name, quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.75) AS q3,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM daily GROUP BY state_name
)
SELECT state_name, report_date, cases, q1, q3, upper_fence
FROM daily JOIN fences USING (state_name) WHERE cases > upper_fence
"""

CASE_KERNEL_DENSITY = f"""
WITH {_DAILY_CTE},
grid AS (
    SELECT state_name, point::INT AS point,
        min(cases) + (max(cases) - min(cases)) * point / 199 AS x,
        stddev_samp(cases) * pow(count(*), -0.2) AS bandwidth
    FROM daily CROSS JOIN range(200) points(point)
    GROUP BY state_name, point HAVING min(cases) < max(cases)
)
SELECT state_name, point, x, bandwidth,
    avg(exp(-pow((x - cases) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM grid JOIN daily USING (state_name) GROUP BY state_name, point, x, bandwidth
"""

CASE_WEEKDAY_PROFILE = f"""
WITH {_DAILY_CTE}
SELECT state_name, count(*)::INT AS day_count,
    avg(cases) FILTER (isodow(report_date) = 1) AS monday,
    avg(cases) FILTER (isodow(report_date) = 2) AS tuesday,
    avg(cases) FILTER (isodow(report_date) = 3) AS wednesday,
    avg(cases) FILTER (isodow(report_date) = 4) AS thursday,
    avg(cases) FILTER (isodow(report_date) = 5) AS friday,
    avg(cases) FILTER (isodow(report_date) = 6) AS saturday,
    avg(cases) FILTER (isodow(report_date) = 7) AS sunday
FROM daily GROUP BY state_name
"""

CASE_YEAR_OVER_YEAR = f"""
WITH {_SMOOTHED_CTE}
SELECT a.state_name, year(a.report_date)::INT AS calendar_year,
    dayofyear(a.report_date)::INT AS day_of_year, a.smoothed, b.smoothed AS previous_year
FROM smooth a LEFT JOIN smooth b ON a.state_name = b.state_name
    AND year(a.report_date) = year(b.report_date) + 1
    AND dayofyear(a.report_date) = dayofyear(b.report_date)
"""

CASE_SEASONAL_DECOMPOSE = f"""
WITH {_SMOOTHED_CTE},
centred AS (SELECT state_name, t - 3 AS t, n, smoothed AS mean FROM smooth
    WHERE t >= 7 AND n >= 14),
ends AS (
    SELECT state_name,
        regr_slope(mean, t) FILTER (t <= 10) AS head_slope,
        regr_intercept(mean, t) FILTER (t <= 10) AS head,
        regr_slope(mean, t) FILTER (t BETWEEN n - 10 AND n - 4) AS tail_slope,
        regr_intercept(mean, t) FILTER (t BETWEEN n - 10 AND n - 4) AS tail
    FROM centred GROUP BY state_name
),
trends AS (
    SELECT state_name, report_date, isodow(report_date) AS weekday, cases,
        coalesce(mean, CASE WHEN t <= 3 THEN head + head_slope * t ELSE tail + tail_slope * t END)
            AS trend
    FROM daily JOIN ends USING (state_name) LEFT JOIN centred USING (state_name, t)
),
pattern AS (
    SELECT state_name, weekday,
        avg(cases - trend) - avg(avg(cases - trend)) OVER (PARTITION BY state_name) AS seasonal
    FROM trends GROUP BY state_name, weekday
)
SELECT state_name, report_date, cases, trend, seasonal, cases - trend - seasonal AS residual
FROM trends JOIN pattern USING (state_name, weekday)
"""

CASE_AUTOCORRELATION = f"""
WITH RECURSIVE {_SMOOTHED_CTE}, {_autocorrelation_cte("smooth", "smoothed")},
orders(state_name, lag, r, phi) AS (
    SELECT state_name, 1, list(acf ORDER BY lag), [arg_min(acf, lag)] FROM correlations
    GROUP BY state_name
    UNION ALL
    SELECT state_name, lag + 1, r,
        list_append([phi[j] - newest * phi[lag + 1 - j] FOR j IN range(1, lag + 1)], newest)
    FROM (
        SELECT *, (r[lag + 1] - list_dot_product(list_reverse(phi), r[1:lag]))
            / (1 - list_dot_product(phi, r[1:lag])) AS newest
        FROM orders WHERE lag < len(r)
    )
)
SELECT state_name, lag, acf,
    1.959964 * sqrt((1 + 2
        * (sum(acf * acf) OVER (PARTITION BY state_name ORDER BY lag) - acf * acf)) / n)
        AS acf_band,
    CASE WHEN 2 * lag < n THEN phi[lag] END AS pacf
FROM correlations JOIN orders USING (state_name, lag)
"""

CASE_RESIDUAL_LJUNG_BOX = f"""
WITH {_SMOOTHED_CTE}, {_autocorrelation_cte("residuals", "residual")},
tests AS (
    SELECT state_name, lag, n,
        n * (n + 2.0) * sum(acf * acf / (n - lag)) OVER (PARTITION BY state_name ORDER BY lag)
            AS q_statistic
    FROM correlations QUALIFY lag IN (7, 14, 21, 28, 35)
)
SELECT *, {chi_square_p_value_sql("q_statistic", "lag")} AS p_value FROM tests
"""

CASE_RANDOM_WALK_BACKTEST = f"""
WITH {_SMOOTHED_CTE},
days AS (
    SELECT state_name, t, smoothed, residual, floor(0.7::DOUBLE * smooth.n)::INT AS train_days,
        max(smoothed) FILTER (t = floor(0.7::DOUBLE * smooth.n)) OVER (PARTITION BY state_name)
            AS forecast
    FROM smooth LEFT JOIN residuals USING (state_name, t)
)
SELECT state_name, train_days, (max(t) - train_days)::INT AS test_days, forecast,
    sqrt(avg(residual * residual) FILTER (t <= train_days)) AS sigma,
    1.959964 * sigma * sqrt(test_days) AS final_half_width,
    avg(pow(smoothed - forecast, 2)) FILTER (t > train_days) AS mse, sqrt(mse) AS rmse,
    avg(abs(smoothed - forecast)) FILTER (t > train_days) AS mae,
    avg(smoothed) FILTER (t > train_days) AS test_mean, rmse < 0.15 * test_mean AS meets_target
FROM days GROUP BY state_name, train_days, forecast
"""
