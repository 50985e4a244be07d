"""Exploratory national and hotspot reports built from a CSV file of case counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    sequence,
)

from tallyloom.operators import timeseries
from tallyloom.operators.ordering import row_index
from tallyloom.operators.profiling import (
    describe,
    histogram,
    kernel_density,
    pivot_mean,
    compute_zero_share,
)
from tallyloom.operators.quantiles import box_stats, iqr_fences, filter_high_outliers
from tallyloom.operators.relational import top_groups_semi_join, union_results
from tallyloom.operators.timeseries import DAYS_PER_WEEK, Series
from tallyloom.plans.cases.series import CASES, REPORT_SCHEMA, filter_recent_reports
from tallyloom.runtime import materialize
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

NATIONAL_SERIES = Series(keys=("scope",), ts=CASES.ts, value=CASES.value)
HISTOGRAM_BINS = 50
NUM_HOTSPOTS = 4

log = logging.getLogger(__name__)


def load_national_series(
    spark: SparkSession, cases_csv: str, multiline: bool
) -> DataFrame:
    """Load gap-filled, smoothed national daily totals, including reports with no state."""
    schema = "report_date date, cases_new int"
    reports = filter_recent_reports(
        read_delimited(spark, cases_csv, schema, multiline=multiline)
    )
    daily = timeseries.resample_daily(
        reports.withColumn("scope", lit("national")), NATIONAL_SERIES
    )
    return timeseries.smooth_series(daily, NATIONAL_SERIES)


def run_national_report(
    spark: SparkSession,
    cases_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Report the distribution, outliers, trend and seasonality of the national daily series."""
    series = materialize(load_national_series(spark, cases_csv, multiline))
    smoothed = series.dropna(subset="smoothed")
    smoothed_spec = NATIONAL_SERIES.of("smoothed")
    decomposition = materialize(timeseries.seasonal_decompose(series, NATIONAL_SERIES))
    if decomposition.isEmpty():
        log.warning(
            "No weekly decomposition: the series has under %d days", 2 * DAYS_PER_WEEK
        )
    outliers = filter_high_outliers(
        series.select("scope", NATIONAL_SERIES.ts, NATIONAL_SERIES.value),
        NATIONAL_SERIES.value,
        NATIONAL_SERIES.keys,
    )
    weekday_profiles = {
        "raw": timeseries.weekday_profile(series, NATIONAL_SERIES),
        "seasonal": timeseries.weekday_profile(
            decomposition, NATIONAL_SERIES.of("seasonal")
        ),
    }
    tables = {
        "summary": lambda: _summarize_national_series(series, outliers),
        "series": timeseries.add_lead_columns(series, smoothed_spec),
        "histogram": lambda: histogram(
            series, NATIONAL_SERIES.value, HISTOGRAM_BINS, NATIONAL_SERIES.keys
        ),
        "density": lambda: kernel_density(
            series, NATIONAL_SERIES.value, NATIONAL_SERIES.keys
        ),
        "high_outliers": outliers,
        "decomposition": decomposition,
        "autocorrelation": timeseries.partial_autocorrelation(smoothed, smoothed_spec),
        "weekday_means": union_results(weekday_profiles, "values"),
        "year_over_year": timeseries.year_over_year(smoothed, smoothed_spec),
    }
    return publish_report(spark, output, tables)


def _summarize_national_series(series: DataFrame, outliers: DataFrame) -> DataFrame:
    date_coverage = series.groupBy("scope").agg(
        F.min(NATIONAL_SERIES.ts).alias("first_day"),
        F.max(NATIONAL_SERIES.ts).alias("last_day"),
        count("*").alias("day_count"),
        count_if("was_filled").alias("filled_days"),
    )
    return (
        date_coverage.join(
            describe(series, [NATIONAL_SERIES.value], NATIONAL_SERIES.keys), "scope"
        )
        .join(
            compute_zero_share(series, NATIONAL_SERIES.value, NATIONAL_SERIES.keys),
            "scope",
        )
        .withColumnRenamed("zero_count", "zero_days")
        .withColumn("upper_fence", iqr_fences()[1])
        .withColumn("high_days", outliers.select(count("*")).scalar())
        .drop("scope", "column_name", "n", "missing")
    )


def weekly_cases(reports: DataFrame) -> DataFrame:
    """Aggregate cases per state for every week from its first report to its last."""
    weekly = timeseries.resample_weekly(filter_recent_reports(reports), CASES)
    return weekly.withColumnRenamed(CASES.value, "weekly_cases")


def filter_weekly_hotspots(
    weekly: DataFrame, num_states: int = NUM_HOTSPOTS
) -> DataFrame:
    """Filter the weekly series to the top ``num_states`` states by average weekly cases."""
    top_states = top_groups_semi_join(weekly, "state_name", "weekly_cases", num_states)
    return top_states.withColumnsRenamed(
        {"group_mean": "avg_weekly", "group_rank": "state_rank"}
    )


def _rank_states(weekly: DataFrame) -> DataFrame:
    averages = weekly.groupBy("state_name").agg(avg("weekly_cases").alias("avg_weekly"))
    return row_index(averages, [desc("avg_weekly"), "state_name"], name="state_rank")


def state_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by average weekly cases in descending order."""
    return _rank_states(weekly_cases(load_table(spark, folder, "case_counts")))


def run_hotspot_report(
    spark: SparkSession,
    cases_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Aggregate cases by state and week, rank the states, and report the top hotspots."""
    reports = filter_recent_reports(
        read_delimited(spark, cases_csv, REPORT_SCHEMA, multiline=multiline)
    )
    # Materialize the count of each distinct report so all tables share a single file scan.
    counts = materialize(reports.groupBy(reports.columns).count())
    expanded_reports = counts.withColumn("count", explode(sequence(lit(1), "count")))
    totals = counts.withColumn("cases_new", col(CASES.value) * col("count")).drop(
        CASES.value
    )
    weekly = materialize(weekly_cases(totals))
    tables = {
        "hotspots": filter_weekly_hotspots(weekly),
        "coverage": expanded_reports.select(
            F.min(CASES.ts).alias("first_day"),
            F.max(CASES.ts).alias("last_day"),
            count("*").alias("reports"),
            count_if(isnull(CASES.value)).alias("null_counts"),
        ),
        "state_averages": lambda: _rank_states(weekly),
        "state_by_week": lambda: pivot_mean(
            weekly, CASES.keys, "week_end", "weekly_cases"
        ),
        "daily_statistics": lambda: describe(expanded_reports, [CASES.value]),
        "weekly_statistics": lambda: describe(weekly, ["weekly_cases"]),
        "weekly_boxes": lambda: box_stats(weekly, "weekly_cases", CASES.keys),
    }
    return publish_report(spark, output, tables)
