"""Profile post metrics: missing values, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.numeric import map_values, row_total
from tallyloom.operators.cleaning import impute_mean
from tallyloom.operators.inference import correlation_matrix
from tallyloom.operators.profiling import (
    describe,
    distinct_values,
    summarize_groups,
    histogram,
    profile_schema,
)
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.relational import to_long
from tallyloom.runtime import materialize_table
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

TIMING_COLUMNS = ("post_month", "post_weekday", "post_hour")
LIFETIME_METRICS = (
    "total_reach",
    "total_impressions",
    "engaged_users",
    "consumers",
    "consumptions",
    "fan_impressions",
    "engaged_fans",
)
INTERACTION_METRICS = ("comment_count", "like_count", "share_count")
METRICS = (*TIMING_COLUMNS, *LIFETIME_METRICS, *INTERACTION_METRICS)
POST_SCHEMA = "post_id bigint, post_type string, " + ", ".join(
    f"{name} bigint" for name in METRICS
)
# The numeric code of each post type.
TYPE_CODES = {"Photo": 0, "Status": 1, "Link": 2, "Video": 3}
HISTOGRAM_BINS = 20


def _compute_box_stats_by_type(posts: DataFrame, methods: Sequence[str]) -> DataFrame:
    valid_df = posts.dropna(subset="post_type")
    long_df = to_long(
        valid_df, ["like_count", *LIFETIME_METRICS], ["post_type"], name="measure"
    )
    return box_stats(long_df, "value", ["post_type", "measure"], methods)


def run_post_report(
    spark: SparkSession,
    posts_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Profile a semicolon-delimited export, mean-impute missing metrics and sum interactions."""
    raw = read_delimited(spark, posts_csv, POST_SCHEMA, sep=";", multiline=multiline)
    posts = materialize_table(raw)
    imputed = impute_mean(posts, METRICS).withColumns(
        {
            "type_code": map_values("post_type", TYPE_CODES),
            "total_interactions": row_total(
                ["like_count", "share_count", "comment_count"]
            ),
        }
    )
    numeric_cols = ["type_code", *METRICS, "total_interactions"]
    tables = {
        "posts": imputed.select("post_id", *numeric_cols),
        "columns": profile_schema(posts),
        "statistics": lambda: describe(posts, METRICS),
        "counts": distinct_values(posts, ["post_type", *TIMING_COLUMNS]),
        "correlations_raw": correlation_matrix(posts, METRICS),
        "correlations_filled": correlation_matrix(imputed, numeric_cols),
        "like_histogram": lambda: histogram(imputed, "like_count", HISTOGRAM_BINS),
        "boxes": lambda: _compute_box_stats_by_type(imputed, ["interpolated"]),
    }
    return publish_report(spark, output, tables)


def post_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot stats of likes and lifetime metrics per post type and quantile method."""
    return _compute_box_stats_by_type(
        load_table(spark, folder, "page_posts"), ["interpolated", "averaged"]
    )


def post_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of likes, shares and comments."""
    long_df = to_long(
        load_table(spark, folder, "page_posts"), INTERACTION_METRICS, name="measure"
    )
    return histogram(long_df, "value", HISTOGRAM_BINS, ["measure"])


def post_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of every pair of metrics, using pairwise-complete rows."""
    return correlation_matrix(load_table(spark, folder, "page_posts"), METRICS)


def post_timing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return post counts and mean reach and interactions per type, month, weekday and hour."""
    dimensions = {
        name: col(name).cast("string") for name in ("post_type", *TIMING_COLUMNS)
    }
    metric_cols = ["total_reach", *INTERACTION_METRICS]
    long_df = to_long(
        load_table(spark, folder, "page_posts"),
        dimensions,
        metric_cols,
        name="dimension",
    )
    return summarize_groups(
        long_df, ["dimension", "value"], {f"mean_{name}": name for name in metric_cols}
    )
