"""Loading, deduplication and profiling of the raw crawled comment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_last

from tallyloom.operators.ordering import dedup_by_key, slice_by_position, row_index
from tallyloom.operators.profiling import approx_distinct, distinct_counts
from tallyloom.operators.quantiles import approx_quartiles
from tallyloom.sources.reports import publish_report
from tallyloom.sources.tables import load_table

ID = "comment_id"
VERSION_COLUMN = "load_seq"
TEXT_COLUMN = "text_original"
SOURCE_SCHEMA = """comment_id string, kind string, channel_id string, video_id string,
    author_id string, text_original string, parent_comment_id string, like_count bigint,
    published_at string, updated_at string"""
COMMENT_SCHEMA = f"{SOURCE_SCHEMA}, load_seq bigint"


def load_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw comment rows, including duplicates and earlier versions."""
    return load_table(spark, folder, "video_comments")


def get_latest_versions(comments: DataFrame) -> DataFrame:
    """Deduplicate by comment ID, keeping the most recently loaded row."""
    return dedup_by_key(comments.dropna(subset=ID), [ID], [VERSION_COLUMN], keep="last")


def load_latest_comments(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Load the ID and ``cols`` of each comment's latest version, pruning other columns on read."""
    return get_latest_versions(
        load_comments(spark, folder).select(ID, VERSION_COLUMN, *cols)
    ).drop(VERSION_COLUMN)


def comment_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct and null counts for every column of the raw table."""
    comments = load_comments(spark, folder)
    return distinct_counts(comments, comments.columns)


def comment_approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author and comment counts per video using fixed-size sketches."""
    return (
        load_comments(spark, folder)
        .groupBy("video_id")
        .agg(
            count("*").alias("row_count"),
            approx_distinct("author_id").alias("approx_authors"),
            approx_distinct(ID).alias("approx_comments"),
        )
    )


def comment_approx_like_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and upper IQR fence of like counts per channel."""
    likes = load_latest_comments(spark, folder, "channel_id", "like_count")
    return approx_quartiles(likes, "like_count", ["channel_id"])


def comment_sorted_positions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    offset: int = 0,
    length: int = 10,
) -> DataFrame:
    """Rank comments by likes, globally and per video, and publish a slice of the ranking."""
    comments = load_latest_comments(spark, folder, "video_id", "like_count")
    globally_ranked = row_index(
        comments, [desc_nulls_last("like_count"), ID], name="position"
    )
    ranked = row_index(
        globally_ranked, ["position"], ["video_id"], name="video_position"
    )
    publish_report(
        spark, output, {"slice": slice_by_position(ranked, "position", length, offset)}
    )
    return ranked
