"""Streaming jobs that incrementally update comment tables from an input directory.

Versions are ordered by ``load_seq`` rather than arrival time, so results do not depend on
micro-batch boundaries or late-arriving rows. There is no watermark, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, try_divide

from tallyloom.functions.dates import utc_date
from tallyloom.operators.sentiment import SCORE_DECIMALS, SENTIMENTS, sentiment_score
from tallyloom.operators.text import clean_text
from tallyloom.operators.topics import TermTopics
from tallyloom.plans.comments.corpus import (
    COMMENT_SCHEMA,
    ID,
    TEXT_COLUMN,
    VERSION_COLUMN,
    get_latest_versions,
)
from tallyloom.plans.comments.language import with_terms
from tallyloom.plans.words import select_stop_words
from tallyloom.runtime import materialize
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.reports import Tables
from tallyloom.streaming.batches import read_parquet_stream, start_foreach_batch

LATEST_COMMENTS_SCHEMA = """comment_id string, video_id string, text_original string, cleaned_text string,
    like_count bigint, updated_at string, load_seq bigint"""
TOPIC_ASSIGNMENT_SCHEMA = """load_seq bigint, comment_id string, known_terms int, topic int,
    distance double"""
# Scores are stored as fixed-point integers so that retractions introduce no rounding error.
METRIC_COLUMNS = ("comment_count", "positive", "neutral", "negative", "score_points")
DAILY_KEY_COLUMNS = ["channel_id", "publish_date"]
DAILY_METRICS_SCHEMA = "channel_id string, publish_date date, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)
SCORE_SCALE_FACTOR = 10**SCORE_DECIMALS


def run_comment_upsert(
    spark: SparkSession,
    input_dir: str,
    words: DataFrame,
    target: str,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> Tables:
    """Clean and upsert the latest version of each comment, quarantining rows with a null ID."""
    comments_table = KeyedTable(
        spark, f"{target}/comments", LATEST_COMMENTS_SCHEMA, [ID], VERSION_COLUMN
    )
    rejected_table = KeyedTable(
        spark, f"{target}/rejected", COMMENT_SCHEMA, [VERSION_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        rejected_table.upsert(batch_df.filter(isnull(ID)).distinct(), batch_label)
        comments_table.upsert(
            clean_text(
                get_latest_versions(batch_df), TEXT_COLUMN, select_stop_words(words)
            ),
            batch_label,
        )

    stream_df = read_parquet_stream(spark, input_dir, COMMENT_SCHEMA, files_per_batch)
    start_foreach_batch(
        stream_df, target, process_batch, trigger_interval
    ).awaitTermination()
    return {"comments": comments_table.read(), "rejected": rejected_table.read()}


def run_daily_sentiment(
    spark: SparkSession,
    input_dir: str,
    words: DataFrame,
    target: str,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> Tables:
    """Maintain comment volume and sentiment per channel and day, accounting for edited comments.

    A ledger table records each comment's contribution so it can be retracted when a newer version
    arrives. Metrics are committed before the ledger to keep replays idempotent: a replayed batch
    either skips the metrics update or recomputes it against the unchanged ledger.
    """
    metrics_table = KeyedTable(
        spark, f"{target}/figures", DAILY_METRICS_SCHEMA, DAILY_KEY_COLUMNS
    )
    ledger_schema = f"comment_id string, load_seq bigint, {DAILY_METRICS_SCHEMA}"
    ledger_table = KeyedTable(
        spark, f"{target}/ledger", ledger_schema, [ID], VERSION_COLUMN
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = materialize(_compute_contributions(batch_df, words))
        if not metrics_table.has(batch_label):
            deltas_df = materialize(
                _compute_daily_deltas(incoming_df, ledger_table.read(only=incoming_df))
            )
            metrics_table.upsert(
                _sum_daily_metrics(
                    deltas_df.unionByName(metrics_table.read(only=deltas_df))
                ),
                batch_label,
            )
        ledger_table.upsert(incoming_df, batch_label)

    stream_df = read_parquet_stream(spark, input_dir, COMMENT_SCHEMA, files_per_batch)
    comments_df = stream_df.select(
        ID, VERSION_COLUMN, "channel_id", "published_at", TEXT_COLUMN
    )
    start_foreach_batch(
        comments_df, target, process_batch, trigger_interval
    ).awaitTermination()
    mean_score = try_divide("score_points", col("comment_count") * SCORE_SCALE_FACTOR)
    daily_df = metrics_table.read().filter(col("comment_count") > 0)
    return {
        "figures": daily_df.withColumn("mean_score", mean_score).drop("score_points")
    }


def _compute_contributions(batch_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each comment's contribution to the daily metrics from its latest version in the batch."""
    latest_df = get_latest_versions(batch_df).withColumn(
        "publish_date", utc_date("published_at")
    )
    return sentiment_score(
        latest_df, [ID, VERSION_COLUMN, *DAILY_KEY_COLUMNS], TEXT_COLUMN, lexicon
    ).select(
        ID,
        VERSION_COLUMN,
        *DAILY_KEY_COLUMNS,
        lit(1).alias("comment_count"),
        *(
            (col("sentiment") == name).cast("int").alias(name.lower())
            for name in SENTIMENTS
        ),
        F.round(col("sentiment_score") * SCORE_SCALE_FACTOR)
        .cast("long")
        .alias("score_points"),
    )


def _compute_daily_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute deltas per channel and day: new contributions minus the ones they supersede."""
    retraction = struct(
        *DAILY_KEY_COLUMNS, *((-col(name)).alias(name) for name in METRIC_COLUMNS)
    )
    previous_df = existing_df.select(
        ID, col(VERSION_COLUMN).alias("_version"), retraction.alias("_withdrawal")
    )
    updates_df = incoming_df.join(previous_df, ID, "left").filter(
        isnull("_version") | (col(VERSION_COLUMN) > col("_version"))
    )
    deltas_df = updates_df.select(
        inline(array(struct(*DAILY_KEY_COLUMNS, *METRIC_COLUMNS), "_withdrawal"))
    )
    return _sum_daily_metrics(deltas_df.dropna(subset="publish_date"))


def _sum_daily_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(DAILY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )


def run_topic_assign(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    target: str,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> Tables:
    """Assign a topic to every comment version using the saved model, without refitting."""
    model = TermTopics.load(spark, model_path)
    assignments_table = KeyedTable(
        spark, f"{target}/assignments", TOPIC_ASSIGNMENT_SCHEMA, [VERSION_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        assignments_table.upsert(
            model.assign(with_terms(batch_df.distinct()), VERSION_COLUMN, "terms"),
            batch_label,
        )

    stream_df = read_parquet_stream(spark, input_dir, COMMENT_SCHEMA, files_per_batch)
    comments_df = stream_df.select(VERSION_COLUMN, ID, TEXT_COLUMN).dropna(subset=ID)
    start_foreach_batch(
        comments_df, target, process_batch, trigger_interval
    ).awaitTermination()
    return {"assignments": assignments_table.read()}
