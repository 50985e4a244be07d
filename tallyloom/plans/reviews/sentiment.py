"""Lexicon-based review sentiment, evaluated against patient ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, signum

from tallyloom.functions.numeric import BinRange, bin_ranges
from tallyloom.functions.text import strip_special
from tallyloom.operators.evaluation import classification_report
from tallyloom.operators.ordering import top_k
from tallyloom.operators.profiling import profile_schema
from tallyloom.operators.sentiment import SENTIMENTS, sentiment_score
from tallyloom.plans.reviews.wording import (
    ID,
    NEUTRAL_RATING,
    REVIEW_SCHEMA,
    load_reviews,
    top_words,
)
from tallyloom.plans.words import load_word_list, select_stop_words
from tallyloom.runtime import materialize
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.reports import Tables, publish_report

RATING_BANDS = (
    BinRange("Negative", high=NEUTRAL_RATING - 1),
    BinRange("Neutral", NEUTRAL_RATING, NEUTRAL_RATING),
    BinRange("Positive", low=NEUTRAL_RATING + 1),
)
MAX_REVIEWS_PER_AGREEMENT_GROUP = 20


def lowest_agreeing(
    scored: DataFrame, k: int = MAX_REVIEWS_PER_AGREEMENT_GROUP
) -> DataFrame:
    """Return the ``k`` lowest-scoring reviews per rating band whose score sign matches the band."""
    signs_match = signum("sentiment_score") == signum(
        col("rating") - float(NEUTRAL_RATING)
    )
    agreeing = scored.filter(signs_match).withColumn(
        "agreement", lower(bin_ranges("rating", RATING_BANDS))
    )
    lowest = top_k(agreeing, ["sentiment_score", ID], k, ["agreement"])
    return lowest.select(
        "agreement", "position", ID, "rating", "clean_review", "sentiment_score"
    )


def run_sentiment_report(
    spark: SparkSession,
    reviews_csv: str,
    word_list: DataFrame,
    output: str | None = None,
) -> Tables:
    """Clean and score a CSV of reviews, and list the lowest scores that agree with their rating."""
    reviews = materialize(
        read_delimited(spark, reviews_csv, REVIEW_SCHEMA, multiline=True)
    )
    cleaned = reviews.withColumn("clean_review", strip_special("review"))
    scored = materialize(
        cleaned.join(sentiment_score(cleaned, [ID], "clean_review", word_list), ID)
    )
    tables = {
        "lowest_agreeing": lowest_agreeing(scored),
        "scored": scored,
        "columns": profile_schema(reviews),
        "top_words": lambda: top_words(reviews, select_stop_words(word_list)),
    }
    return publish_report(spark, output, tables)


def sentiment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon sentiment labels against the negative, neutral and positive rating bands."""
    rated = load_reviews(spark, data_dir).dropna(subset="rating")
    scored = sentiment_score(
        rated, [ID, "rating"], "review", load_word_list(spark, data_dir)
    )
    labelled = scored.withColumn("actual", bin_ranges("rating", RATING_BANDS))
    return classification_report(labelled, "actual", "sentiment", SENTIMENTS)
