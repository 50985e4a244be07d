"""Classify reviews as positive or negative using stemmed bag-of-words features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.classifiers import (
    Boosting,
    Forest,
    GaussianNaiveBayes,
    fit_classifier,
)
from tallyloom.operators.evaluation import binary_confusion, classification_report
from tallyloom.operators.relational import union_results
from tallyloom.operators.selection import parameter_sweep
from tallyloom.operators.splits import random_split, repartition_for_training
from tallyloom.operators.text import add_sparse_features
from tallyloom.plans.reviews.wording import (
    ID,
    NEUTRAL_RATING,
    load_reviews,
    count_stems,
)
from tallyloom.plans.words import load_stop_words, select_stop_words
from tallyloom.runtime import run_in_parallel, materialize
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.reports import Tables, publish_report

BOOSTED_STUMPS = Boosting(rounds=50, rate=0.9, depth=1)
MODELS = {
    "naive_bayes": GaussianNaiveBayes(),
    "forest": Forest(trees=100, depth=2),
    "boosting": BOOSTED_STUMPS,
}
TERMS_PER_SPLIT = range(100, 1500, 100)


def build_labelled_features(
    reviews: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and the non-neutral reviews with label, split and ``features``."""
    vocabulary, counts = count_stems(reviews, stop_words)
    label = (col("rating") > NEUTRAL_RATING).cast("int").alias("label")
    labelled = reviews.filter(col("rating") != NEUTRAL_RATING).select(ID, label)
    split_df = random_split(labelled, ID, test_fraction=0.3).select(
        ID, "split", "label"
    )
    return (
        vocabulary,
        materialize(
            add_sparse_features(split_df, counts, ID, "term_count", vocabulary.count())
        ),
    )


def _part(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def run_text_classify(
    spark: SparkSession,
    reviews_tsv: str,
    word_list: DataFrame,
    output: str | None = None,
) -> Tables:
    """Train and compare three classifiers on an unquoted TSV of reviews."""
    schema = f"{ID} bigint, review string, rating int"
    reviews = read_delimited(spark, reviews_tsv, schema, sep="\t", quoting=False)
    vocabulary, features_df = build_labelled_features(
        reviews, select_stop_words(word_list)
    )
    train_df = repartition_for_training(_part(features_df, "train"), [ID])
    classifiers = run_in_parallel(
        spark, lambda learner: fit_classifier(train_df, learner), MODELS.values()
    )
    scored = {
        name: classifier.score(features_df)
        for name, classifier in zip(MODELS, classifiers)
    }
    predictions = materialize(union_results(scored, "model").drop("features"))
    test_predictions = _part(predictions, "test")
    tables = {
        "predictions": predictions,
        "vocabulary": vocabulary,
        "test_confusion": binary_confusion(
            test_predictions, "label", "prediction", ["model"]
        ),
        "test_report": classification_report(
            test_predictions, "label", "prediction", [0, 1], ["model"]
        ),
    }
    return publish_report(spark, output, tables)


def review_boosting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout accuracy of boosted stumps for each ``max_features`` value."""
    _, features_df = build_labelled_features(
        load_reviews(spark, data_dir), load_stop_words(spark, data_dir)
    )
    sweep_df = features_df.withColumn(
        "trains", col("split") == "train"
    ).withColumnRenamed(ID, "id")
    learners = {
        count: replace(BOOSTED_STUMPS, max_features=count) for count in TERMS_PER_SPLIT
    }
    return parameter_sweep(sweep_df, "max_features", learners)
