"""Review text analysis: stemming, word counts, search, and similarity between ailments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, length, size

from tallyloom.functions.text import lowered_words, strip_special, terms
from tallyloom.operators import text
from tallyloom.operators.embeddings import masked_embeddings
from tallyloom.plans.words import load_stop_words, load_word_list
from tallyloom.runtime import materialize, repartition_small_scan
from tallyloom.sources.reports import publish_report
from tallyloom.sources.tables import load_table

REVIEW_SCHEMA = (
    "review_id bigint, drug_name string, ailment string, review string, rating int"
)
ID = "review_id"
NEUTRAL_RATING = 5
VOCABULARY_SIZE = 1500


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``drug_reviews`` table."""
    return load_table(spark, data_dir, "drug_reviews")


def count_stems(
    reviews: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a vocabulary of the most frequent stems of length 2 or more, and per-review counts."""
    stems = text.stem_corpus(
        repartition_small_scan(reviews.select(ID, "review")), "review", stop_words
    )
    long_stems = F.filter("stems", lambda stem: length(stem) >= 2).alias("stems")
    stems = materialize(stems.select(ID, long_stems))
    vocabulary = text.build_vocabulary(stems, "stems", VOCABULARY_SIZE)
    return vocabulary, text.bag_of_words(stems, ID, "stems", vocabulary)


def top_words(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the 200 most frequent words, overall and per rating."""
    tokens = reviews.select("rating", terms("review").alias("terms"))
    return text.word_frequencies(tokens, "terms", stop_words, by="rating")


def _compute_review_tfidf(
    spark: SparkSession, data_dir: str, *cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the TF-IDF vocabulary and weights of the cleaned reviews, retaining ``cols``."""
    tokens = terms(strip_special("review")).alias("terms")
    documents = materialize(
        repartition_small_scan(load_reviews(spark, data_dir)).select(ID, *cols, tokens)
    )
    vocabulary = text.fit_tfidf(documents, "terms", load_stop_words(spark, data_dir))
    return vocabulary, text.tfidf(documents, [ID, *cols], "terms", vocabulary)


def review_stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stemmed text and stem count, excluding stop words."""
    stems = text.stem_corpus(
        repartition_small_scan(load_reviews(spark, data_dir)),
        "review",
        load_stop_words(spark, data_dir),
    )
    return stems.select(
        ID,
        array_join("stems", " ").alias("stemmed_text"),
        size("stems").alias("stem_count"),
    )


def review_bag_of_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the sparse review-by-stem count matrix and publish it with its vocabulary."""
    vocabulary, counts = count_stems(
        load_reviews(spark, data_dir), load_stop_words(spark, data_dir)
    )
    return publish_report(spark, output, {"counts": counts, "vocabulary": vocabulary})[
        "counts"
    ]


def review_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words in the reviews, overall and per rating."""
    return top_words(load_reviews(spark, data_dir), load_stop_words(spark, data_dir))


def review_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each full review as the L2-normalized mean of its word vectors, masking stop words."""
    reviews = repartition_small_scan(load_reviews(spark, data_dir)).select(
        ID, lowered_words("review").alias("words")
    )
    return masked_embeddings(reviews, ID, "words", load_word_list(spark, data_dir))


def review_tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 reviews for each drug name by TF-IDF similarity."""
    # Partition by id only, so scoring and top-k pruning run in the tasks that compute the weights.
    vocabulary, documents = _compute_review_tfidf(spark, data_dir)
    drug_names = (
        load_reviews(spark, data_dir)
        .select(col("drug_name").alias("query"))
        .dropna()
        .distinct()
    )
    queries = drug_names.withColumn("terms", terms(strip_special("query")))
    return text.tfidf_search(
        documents, text.tfidf(queries, ["query"], "terms", vocabulary), ID, "query"
    )


def ailment_centroid_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity between the TF-IDF centroids of ailments."""
    by_ailment = (
        load_reviews(spark, data_dir).dropna(subset="ailment").groupBy("ailment")
    )
    group_sizes = materialize(by_ailment.agg(count("*").alias("size")))
    _, weights = _compute_review_tfidf(spark, data_dir, "ailment")
    centroids = materialize(
        text.compute_group_centroids(weights, group_sizes, "ailment")
    )
    return text.compute_pairwise_cosine(centroids, group_sizes, "ailment")
