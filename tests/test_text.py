"""Test text cleaning, term weighting, sentiment, embeddings and topics on synthetic text."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom.functions.text import terms
from tallyloom.operators import text
from tallyloom.runtime import BROADCAST_BYTES_KEY
from tests.support import collect_tuples

TOPIC_WORDS = [["cat", "dog", "pet"], ["tea", "cup", "hot"], ["sun", "sky", "sea"]]


@pytest.fixture(scope="module")
def corpus(table):
    def make_corpus(*texts):
        return table(enumerate(texts), "id int, body string").withColumn(
            "terms", terms("body")
        )

    return make_corpus


@pytest.fixture(scope="module")
def stop_words(table):
    return table(zip(["the", "be"]), "word string")


@pytest.mark.parametrize("max_inline", [100, 1])
def test_drop_stop_words_preserves_order_and_duplicates(corpus, stop_words, max_inline):
    df = corpus("go THE go be stop", "the", None, "none here", "none here")
    rows = collect_tuples(
        text.drop_stop_words(df, "terms", stop_words, max_inline), "id", "terms"
    )
    assert [words for _, words in rows] == [
        ["go", "go", "stop"],
        [],
        [],
        *[["none", "here"]] * 2,
    ]


def test_stop_words_are_removed_before_stemming(corpus, stop_words):
    df = corpus("The beings' CATS2dogs", None)
    assert collect_tuples(text.stem_corpus(df, "body", stop_words), "stems") == [
        ([],),
        (["be", "cat", "dog"],),
    ]
    assert collect_tuples(text.clean_text(df, "body", stop_words), "cleaned_text") == [
        ("",),
        ("beings cats dogs",),
    ]


def test_vocabulary_keeps_most_frequent_terms_and_indexes_them_alphabetically(corpus):
    df = corpus("zz zz zz bb cc", "bb cc aa", "")
    vocabulary = text.build_vocabulary(df, "terms", max_features=2)
    assert collect_tuples(vocabulary) == [("bb", 0, 2), ("zz", 1, 3)]
    assert collect_tuples(text.bag_of_words(df, "id", "terms", vocabulary)) == [
        (0, "bb", 0, 1),
        (0, "zz", 1, 3),
        (1, "bb", 0, 1),
    ]


def test_tfidf_is_smoothed_and_l2_normalized(corpus, stop_words, at_scale):
    df = corpus("all rare rare the", "all", "all")
    vocabulary = text.fit_tfidf(df, "terms", stop_words)
    rare_idf = math.log(2) + 1
    assert collect_tuples(vocabulary) == [
        ("all", 3, 1.0),
        ("rare", 1, pytest.approx(rare_idf)),
    ]
    weights = [
        weight
        for *_, weight in collect_tuples(text.tfidf(df, ["id"], "terms", vocabulary))
    ]
    assert weights == pytest.approx(
        [
            1 / math.hypot(1, 2 * rare_idf),
            2 * rare_idf / math.hypot(1, 2 * rare_idf),
            1,
            1,
        ]
    )


def test_tfidf_partitions_scale_with_token_count(corpus, stop_words, monkeypatch):
    monkeypatch.setattr(text, "TOKENS_PER_TASK", 100)
    df = corpus(*["cat dog pet tea cup"] * 400)
    weights = text.tfidf(df, ["id"], "terms", text.fit_tfidf(df, "terms", stop_words))
    partition_sizes = np.bincount(
        [pid for (pid,) in weights.select(spark_partition_id()).collect()]
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 200


def test_sparse_feature_partitions_scale_with_entry_count(spark, monkeypatch):
    monkeypatch.setattr(text, "TOKENS_PER_TASK", 100)
    entries = spark.range(2000).selectExpr(
        "id div 5 as id", "int(id % 5) as term_index", "1 as n"
    )
    vectors = text.add_sparse_features(spark.range(400), entries, "id", "n", 5)
    rows = vectors.withColumn("task", spark_partition_id()).collect()
    assert [row.features.toArray().tolist() for row in rows] == [[1] * 5] * 400
    assert np.bincount([row.task for row in rows]).max() <= 40


def test_partition_size_is_bounded_when_vocabulary_is_too_large_to_broadcast(
    corpus, stop_words, configure, monkeypatch
):
    configure(BROADCAST_BYTES_KEY, "0")
    monkeypatch.setattr(text, "TOKENS_PER_TASK", 100)
    df = corpus(*["cat dog pet tea cup"] * 400)
    weights = text.tfidf(df, ["id"], "terms", text.fit_tfidf(df, "terms", stop_words))
    rows = weights.withColumn("task", spark_partition_id()).collect()
    assert [row.weight for row in rows] == pytest.approx([5**-0.5] * 2000)
    assert np.bincount([row.task for row in rows]).max() <= 200


def test_tfidf_with_large_vocabulary_is_independent_of_partition_count(
    corpus, stop_words, configure
):
    configure(BROADCAST_BYTES_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    df = corpus(
        *(" ".join(f"w{rng.randrange(300)}" for _ in range(30)) for _ in range(100))
    )
    vocabulary = text.fit_tfidf(df, "terms", stop_words)
    baseline = collect_tuples(text.tfidf(df, ["id"], "terms", vocabulary))
    configure("spark.sql.shuffle.partitions", "23")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_tuples(text.tfidf(df, ["id"], "terms", vocabulary)) == baseline
