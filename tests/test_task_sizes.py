"""Test that token-level stages scale their partition count with input size, on synthetic text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom import runtime
from tallyloom.operators import joins, text
from tallyloom.plans.reviews.wording import ailment_centroid_similarity
from tests.support import get_executed_plan, collect_tuples, write_table


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Write 60 comments that need 12 tasks when sized by token count and 11 by byte size."""
    monkeypatch.setattr(
        text, "bounded_tasks", lambda _, size, per_task: size // per_task
    )
    monkeypatch.setattr(text, "TOKENS_PER_TASK", 15)
    monkeypatch.setattr(text, "TEXT_BYTES_PER_TASK", 60)
    rows = [
        (f"c{n}", n, f"ch{n % 2}", ["cat dog pet", "tea cup hot"][n % 2])
        for n in range(60)
    ]
    schema = "comment_id string, load_seq long, channel_id string, text_original string"
    write_table(tmp_path, "video_comments", rows, schema)
    schema = (
        "word string, is_stop boolean, valence double, boost double, is_negator boolean"
    )
    return write_table(tmp_path, "word_list", [("pet", False, 1.0, 0.0, False)], schema)


def test_ailment_centroid_partitions_are_sized_by_token_count_for_any_vocabulary(
    spark, folder, tmp_path, stored_plans, configure
):
    configure(runtime.BROADCAST_BYTES_KEY, "200")
    rows = [
        (n, *[("a", "cat dog pet"), ("b", "tea cup pet")][n % 2]) for n in range(60)
    ]
    write_table(
        tmp_path, "drug_reviews", rows, "review_id long, ailment string, review string"
    )
    cosines = [
        row[-1] for row in collect_tuples(ailment_centroid_similarity(spark, folder))
    ]
    cross_similarity = 1 / (1 + 2 * (math.log(61 / 31) + 1) ** 2)
    assert cosines == pytest.approx([1, cross_similarity, cross_similarity, 1])
    (agg_plan,) = (plan for plan in stored_plans if "AS mean_weight" in plan)
    assert re.findall(
        r"hashpartitioning\(review_id#\w+, ailment#\w+, (\d+)\)", agg_plan
    ) == ["12"]


def test_balanced_join_spreads_skewed_key_beyond_default_shuffle_partitions(
    table, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    vocab = {"the": 0} | {f"w{n}": n for n in range(1, 900)}
    words = ["the"] * 1000 + [f"w{n}" for n in range(1, 1000)] + [None]
    df = table(enumerate(words), "id int, term string")
    joined = joins.balanced_join(
        df, table(vocab.items(), "term string, index int"), ["term"], 40
    )
    actual = collect_tuples(
        joined.withColumn("task", spark_partition_id()), "id", "index", "task"
    )
    assert [row[:2] for row in actual] == [
        (n, vocab[w]) for n, w in enumerate(words) if w in vocab
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 250


@pytest.mark.parametrize("vocabulary", [100, 500])
def test_pairwise_cosine_partitions_scale_with_centroid_size(
    table, folder, configure, vocabulary
):
    configure("spark.sql.shuffle.partitions", "2")
    means = np.random.default_rng(0).random((3, vocabulary))
    rows = [(group, f"w{n}", mean) for (group, n), mean in np.ndenumerate(means)]
    centroids = table(rows, "name int, term string, mean_weight double")
    result_df = text.compute_pairwise_cosine(
        centroids, table([(0,), (1,), (2,), (3,)], "name int"), "name"
    )
    partition_counts = re.findall(
        r"hashpartitioning\(term#\w+, (\d+)\)", get_executed_plan(result_df)
    )
    assert partition_counts == [str(len(rows) // text.TOKENS_PER_TASK)]
    unit_vectors = means / np.linalg.norm(means, axis=1, keepdims=True)
    expected = np.pad(unit_vectors @ unit_vectors.T, (0, 1))
    assert [cosine for *_, cosine in collect_tuples(result_df)] == pytest.approx(
        expected.ravel()
    )
