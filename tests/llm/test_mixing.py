"""Tests for per-source targets, pivotal sampling and applying a data mix."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.mixing import (
    apply_mix,
    pivotal_sample,
    plan_mix,
    assign_round_robin_weights,
)
from tallyloom.llm.texts import word_count
from tests.llm.corpus import WORD_PATTERN
from tests.support import collect_dicts, collect_tuples, collect_values


def test_word_count_splits_on_ascii_whitespace(table):
    texts = [
        None,
        "",
        " ",
        "a",
        "b",
        " a\tb\x0bc\r\n",
        "a\xa0b\x1cc é",
        "w " * 1_500_000,
        "z",
    ]
    actual = collect_values(
        table([(text,) for text in texts], "text string"), word_count("text")
    )
    assert actual == [len(WORD_PATTERN.findall(text or "")) for text in texts]


def test_pivotal_sample_preserves_total_and_expected_values():
    sizes = np.array([10, 1, 40, 7, 7])
    allocations = np.array([3.0, 0.9, 4.0, 3.5, 0.0])
    rng, outcomes = np.random.default_rng(0), []
    for _ in range(20_000):
        selected, residuals = pivotal_sample(sizes, allocations, rng.random(5))
        assert np.count_nonzero(residuals) <= 1
        outcomes.append(selected * sizes + residuals)
    assert np.sum(outcomes, axis=1) == pytest.approx(allocations.sum())
    assert np.mean(outcomes, axis=0) / sizes == pytest.approx(
        allocations / sizes, abs=0.015
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(corpus):
    docs_df = corpus(
        [(i, "", "en", s) for i, s in enumerate(["b", None, "😀", "B", "￿", "b"])]
    )
    actual = dict(collect_tuples(assign_round_robin_weights(docs_df, (5, 2, 1))))
    assert actual == {"B": 5, "b": 2, "￿": 1, "😀": 5, None: 2}


def test_redistributes_excess_budget_from_capped_sources(corpus):
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    docs_df = corpus(
        [(i, "w " * n, "en", source) for i, (source, n) in enumerate(sizes.items())]
    )
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1)))
    assert collect_tuples(plan_df, "source", "target", "copies") == [
        ("a", 30, 3),
        ("b", 300, 3),
        ("c", 670, 1),
        ("d", 0, 0),
    ]


def test_multilevel_sampling_meets_targets_regardless_of_partitioning(corpus, at_scale):
    rng = random.Random(0)
    sources = rng.choices(["hot", "mid", "rare", None], [12, 5, 1, 2], k=400)
    docs_df = corpus(
        [(i, "w " * rng.randint(0, 60), "en", s) for i, s in enumerate(sources)]
    )
    weights_df = assign_round_robin_weights(docs_df, (5, 2, 1))
    plan_rows = collect_dicts(plan_mix(docs_df, weights_df, fan_in=8), "doc_id")
    sampled_words = defaultdict(int)
    for row in plan_rows:
        sampled_words[row["source"], row["target"]] += row["copies"] * row["size"]
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
    assert all(
        abs(num_words - target) <= 30
        for (_, target), num_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row["size"] for row in plan_rows)
    )
    assert (
        collect_dicts(plan_mix(docs_df.repartition(3), weights_df, fan_in=8), "doc_id")
        == plan_rows
    )


def test_apply_mix_replicates_rows_and_preserves_input_columns(corpus, table):
    rows = [(1, "a b", "en", "small")] * 2 + [
        (None, "c", None, "small"),
        (2, None, "en", "small"),
    ]
    docs_df = corpus([*rows, (3, "w " * 100, "en", "unweighted")]).withColumn(
        "copies", lit("mine")
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, table([("small", 1)], "source string, weight int"))
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "copies")) == {
        (1, "mine"): 6,
        (None, "mine"): 3,
        (2, "mine"): 3,
    }


def test_rows_with_duplicate_ids_get_independent_copy_counts(corpus):
    rows = [
        (1, "a"),
        (1, "bbb"),
        (1, "bb", "en", None),
        (2, ""),
        (2, "c"),
        (None, "dd"),
        (-3, "e"),
    ]
    docs_df = corpus(rows).withColumn("extra", lit("mine"))
    plan_df = docs_df.selectExpr(
        "doc_id", "source", "xxhash64(text) as text_hash", "n_chars as copies"
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == {
        r[:2]: len(r[1]) for r in rows if r[1]
    }
