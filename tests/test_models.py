"""Tests for data splits, feature encoding, individual models and evaluation on synthetic data."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, desc, expr, length, lit, sin, when

from tallyloom.operators import regression, splits, trees
from tallyloom.operators.features import Encoding, standard_scale
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def plane(table):
    points = np.random.default_rng(0).uniform(-1, 1, (400, 2)).round(2).tolist()
    return table(
        [(n, *point) for n, point in enumerate(points)], "id long, a double, b double"
    )


def test_random_split_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(101)
    assignments = collect_tuples(splits.random_split(df, "id", 0.3))
    test_ids = [row_id for row_id, split in assignments if split == "test"]
    assert len(test_ids) == 31 and 30 < np.mean(test_ids) < 70
    assert (
        collect_tuples(
            splits.random_split(df.orderBy(desc("id")).repartition(3), "id", 0.3)
        )
        == assignments
    )


def test_stratified_splits_and_folds_preserve_class_proportions(spark, at_scale):
    df = spark.range(100).withColumn("label", (col("id") < 10).cast("int"))
    assignments = collect_tuples(
        splits.stratified_split(df, "id", "label", [70]), "label", "fold"
    )
    assert Counter(assignments) == {
        (0, 0): 21,
        (0, 1): 21,
        (0, 2): 21,
        (0, None): 27,
    } | {(1, 0): 3, (1, 1): 2, (1, 2): 2, (1, None): 3}
    fold_counts = Counter(
        collect_tuples(
            splits.assign_stratified_folds(df, "id", "label", k=2), "label", "fold"
        )
    )
    assert fold_counts == {(0, 0): 45, (0, 1): 45, (1, 0): 5, (1, 1): 5}


def test_sampling_depends_only_on_seed(spark):
    def collect_sample(df, seed):
        return collect_tuples(splits.sample_rows(df, "id", seed=seed), "draw", "id")

    sample = collect_sample(spark.range(1000), 1)
    assert [draw for draw, _ in sample] == list(range(1, 11))
    assert (
        collect_sample(spark.range(1000).repartition(5), 1)
        == sample
        != collect_sample(spark.range(1000), 2)
    )
    assert len(collect_sample(spark.range(3), 1)) == 3


def test_encoding_and_scaling_are_fitted_on_training_rows_only(table):
    rows = [
        (1, 1.0, 0.1, "a"),
        (2, 3.0, 0.1, "b"),
        (3, None, 0.1, "b"),
        (4, math.nan, 2.1, None),
        (5, 9.0, 0.1, "z"),
    ]
    df = table(rows, "id int, x double, flat double, s string").withColumn(
        "none", lit(None).cast("double")
    )
    train_df = df.filter("id <= 3")
    encoding = Encoding.fit(train_df, ["x", "none"], ["s"])
    assert [*encoding.numbers, *encoding.indicators] == ["x", "s=b"]
    encoded_df = encoding.transform(df).withColumn(
        "features", vector_to_array("features")
    )
    assert collect_tuples(encoded_df, "id", "features")[3:] == [
        (4, [2.0, 1]),
        (5, [9.0, 0]),
    ]
    scaled = collect_tuples(
        standard_scale(df, train_df, ["x", "flat", "none"]), "id", "x", "flat", "none"
    )
    assert scaled[3:] == [(4, None, 2.0, None), (5, 7.0, 0.0, None)]


def test_linear_regression_matches_numpy_with_large_feature_offset(plane):
    df = plane.withColumns({"y": expr("3 * a - b + sin(id)"), "a": col("a") + 1e6})
    rows = np.array(collect_tuples(regression.linear_regression(df, ["a", "b"], "y")))
    design = np.c_[rows[:, 1] - 1e6, rows[:, 2], np.ones(len(rows))]
    assert rows[:, 4] == pytest.approx(
        design @ np.linalg.lstsq(design, rows[:, 3])[0], abs=1e-6
    )


@pytest.mark.parametrize("third", ["2 * a - b", "0.1"])
def test_rank_deficient_regression_predicts_null(plane, third):
    df = plane.withColumns({"c": expr(third).cast("double"), "y": sin("id")})
    assert set(
        collect_tuples(
            regression.linear_regression(df, ["a", "b", "c"], "y"), "prediction"
        )
    ) == {(None,)}


def test_gradient_descent_on_moments_matches_descent_on_rows(plane):
    df = plane.selectExpr("a + 0.5 AS x", "4 * a + b + 7 AS y")
    x, y = np.array(collect_tuples(df)).T
    history = regression.gradient_descent(
        regression.compute_joint_moments(df, ["x", "y"])
    )
    slope = intercept = 0.0
    for step in history:
        error = slope * x + intercept - y
        assert step[1:] == pytest.approx((slope, intercept, np.mean(error**2)))
        slope = slope - 0.2 * np.mean(error * x)
        intercept = intercept - 0.2 * np.mean(error)
    assert (
        history[-2].cost - history[-1].cost
        < 0.0001
        < history[-3].cost - history[-2].cost
    )


def test_trees_recover_known_regions_and_skip_invalid_rows(plane):
    region = when(col("a") > 0.3, "east").when(col("b") > 0, "north").otherwise("south")
    df = plane.withColumns(
        {"label": when(col("id") != 1, region), "y": length(region) * 1.0}
    )
    df = df.withColumn("a", when(col("id") > 0, col("a")).otherwise(math.nan))
    classified = collect_dicts(
        trees.tree_classify(df, "id", ["a", "b"], "label", max_depth=2), "id"
    )
    assert (classified[0]["leaf"], classified[0]["prediction"]) == (None, None)
    assert classified[1]["prediction"] is not None
    assert all(row["prediction"] == row["label"] for row in classified[2:])
    regressed = collect_dicts(trees.tree_regress(df, "id", ["a", "b"], "y"), "id")
    assert all(row["prediction"] == row["y"] for row in regressed[1:])
    assert collect_tuples(
        trees.tree_regress(df.filter("id = 0"), "id", ["a"], "y"), "prediction"
    ) == [(None,)]


def test_tree_rules_keep_sibling_leaves_with_same_prediction(table):
    df = table(
        [(n, n // 10, int(n in (0, 10, 11, 12, 13))) for n in range(20)],
        "id int, x int, label int",
    )
    rules_df = trees.tree_rules(
        df, trees.fit_tree(df, "id", ["x"], "label", 3), "label"
    )
    assert collect_tuples(rules_df) == [
        (0, ["x <= 0.5"], 10, 1, 0),
        (1, ["x > 0.5"], 10, 4, 0),
    ]
