"""Tests for row numbering, running totals and quantiles when a group spans many partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from tallyloom.operators import ordering, quantiles, relational
from tests.support import get_executed_plan, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def skewed(table):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", None, "a", "z"]
    rows = [(n, rng.choice(keys), rng.randint(-40, 40) ** 3) for n in range(600)]
    return table([*rows, (600, "alone", 5)], "id int, key string, x int")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_index_matches_window_row_number(skewed, at_scale, keys):
    order_by = [desc("x"), "id"]
    expected_df = skewed.withColumn(
        "row_index", row_number().over(Window.partitionBy(keys).orderBy(order_by))
    )
    assert collect_tuples(ordering.row_index(skewed, order_by, keys)) == collect_tuples(
        expected_df
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_sums(skewed, at_scale, keys):
    window = Window.partitionBy(keys)
    sums = {
        "cum_x": F.sum("x").over(window.orderBy("id")),
        "total_x": F.sum("x").over(window),
    }
    assert collect_tuples(
        ordering.add_running_totals(skewed, ["id"], ["x"], keys)
    ) == collect_tuples(skewed.withColumns(sums))


def test_top_k_uses_window_group_limit_or_equivalent_fallback(skewed, configure):
    def build_top_k():
        return ordering.top_k(skewed, ["x", "id"], 3, ["key"])

    group_limit_df = build_top_k()
    assert "Partial" in get_executed_plan(group_limit_df)
    expected = collect_tuples(group_limit_df)
    assert len(expected) == 4 * 3 + 1
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    fallback_df = build_top_k()
    assert "Window" not in get_executed_plan(fallback_df)
    assert collect_tuples(fallback_df) == expected


def test_dedup_keeps_one_whole_row_per_key_including_nulls(table):
    df = table(
        [(1, "a", "old"), (2, "a", None), (2, "a", None), (1, None, "x")],
        "v int, k string, s string",
    )
    assert collect_tuples(ordering.dedup_by_key(df, ["k"], ["v"])) == [
        (1, None, "x"),
        (1, "a", "old"),
    ]
    assert collect_tuples(ordering.dedup_by_key(df, ["k"], ["v"], "last")) == [
        (1, None, "x"),
        (2, "a", None),
    ]


def test_sort_null_ordering_and_slice_by_position(table):
    df = table(zip([2, None, 3, 1]), "x int")
    assert [row.x for row in ordering.sort_rows(df, ["x"]).collect()] == [1, 2, 3, None]
    assert [row.x for row in ordering.sort_rows(df, ["x"], False, True).collect()] == [
        None,
        3,
        2,
        1,
    ]
    assert collect_tuples(ordering.slice_by_position(df, "x", length=5, offset=1)) == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("scope", "partners"), [("global", [1, None, 3]), ("group", [1, 3, 4])]
)
def test_ordinal_join_matches_rows_by_position(table, scope, partners):
    left_df = table(enumerate("ABB", 1), "a int, k string")
    right_df = table(enumerate("AABB", 1), "b int, k string")
    joined_df = relational.ordinal_left_join(left_df, right_df, "k", "a", "b", scope)
    assert collect_tuples(joined_df, "a", "b") == list(enumerate(partners, 1))


def test_box_stats_match_numpy_for_both_quantile_methods(skewed, at_scale):
    methods = {"interpolated": "linear", "averaged": "averaged_inverted_cdf"}
    rows = collect_dicts(skewed)
    box_stats = collect_dicts(quantiles.box_stats(skewed, "x", ["key"], list(methods)))
    assert len(box_stats) == 5 * 2
    for stats in box_stats:
        values = np.array([row["x"] for row in rows if row["key"] == stats["key"]])
        q1, median, q3 = np.quantile(
            values, [0.25, 0.5, 0.75], method=methods[stats["method"]]
        )
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        expected = [
            len(values),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            len(values) - len(inliers),
        ]
        assert list(stats.values())[2:] == expected


def test_filter_high_outliers_ignores_low_outliers(table):
    df = table(zip([-900, 1, 2, 3, 4, 5, 6, 900, None]), "x int")
    assert collect_tuples(quantiles.filter_high_outliers(df, "x")) == [
        (900, 1.75, 5.25, 10.5)
    ]


def test_approx_quartiles_stay_within_rank_error(spark):
    (summary,) = collect_dicts(quantiles.approx_quartiles(spark.range(100_000), "id"))
    assert (summary["n"], summary["minimum"], summary["maximum"]) == (
        100_000,
        0,
        99_999,
    )
    assert [summary[name] for name in quantiles.QUARTILES] == pytest.approx(
        [25_000, 50_000, 75_000], abs=101
    )
