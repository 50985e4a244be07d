"""Test column expressions against known values."""

import datetime
import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, inline

from tallyloom.functions import hexagons, numeric, text, vectors
from tallyloom.functions.columns import column, unique_column_names
from tallyloom.functions.dates import utc_date, week_end
from tests.support import collect_values


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numeric.parse_number,
            {
                " +1.50 ": 1.5,
                "-7": -7,
                "1,204": None,
                "1e3": None,
                "5.": None,
                "1\n": None,
            },
        ),
        (text.blank_to_null, {" a ": "a", "  ": None, "\t": "\t", None: None}),
        (lambda c: text.blank_to_null(c, 3), {" ab cd": "ab", "abcd": "abc"}),
        (text.strip_special, {"It's 5 cafés!": "Its 5 cafs", None: ""}),
        (text.terms, {"A Café_2 cafés": ["café_2", "cafe"], None: []}),
        (text.lowered_words, {"It's2naïve K": ["it", "s", "na", "ve", "k"]}),
        (text.ascii_words, {"AKB": ["a", "b"], None: []}),
        (text.spaced_tokens, {"(don't) a! ok?! \U0001f600 :-)": ["don't", "ok"]}),
        (text.is_upper_case, {"OK2": True, "Ok": False, "42": False}),
        (
            utc_date,
            {
                "2024-02-29T23:59:59Z": datetime.date(2024, 2, 29),
                "2023-02-29T00:00:00Z": None,
                "2024-02-01T24:00:00Z": None,
                "2024-02-01 10:00:00": None,
            },
        ),
    ],
)
def test_text_expressions(table, function, cases):
    assert collect_values(table(zip(cases), "x string"), function(col("x"))) == list(
        cases.values()
    )


def test_finite_converts_nan_and_infinity_to_null(table):
    df = table(zip([1.5, None, math.nan, math.inf, -math.inf]), "x double")
    assert collect_values(df, numeric.finite("x")) == [1.5, None, None, None, None]


def test_safe_ratio_requires_positive_denominator_and_row_total_propagates_null(table):
    df = table([(6, 3), (6, 0), (6, -2), (None, 2)], "a int, b int")
    assert collect_values(df, numeric.safe_ratio("a", "b")) == [2.0, None, None, None]
    assert collect_values(df, numeric.row_total(["a", "b"])) == [9, 6, 4, None]


def test_values_outside_all_bins_get_default_label(table):
    bins = [numeric.BinRange("low", high=25), numeric.BinRange("high", 26, 50)]
    df = table(zip([-1, 25, 25.5, 26, 51, None]), "x double")
    assert collect_values(df, numeric.bin_ranges("x", bins, "?")) == [
        "low",
        "low",
        "?",
        "high",
        "?",
        None,
    ]


def test_weeks_end_on_sunday(table):
    dates_df = table([(datetime.date(2022, 1, day),) for day in (2, 3, 9)], "day date")
    assert [day.day for day in collect_values(dates_df, week_end("day"))] == [2, 9, 9]


def test_column_names_are_disambiguated_and_escaped(table):
    assert unique_column_names(["Tea", "tea", "id", ""], taken=["ID"]) == [
        "Tea",
        "tea#2",
        "id#2",
        "#2",
    ]
    assert collect_values(
        table([(1,)], "x int").toDF("a.`b` c"), column("a.`b` c")
    ) == [1]


def test_vector_mean_pooling_normalization_and_json_round_trip(table):
    token_embeddings = [[1.0, 2.0], [5.0, 6.0], [9.0, 9.0]]
    df = table(
        [(token_embeddings, [1, 1, 0]), (token_embeddings, [0, 0, 0])],
        "v array<array<double>>, mask array<int>",
    )
    pooled_df = df.select(vectors.mean_pool("v", "mask").alias("v"))
    assert collect_values(pooled_df, vectors.vector_to_json("v")) == [
        "[3.0,4.0]",
        "[0.0,0.0]",
    ]
    deserialized = vectors.vector_from_json(vectors.vector_to_json("v"))
    assert collect_values(pooled_df, vectors.l2_normalize(deserialized)) == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]


def test_sparse_vector_preserves_exact_values(table):
    df = table(
        [([(1, 0.1 + 0.2), (3, -2.0)],), ([],)],
        "cells array<struct<index: int, value: double>>",
    )
    actual = [
        row[0] for row in df.select(vectors.sparse_vector(4, col("cells"))).collect()
    ]
    assert actual == [SparseVector(4, {1: 0.1 + 0.2, 3: -2.0}), SparseVector(4, {})]


def test_node_ids_sort_in_row_major_order_and_round_trip(table):
    cells = [(-(2**31), -(2**31)), (-1, 5), (0, -1), (0, 0), (2**31 - 1, 2**31 - 1)]
    df = table(cells, "r int, c int")
    node_id = hexagons.encode_node_id("r", "c")
    assert collect_values(df, node_id) == sorted(collect_values(df, node_id))
    assert collect_values(
        df, array(hexagons.row_of(node_id), hexagons.col_of(node_id))
    ) == list(map(list, cells))


def test_six_neighbours_are_at_unit_distance_in_both_metrics(table):
    neighbours_df = table([(4, 2), (4, 3)], "r int, c int").select(
        "*", inline(hexagons.neighbours("r", "c"))
    )
    endpoints = hexagons.encode_node_id("r", "c"), hexagons.encode_node_id("row", "col")
    for metric in hexagons.DISTANCE_METRICS.values():
        assert (
            collect_values(neighbours_df.distinct(), metric(*endpoints)) == [1.0] * 12
        )
