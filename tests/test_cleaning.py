"""Test cleaning, projection and profiling on small tables."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators import cleaning, profiling, relational
from tallyloom.operators.cleaning import FieldSpec
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def gappy(table):
    rows = [
        (1, 1.0, "b"),
        (2, 2.0, "a"),
        (3, 9.0, " "),
        (4, math.nan, None),
        (5, None, "a"),
        (6, 4.0, "b"),
    ]
    return table(rows, "id int, x double, s string")


def test_field_specs_truncate_text_and_flag_invalid_numbers(table):
    raw_df = table(
        [("1", " abc def", "2.5"), ("2", " ", "."), ("3", None, "n/a")],
        "id string, s string, x string",
    )
    typed_df = cleaning.apply_field_specs(
        raw_df,
        [FieldSpec("id", "int"), FieldSpec("s", width=4), FieldSpec("x", "double")],
    )
    assert collect_tuples(typed_df) == [
        (1, "abc", 2.5, False),
        (2, None, None, False),
        (3, None, None, True),
    ]


def test_recode_nulls_unmapped_values_and_replace_preserves_them(table):
    df = table([(1, "Yes"), (2, "yes"), (3, None)], "id int, s string")
    assert collect_tuples(cleaning.recode(df, {"s": {"Yes": 1}})) == [
        (1, 1),
        (2, None),
        (3, None),
    ]
    assert collect_tuples(cleaning.replace_values(df, {"Yes": None})) == [
        (1, None),
        (2, "yes"),
        (3, None),
    ]


def test_null_blank_and_nan_count_as_missing(gappy):
    missing_counts_df = cleaning.row_missing_count(gappy, ["x", "s"])
    assert [
        count for _, count in collect_tuples(missing_counts_df, "id", "missing_count")
    ] == [0, 0, 1, 2, 1, 0]
    assert collect_tuples(cleaning.drop_incomplete(gappy), "id") == [(1,), (2,), (6,)]


@pytest.mark.parametrize(
    ("impute", "name", "fill"),
    [
        (cleaning.impute_mean, "x", 4.0),
        (cleaning.impute_median, "x", 3.0),
        (cleaning.impute_mode, "s", "a"),
    ],
)
def test_imputation_fills_missing_values_unless_all_are_missing(
    gappy, impute, name, fill
):
    assert collect_tuples(impute(gappy, [name]).filter("id = 4"), name) == [(fill,)]
    assert collect_tuples(impute(gappy.filter("id = 4"), [name]), name) == [(None,)]


def test_projection_rejects_or_ignores_missing_columns(gappy):
    with pytest.raises(ValueError, match="nope"):
        relational.project(gappy, ["id", "nope"])
    assert relational.project(
        gappy, ["s", "nope", "id"], ["id"], {"s": "t"}, True
    ).columns == ["t"]
    assert relational.select_by_type(gappy, "numeric").columns == ["id", "x"]


def test_filter_since_parses_dates_and_includes_start_date(table):
    df = table(zip(["2021-12-31", "2022-01-01", "soon", None]), "day string")
    start = datetime.date(2022, 1, 1)
    assert collect_tuples(relational.filter_since(df, "day", start)) == [(start,)]


def test_frequency_table_accumulates_by_descending_count(gappy):
    counts = profiling.frequency_table(gappy, ["s"], by_count=True)
    assert collect_tuples(counts, "cum_frequency", "value", "cum_percent") == [
        (2, "a", 40),
        (4, "b", 80),
        (5, " ", 100),
    ]


def test_crosstab_includes_zero_count_cells(table, at_scale):
    df = table([("a", 0), ("a", 1), ("a", 1), ("b", 0), (None, 0)], "r string, c int")
    cells = collect_tuples(profiling.crosstab(df, "r", "c"))
    assert cells[2:] == [("b", 0, 1, 25.0, 100.0, 50.0), ("b", 1, 0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("values", "dtype", "expected"),
    [
        ([0.0, 0.5, 1.0, math.nan], "double", [(0.0, 0.5, 1), (0.5, 1.0, 2)]),
        ([7, 7], "int", [(6.5, 7.0, 0), (7.0, 7.5, 2)]),
        ([-(2**62), -1, 2**62], "long", [(-(2.0**62), 0.0, 2), (0.0, 2.0**62, 1)]),
        ([None], "int", []),
    ],
)
def test_histogram_bin_edges(table, values, dtype, expected):
    bins = profiling.histogram(table(zip(values), f"x {dtype}"), "x", 2)
    assert collect_tuples(bins, "bin_low", "bin_high", "frequency") == expected


def test_pivot_mean_averages_cells_and_is_case_sensitive(table):
    df = table(
        [(1, "a.b", 1), (1, "a.b", 3), (1, "A.b", 5), (2, "a.b", 7)],
        "k int, c string, x int",
    )
    pivoted_rows = collect_dicts(profiling.pivot_mean(df, ["k"], "c", "x"), "k")
    assert pivoted_rows == [
        {"k": 1, "A.b": 5.0, "a.b#2": 2.0},
        {"k": 2, "A.b": None, "a.b#2": 7.0},
    ]


def test_empty_table_summaries_still_list_columns(gappy):
    empty_df = gappy.limit(0)
    assert collect_tuples(profiling.describe(empty_df, ["x"])) == [
        ("x", 0, 0, *[None] * 7)
    ]
    assert collect_tuples(profiling.distinct_counts(empty_df, ["s"])) == [
        ("s", 0, 0, 0)
    ]
    assert collect_tuples(profiling.profile_schema(empty_df))[0] == (
        "id",
        1,
        "int",
        "numeric",
        0,
        0,
    )


def test_approx_distinct_is_within_tolerance_and_counts_empty_strings(spark):
    string_columns = {
        "many": col("id").cast("string"),
        "empty": lit(""),
        "none": lit(None).cast("string"),
    }
    estimates = (
        spark.range(200_000)
        .withColumns(string_columns)
        .select(*map(profiling.approx_distinct, string_columns))
        .first()
    )
    assert list(estimates) == pytest.approx([200_000, 1, 0], rel=0.04)
