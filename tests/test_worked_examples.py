"""Test operators on small inputs with hand-computed expected results."""

import datetime
import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import profiling, text, timeseries
from tests.support import collect_dicts, collect_tuples

SERIES = timeseries.Series(("key",), "day", "x")
DAILY_SCHEMA = "key string, day date, x double"


def _make_daily_df(table, values, start=datetime.date(2024, 1, 1)):
    return table(
        [("s", start + datetime.timedelta(n), x) for n, x in enumerate(values)],
        DAILY_SCHEMA,
    )


def test_rollup_grand_total_averages_rows_not_group_means(table):
    df = table([("a", 1), ("a", 3), ("b", 8)], "key string, x int")
    actual = collect_tuples(profiling.rollup_mean(df, "key", {"mean": "x"}))
    assert actual == [(0, None, 3, 4), (1, "a", 2, 2), (1, "b", 1, 8)]


def test_cleaning_audit_tracks_row_counts_across_stages(table):
    raw_df = table([(0,), (2,), (4,), (None,)], "x int")
    audit_df = profiling.audit_cleaning_stages(
        {"raw": raw_df, "clean": raw_df.filter("x > 0")}, ["x"], {"high": col("x") > 2}
    )
    actual = collect_tuples(
        audit_df, "stage", "stage_rows", "removed_rows", "high", "n", "mean"
    )
    assert actual == [("clean", 2, 2, 1, 2, 3), ("raw", 4, 0, 1, 3, 2)]
    assert collect_tuples(profiling.compute_zero_share(raw_df, "x")) == [(1, 25)]


def test_kernel_density_is_mean_of_gaussian_kernels(table):
    kernel = NormalDist(0, math.sqrt(2) * 2**-0.2)
    density_df = profiling.kernel_density(
        _make_daily_df(table, [0, 2]), "x", ["key"], points=3
    )
    density_at_sample = (kernel.pdf(0) + kernel.pdf(2)) / 2
    actual = [density for _, density in collect_tuples(density_df, "x", "density")]
    assert actual == pytest.approx(
        [density_at_sample, kernel.pdf(1), density_at_sample]
    )


def test_weeks_start_on_monday_and_years_align_by_day_of_year(table):
    (profile,) = collect_dicts(
        timeseries.weekday_profile(_make_daily_df(table, range(8)), SERIES)
    )
    assert (profile["monday"], profile["sunday"]) == (3.5, 6)
    yoy_df = timeseries.year_over_year(
        _make_daily_df(table, range(1, 367), datetime.date(2022, 1, 1)), SERIES
    )
    (new_year_row,) = collect_dicts(yoy_df.filter("calendar_year = 2023"))
    assert (new_year_row["day_of_year"], new_year_row["previous_year"]) == (1, 1)


def test_acf_and_pacf_of_short_linear_series(table):
    actual = collect_dicts(
        timeseries.partial_autocorrelation(_make_daily_df(table, range(8)), SERIES, 2),
        "lag",
    )
    acf_lag1, acf_lag2 = 26.25 / 42, 11.5 / 42
    assert [row["acf"] for row in actual] == pytest.approx([acf_lag1, acf_lag2])
    assert [row["pacf"] for row in actual] == pytest.approx(
        [acf_lag1, (acf_lag2 - acf_lag1**2) / (1 - acf_lag1**2)]
    )


def test_cosine_similarity_and_search_scores_of_three_vectors(table):
    rows = [("a", "x", 0.6), ("a", "y", 0.8), ("b", "x", 1.0), ("c", "z", 1.0)]
    weights = table(rows, "name string, term string, weight double")
    centroids = weights.withColumn("mean_weight", 5 * col("weight"))
    pairs = collect_tuples(
        text.compute_pairwise_cosine(
            centroids, weights.select("name").distinct(), "name"
        )
    )
    assert [cosine for *_, cosine in pairs] == pytest.approx(
        [1, 0.6, 0, 0.6, 1, 0, 0, 0, 1]
    )
    query = table([("q", "x", 1.0)], "query string, term string, weight double")
    actual = collect_tuples(text.tfidf_search(weights, query, "name", "query"))
    assert actual == [("q", 1, "b", 1), ("q", 2, "a", 0.6)]
