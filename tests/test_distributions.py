"""Test distribution functions against closed forms and published tables."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from tallyloom.functions import distributions
from tests.support import collect_values

STANDARD_NORMAL = NormalDist()


def test_normal_quantile_in_central_region_and_tails(table):
    probabilities = [1e-12, 0.001, 0.0242, 0.0243, 0.3, 0.5, 0.9, 0.999999]
    actual = collect_values(
        table(zip(probabilities), "p double"), distributions.normal_quantile(col("p"))
    )
    assert actual == pytest.approx(
        [STANDARD_NORMAL.inv_cdf(p) for p in probabilities], rel=1e-8
    )


def test_chi_square_survival_function(table):
    cases = {
        (3.0, 1): 2 * STANDARD_NORMAL.cdf(-math.sqrt(3)),
        (0.5, 2): math.exp(-0.25),
        (400.0, 2): math.exp(-200),
        (18.307038053275146, 10): 0.05,
        (0.0, 3): 1.0,
    }
    actual = collect_values(
        table(cases, "x double, df int"), distributions.chi_square_sf("x", "df")
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-10, abs=0)


def test_null_or_invalid_arguments_return_null(table):
    df = table([(None, 3), (1.0, 0), (math.inf, 1)], "x double, df int")
    assert collect_values(df, distributions.chi_square_sf("x", "df")) == [None] * 3


def test_t_two_sided_p_value_across_degrees_of_freedom(table):
    cases = {
        (-3.0, 1): 1 - 2 * math.atan(3) / math.pi,
        (0.2, 2): 1 - 0.2 / math.sqrt(2.04),
        (2.2281388519649385, 10): 0.05,
        (2.5, 1e9): 2 * STANDARD_NORMAL.cdf(-2.5),
        (0.0, 5): 1.0,
    }
    actual = collect_values(
        table(cases, "t double, df double"),
        distributions.t_two_sided_p_value("t", "df"),
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-6)


def test_f_survival_function(table):
    cases = {
        (4.0, 2, 10): 1.8**-5,
        (1.0, 1e7, 1e7): 0.5,
        (2.7108898372096917, 5, 20): 0.05,
    }
    actual = collect_values(
        table(cases, "f double, a double, b double"), distributions.f_sf("f", "a", "b")
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-8)


def test_critical_values_match_published_tables(table):
    df = table([(2, 1), (2, 10), (3, 10), (5, 20), (3, 1e9)], "groups int, df double")
    q_values = collect_values(
        df, distributions.studentized_range_critical(0.05, "groups", "df")
    )
    t_values = collect_values(df, distributions.t_critical(0.05, "df"))
    assert q_values == pytest.approx([17.969, 3.151, 3.877, 4.232, 3.314], abs=6e-4)
    assert t_values == pytest.approx(
        [12.7062047, 2.2281389, 2.2281389, 2.0859634, 1.959964], rel=1e-6
    )
    assert q_values[:2] == pytest.approx(
        [math.sqrt(2) * t for t in t_values[:2]], rel=1e-8
    )
