"""Check hypothesis tests against worked examples and brute-force references."""

import itertools
import math

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from tallyloom.operators import inference
from tallyloom.operators.fisher import fisher_exact
from tests.support import collect_dicts, collect_tuples


def _make_groups_df(table, **samples):
    return table(
        [(name, x) for name, values in samples.items() for x in values],
        "g string, x double",
    )


def test_t_test_and_anova_agree_on_two_groups(table):
    df = _make_groups_df(table, a=[1, 2, 3, None], b=[4, 5, 6])
    pooled, _ = collect_dicts(inference.t_test(df, "g", "x", ("a", "b")), "method")
    (anova,) = collect_dicts(inference.anova_oneway(df, "g", "x"))
    assert (pooled["t_value"], pooled["df"], anova["f_value"]) == pytest.approx(
        (-3.6742346, 4, 13.5)
    )
    assert (
        pooled["p_value"]
        == pytest.approx(anova["p_value"])
        == pytest.approx(0.02131164)
    )
    assert (pooled["ci_low"], pooled["ci_high"]) == pytest.approx(
        (-5.2669579, -0.7330421)
    )
    assert (pooled["folded_f"], pooled["folded_p"]) == pytest.approx((1, 1))


def test_unequal_variances_reduce_welch_degrees_of_freedom(table):
    df = _make_groups_df(table, a=[1, 2, 3, 4, 5], b=[0, 10, 20])
    _, welch = collect_dicts(inference.t_test(df, "g", "x", ("a", "b")), "method")
    assert welch["std_error"] == pytest.approx(math.sqrt(0.5 + 100 / 3))
    assert welch["df"] == pytest.approx(
        (0.5 + 100 / 3) ** 2 / (0.5**2 / 4 + (100 / 3) ** 2 / 2)
    )
    assert (welch["folded_f"], welch["folded_p"]) == pytest.approx((40, 2 * 21**-2))


def test_zero_variance_groups_have_no_test_statistic(table):
    df = _make_groups_df(table, a=[0.1] * 7, b=[0.3] * 3)
    assert inference.t_test(df, "g", "x", ("a", "b")).isEmpty()
    anova = inference.anova_oneway(df, "g", "x")
    assert collect_tuples(anova, "ss_within", "f_value", "p_value", "r_squared") == [
        (0.0, None, None, 1.0)
    ]


def test_tukey_intervals_use_pooled_variance_and_both_group_sizes(table):
    df = _make_groups_df(table, a=[1, 2, 3], b=[1, 2, 3, 4, 5], c=[11, 12, 13, 14, 15])
    pairs = collect_dicts(inference.tukey_hsd(df, "g", "x"), "g_a", "g_b")
    actual = [(p["g_a"], p["g_b"], p["mean_diff"], p["significant"]) for p in pairs]
    assert actual == [
        ("a", "b", -1, False),
        ("a", "c", -11, True),
        ("b", "c", -10, True),
    ]
    assert pairs[0]["half_width"] == pytest.approx(
        3.877 * math.sqrt(2.2 / 2 * (1 / 3 + 1 / 5)), rel=2e-4
    )
    assert inference.tukey_hsd(_make_groups_df(table, a=[1], b=[2]), "g", "x").isEmpty()


def test_correlation_and_regression_handle_degenerate_samples(table):
    samples = {
        "perfect": [(0.1, 7), (0.2, 5), (0.7, -5)],
        "constant": [(0.1, y) for y in range(7)],
    }
    samples["short"] = [(1, 1), (2, 3), (None, 4)]
    df = table(
        [(k, *pair) for k, pairs in samples.items() for pair in pairs],
        "k string, x double, y double",
    )
    correlations = collect_tuples(
        inference.correlation_test(df, ["y", "x"], ["k"]),
        "k",
        "pearson_r",
        "t_value",
        "p_value",
    )
    assert correlations == [
        ("constant", None, None, None),
        ("perfect", -1.0, None, 0.0),
        ("short", None, None, None),
    ]
    coefficients = collect_tuples(
        inference.simple_regression(df, "x", "y", ["k"]),
        "term",
        "estimate",
        "p_value",
        "f_value",
    )
    assert coefficients == [
        ("intercept", pytest.approx(9), None, None),
        ("slope", pytest.approx(-20), None, None),
    ]


def _expand_contingency_tables(table, contingency_tables):
    cells = [
        (k, r, c, n)
        for k, rows in enumerate(contingency_tables)
        for r, row in enumerate(rows)
        for c, n in enumerate(row)
    ]
    counts_df = table(cells, "k int, r int, c int, n int")
    return counts_df.withColumn("copy", explode(array_repeat(lit(0), col("n")))).select(
        "k", "r", "c"
    )


def _fisher_by_enumeration(top_row, bottom_row):
    col_totals = [a + b for a, b in zip(top_row, bottom_row)]
    binomials = [
        [math.comb(total, count) for count in range(total + 1)] for total in col_totals
    ]
    observed_weight = math.prod(
        coeffs[count] for coeffs, count in zip(binomials, top_row)
    )
    tail_weight = 0
    for cells in itertools.product(*(range(total + 1) for total in col_totals[:-1])):
        if 0 <= (last_cell := sum(top_row) - sum(cells)) <= col_totals[-1]:
            weight = math.prod(
                coeffs[count] for coeffs, count in zip(binomials, (*cells, last_cell))
            )
            tail_weight += weight if weight <= observed_weight else 0
    total_weight = math.comb(sum(col_totals), sum(top_row))
    return math.log(observed_weight / total_weight), tail_weight / total_weight


def test_fisher_is_exact_for_small_tables_and_skips_degenerate_tables(table):
    contingency_tables = [
        ([3, 1], [1, 3]),
        ([1, 0], [0, 1]),
        ([0, 9, 4, 2, 30], [5, 1, 4, 0, 21]),
        ([300, 260], [20, 31]),
    ]
    df = _expand_contingency_tables(
        table, [*contingency_tables, ([2, 3], [0, 0]), ([4], [5])]
    )
    actual = collect_tuples(
        fisher_exact(df, "r", "c", ["k"]), "k", "log_probability", "p_value"
    )
    assert actual == [
        pytest.approx((k, *_fisher_by_enumeration(*t)), abs=1e-9)
        for k, t in enumerate(contingency_tables)
    ]
    assert actual[0][2] == pytest.approx(34 / 70)


def test_fisher_uses_monte_carlo_for_tables_too_large_to_enumerate(table):
    large_table = [4000, 6100, 5030, 7900, 3000], [2050, 2950, 2500, 4020, 1480]
    df = _expand_contingency_tables(table, [large_table])
    ((simulated_p,),) = collect_tuples(fisher_exact(df, "r", "c", ["k"]), "p_value")
    ((asymptotic_p,),) = collect_tuples(
        inference.chi_square(df, "r", "c", ["k"]), "p_value"
    )
    assert 0.05 < asymptotic_p < 0.95
    assert simulated_p == pytest.approx(asymptotic_p, abs=0.005)


def test_chi_square_includes_empty_cells_and_reports_signed_cramers_v_for_2x2(table):
    df = _expand_contingency_tables(
        table, [([0, 5], [5, 0]), ([2, 4], [3, 6]), ([4, 0, 0], [0, 4, 0], [0, 0, 4])]
    )
    actual = collect_tuples(
        inference.chi_square(df, "r", "c", ["k"]), "k", "df", "chi_square", "cramers_v"
    )
    assert actual == [
        (0, 1, 10.0, -1.0),
        (1, 1, 0.0, 0.0),
        pytest.approx((2, 4, 24.0, 1.0)),
    ]
