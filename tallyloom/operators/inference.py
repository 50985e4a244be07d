"""Correlations and hypothesis tests, computed from counts and moments per segment of ``keys``."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    collect_list,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallyloom.functions.columns import array_literal
from tallyloom.functions.distributions import (
    chi_square_sf,
    f_sf,
    studentized_range_critical,
    t_critical,
    t_two_sided_p_value,
)
from tallyloom.functions.numeric import finite, safe_ratio
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime import materialize, small_table

# An unexplained variance fraction below this is rounding error, so the fit is treated as perfect.
PERFECT_FIT_TOLERANCE = 1e-13


def _paired_moments(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute centred sums over non-null ``(x, y)`` pairs, and ``pearson_r`` if both vary."""
    x = when(F.col("y").isNotNull(), F.col("x"))
    y = when(F.col("x").isNotNull(), F.col("y"))
    sums = pairs.groupBy(*keys).agg(
        count(x).alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        regr_sxx("y", "x").alias("sxx"),
        regr_syy("y", "x").alias("syy"),
        regr_sxy("y", "x").alias("sxy"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
    )
    r = safe_ratio("sxy", sqrt("sxx") * sqrt("syy"))
    clamped_r = when(1 - r * r < PERFECT_FIT_TOLERANCE, signum(r)).otherwise(r)
    return sums.withColumn("pearson_r", when(F.col("varies"), clamped_r))


def _compute_correlations(
    df: DataFrame,
    cols: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    keys: Sequence[str],
) -> DataFrame:
    """Correlate the given pairs of column indices. Exploded pairs are pre-aggregated map-side."""
    pair_ids = array_literal(a * len(cols) + b for a, b in pairs)
    a = (F.col("_pair") / len(cols)).cast("int")
    b = (F.col("_pair") % len(cols)).cast("int")
    values = df.select(*keys, array(*map(finite, cols)).alias("_values"))
    if not keys:
        # A null row does not affect the statistics, but keeps every pair when the input is empty.
        values = values.union(
            small_table(df.sparkSession, [(None,)], "_values array<double>")
        )
    paired = values.withColumn("_pair", explode(pair_ids)).select(
        *keys, "_pair", get("_values", a).alias("x"), get("_values", b).alias("y")
    )
    names = lit(list(cols))
    return _paired_moments(paired, [*keys, "_pair"]).select(
        *keys,
        get(names, a).alias("column_a"),
        get(names, b).alias("column_b"),
        "n",
        "pearson_r",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using pairwise-complete rows."""
    upper_triangle = _compute_correlations(
        df, cols, list(combinations_with_replacement(range(len(cols)), 2)), ()
    )
    swapped = struct(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
    )
    symmetric_pairs = array_distinct(array(struct("column_a", "column_b"), swapped))
    return upper_triangle.select(inline(symmetric_pairs), "n", "pearson_r")


def correlation_test(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r and its two-sided t-test for each alphabetically ordered column pair."""
    n, r = F.col("n"), F.col("pearson_r")
    return (
        _compute_correlations(
            df, sorted(cols), list(combinations(range(len(cols)), 2)), keys
        )
        .withColumn("pearson_r", when(n >= 3, r))
        .withColumn("t_value", r * sqrt(safe_ratio(n - 2, 1 - r * r)))
        .withColumn(
            "p_value",
            when(F.abs(r) == 1, 0.0).otherwise(t_two_sided_p_value("t_value", n - 2)),
        )
    )


def simple_regression(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` by least squares, returning one row each for intercept and slope.

    Segments with fewer than three rows or a constant column are excluded. A perfect fit has null
    test statistics.
    """
    n = F.col("n")
    r_squared = F.col("pearson_r") ** 2
    slope = F.col("sxy") / F.col("sxx")
    mse = F.col("syy") * (1 - r_squared) / (n - 2)

    def build_term(name: str, estimate: Column, variance_factor: Column) -> Column:
        std_error = sqrt(mse * variance_factor).alias("std_error")
        return struct(lit(name).alias("term"), estimate.alias("estimate"), std_error)

    mean_x = F.col("mean_x")
    terms = array(
        build_term(
            "intercept",
            F.col("mean_y") - slope * mean_x,
            1 / n + mean_x**2 / F.col("sxx"),
        ),
        build_term("slope", slope, 1 / F.col("sxx")),
    )
    pairs = df.select(*keys, finite(x).alias("x"), finite(y).alias("y"))
    fits = _paired_moments(pairs, keys).filter((n >= 3) & F.col("varies"))
    t_value = safe_ratio("estimate", "std_error")
    return fits.select("*", inline(terms)).select(
        *keys,
        "term",
        "estimate",
        "std_error",
        t_value.alias("t_value"),
        t_two_sided_p_value(t_value, n - 2).alias("p_value"),
        "n",
        "pearson_r",
        r_squared.alias("r_squared"),
        (1 - (1 - r_squared) * (n - 1) / (n - 2)).alias("adj_r_squared"),
        sqrt(mse).alias("root_mse"),
        safe_ratio(r_squared * (n - 2), 1 - r_squared).alias("f_value"),
    )


def _sample_variance(value: Column) -> Column:
    """Return the sample variance, or exactly 0 for a constant or single-row group."""
    return when(F.min(value) < F.max(value), var_samp(value)).otherwise(0.0)


def t_test(
    df: DataFrame,
    group: str,
    value: str,
    group_labels: tuple[str, str],
    keys: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run pooled and Satterthwaite t-tests of group a minus group b, plus the folded F test.

    Segments in which either group is constant or has fewer than two rows are excluded.
    """
    aggregates = []
    for suffix, label in zip("ab", group_labels):
        values = when(F.col(group) == label, finite(value))
        aggregates += [
            count(values).alias(f"n_{suffix}"),
            avg(values).alias(f"mean_{suffix}"),
            _sample_variance(values).alias(f"var_{suffix}"),
        ]
    n_a, n_b, var_a, var_b = map(F.col, ("n_a", "n_b", "var_a", "var_b"))
    group_stats = df.groupBy(*keys).agg(*aggregates).filter((var_a > 0) & (var_b > 0))

    def build_method(name: str, variance: Column, dof: Column) -> Column:
        std_error = sqrt(variance).alias("std_error")
        return struct(
            lit(name).alias("method"), std_error, dof.cast("double").alias("df")
        )

    pooled_var = ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)
    se_sq_a, se_sq_b = var_a / n_a, var_b / n_b
    welch_dof = (se_sq_a + se_sq_b) ** 2 / (
        se_sq_a**2 / (n_a - 1) + se_sq_b**2 / (n_b - 1)
    )
    methods = array(
        build_method("pooled", pooled_var * (1 / n_a + 1 / n_b), n_a + n_b - 2),
        build_method("satterthwaite", se_sq_a + se_sq_b, welch_dof),
    )
    mean_diff = F.col("mean_a") - F.col("mean_b")
    t_value = mean_diff / F.col("std_error")
    margin = t_critical(alpha, "df") * F.col("std_error")
    folded_f = greatest(var_a, var_b) / least(var_a, var_b)
    n_numerator = when(var_a >= var_b * (1 - PERFECT_FIT_TOLERANCE), n_a).otherwise(n_b)
    return group_stats.select("*", inline(methods)).select(
        *keys,
        "method",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        mean_diff.alias("mean_diff"),
        "std_error",
        t_value.alias("t_value"),
        "df",
        t_two_sided_p_value(t_value, "df").alias("p_value"),
        (mean_diff - margin).alias("ci_low"),
        (mean_diff + margin).alias("ci_high"),
        folded_f.alias("folded_f"),
        least(
            2 * f_sf(folded_f, n_numerator - 1, n_a + n_b - n_numerator - 1), lit(1.0)
        ).alias("folded_p"),
    )


def _group_moments(
    df: DataFrame, group: str, value: str, keys: Sequence[str]
) -> DataFrame:
    values = df.select(*keys, group, finite(value).alias("_value"))
    moments = (
        values.dropna(subset=[group, "_value"])
        .groupBy(*keys, group)
        .agg(
            count("*").alias("n"),
            avg("_value").alias("mean"),
            (_sample_variance(F.col("_value")) * (count("*") - 1)).alias("squares"),
        )
    )
    return materialize(moments)


def anova_oneway(
    df: DataFrame, group: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way analysis of variance. Statistics with a zero denominator are null."""
    group_stats = _group_moments(df, group, value, keys)
    mean = F.col("mean")
    weighted_mean = try_divide(F.sum(F.col("n") * mean), F.sum("n"))
    grand_mean = when(F.min(mean) == F.max(mean), F.min(mean)).otherwise(weighted_mean)
    grand_means = group_stats.groupBy(*keys).agg(grand_mean.alias("grand_mean"))
    anova_table = (
        lookup_join(group_stats, grand_means, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("group_count"),
            (count("*") - 1).alias("df_between"),
            (F.sum("n") - count("*")).alias("df_within"),
            F.sum(F.col("n") * (mean - F.col("grand_mean")) ** 2).alias("ss_between"),
            F.sum("squares").alias("ss_within"),
        )
    )
    mse = safe_ratio("ss_within", "df_within")
    f_value = safe_ratio(safe_ratio("ss_between", "df_between"), mse)
    return anova_table.filter(F.col("group_count") > 0).select(
        "*",
        f_value.alias("f_value"),
        f_sf(f_value, "df_between", "df_within").alias("p_value"),
        safe_ratio("ss_between", F.col("ss_between") + F.col("ss_within")).alias(
            "r_squared"
        ),
        sqrt(mse).alias("root_mse"),
    )


def tukey_hsd(
    df: DataFrame, group: str, value: str, keys: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Compare all pairs of group means, with Tukey-Kramer simultaneous confidence intervals."""
    group_stats = _group_moments(df, group, value, keys)
    dof = F.sum("n") - count("*")
    segment_stats = group_stats.groupBy(*keys).agg(
        sort_array(collect_list(struct(group, "n", "mean"))).alias("groups"),
        safe_ratio(F.sum("squares"), dof).alias("mse"),
        dof.alias("df"),
    )
    group_a, group_b = F.col("a"), F.col("b")
    mean_diff = group_a["mean"] - group_b["mean"]
    half_width = F.col("q_critical") * sqrt(
        F.col("mse") / 2 * (1 / group_a["n"] + 1 / group_b["n"])
    )
    return (
        segment_stats.filter((F.col("df") > 0) & (size("groups") > 1))
        .withColumn(
            "q_critical", studentized_range_critical(alpha, size("groups"), "df")
        )
        .select("*", posexplode("groups").alias("place", "a"))
        .withColumn("b", explode(F.slice("groups", F.col("place") + 2, size("groups"))))
        .select(
            *keys,
            group_a[group].alias(f"{group}_a"),
            group_b[group].alias(f"{group}_b"),
            group_a["n"].alias("n_a"),
            group_b["n"].alias("n_b"),
            mean_diff.alias("mean_diff"),
            "mse",
            "q_critical",
            half_width.alias("half_width"),
            (F.abs(mean_diff) > half_width).alias("significant"),
        )
    )


def contingency_cells(
    df: DataFrame, row: str, col: str, keys: Sequence[str]
) -> DataFrame:
    """Return each segment's non-empty contingency cells, with marginal totals and 1-based ranks."""
    counts = (
        df.dropna(subset=[row, col])
        .groupBy(*keys, row, col)
        .agg(count("*").alias("cell"))
    )
    counts = materialize(counts)
    segment_window = Window.partitionBy(*keys)
    return (counts.repartition(*keys) if keys else counts).select(
        *keys,
        "cell",
        F.sum("cell").over(segment_window).alias("n"),
        F.sum("cell").over(Window.partitionBy(*keys, row)).alias("row_total"),
        F.sum("cell").over(Window.partitionBy(*keys, col)).alias("col_total"),
        dense_rank().over(segment_window.orderBy(row)).alias("row_no"),
        dense_rank().over(segment_window.orderBy(col)).alias("col_no"),
    )


def chi_square(
    df: DataFrame, row: str, col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson, likelihood-ratio and Mantel-Haenszel tests, with measures of association.

    Empty cells are included. Segments whose table has fewer than two rows or columns are excluded.
    For a two-by-two table, phi and Cramer's V are signed to show the direction of the association.
    """
    observed = F.col("cell").cast("double")
    n = F.col("n")
    x = F.col("row_no")
    row_total = F.col("row_total").cast("double")
    y = F.col("col_no")
    expected = row_total * F.col("col_total") / n
    # An empty cell adds its expected count to Pearson's statistic.
    empty_cell_term = row_total * (n - F.sum("col_total")) / n
    row_stats = (
        contingency_cells(df, row, col, keys)
        .groupBy(*keys, "n", "row_no", "row_total")
        .agg(
            (F.sum((observed - expected) ** 2 / expected) + empty_cell_term).alias(
                "pearson"
            ),
            F.sum(2 * observed * log(observed / expected)).alias("deviance"),
            F.sum(observed * y).alias("sum_y"),
            F.sum(observed * y * y).alias("sum_yy"),
            F.max(y).alias("columns"),
        )
    )
    sum_x = F.sum(row_total * x)
    sum_y = F.sum("sum_y")
    ss_product = (n * F.sum(row_total * x * x) - sum_x**2) * (
        n * F.sum("sum_yy") - sum_y**2
    )
    segment_stats = row_stats.groupBy(*keys, "n").agg(
        ((F.max(x) - 1) * (F.max("columns") - 1)).alias("df"),
        (least(F.max(x), F.max("columns")) - 1).alias("rank"),
        F.sum("pearson").alias("chi_square"),
        greatest(F.sum("deviance"), lit(0.0)).alias("likelihood_ratio"),
        safe_ratio(
            n * F.sum(x * F.col("sum_y")) - sum_x * sum_y, sqrt(ss_product)
        ).alias("r"),
    )
    chi2 = F.col("chi_square")
    mantel_haenszel = (n - 1) * F.col("r") ** 2
    phi = when(F.col("df") == 1, signum("r")).otherwise(1) * sqrt(chi2 / n)
    return segment_stats.filter(F.col("df") > 0).select(
        *keys,
        "n",
        "df",
        chi2,
        chi_square_sf(chi2, "df").alias("p_value"),
        "likelihood_ratio",
        chi_square_sf("likelihood_ratio", "df").alias("likelihood_p"),
        mantel_haenszel.alias("mantel_haenszel"),
        chi_square_sf(mantel_haenszel, lit(1)).alias("mantel_p"),
        phi.alias("phi"),
        (phi / sqrt("rank")).alias("cramers_v"),
        sqrt(chi2 / (chi2 + n)).alias("contingency"),
    )
