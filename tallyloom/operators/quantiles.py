"""Exact quantiles and box-plot statistics for groups of any size.

Spark's ``percentile`` holds a group's distinct values in a single task. This module instead counts
the values, ranks them across range partitions, and selects the ones each quantile needs by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    first,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallyloom.functions.columns import column
from tallyloom.functions.numeric import finite
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import add_running_totals
from tallyloom.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def compute_cumulative_frequencies(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct finite ``value`` with its ``frequency`` and running totals."""
    finite_df = df.filter(finite(value_col).isNotNull())
    counts_df = finite_df.groupBy(*keys, column(value_col).alias("value")).agg(
        count("*").alias("frequency")
    )
    return add_running_totals(counts_df, ["value"], ["frequency"], keys)


def quantile(p: float, method: str = "interpolated") -> Column:
    """Build a quantile aggregate over the output of :func:`compute_cumulative_frequencies`.

    ``interpolated`` interpolates linearly between adjacent values; ``averaged`` takes the mean at
    discontinuities of the empirical CDF. These are types 7 and 2 of Hyndman and Fan (1996).
    """
    n = col("total_frequency")
    if method == "interpolated":
        position = p * (n - 1) + 1
        low = _value_at_rank(floor(position))
        high = _value_at_rank(ceil(position))
        return low + F.max(position - floor(position)) * (high - low)
    if method == "averaged":
        return (
            _value_at_rank(ceil(p * n)) + _value_at_rank(least(floor(p * n) + 1, n))
        ) / 2
    raise ValueError(f"Unknown quantile method: {method}")


def quartiles(method: str = "interpolated") -> list[Column]:
    """Aggregate ``q1``, ``median`` and ``q3`` over :func:`compute_cumulative_frequencies`."""
    return [quantile(p, method).alias(name) for name, p in QUARTILES.items()]


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("cum_frequency") >= rank, col("value"))).cast("double")


def iqr_fences(multiplier: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return the lower and upper outlier fences, computed from columns ``q1`` and ``q3``."""
    q1 = col("q1").cast("double")
    q3 = col("q3").cast("double")
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def box_stats(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    methods: Sequence[str] = ("interpolated",),
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each group and quantile method.

    The whiskers are the most extreme values within the fences.
    """
    frequencies_df = compute_cumulative_frequencies(df, value_col, keys)
    quartiles_by_method = array(
        *(struct(lit(m).alias("method"), *quartiles(m)) for m in methods)
    )
    quartiles_df = materialize(
        frequencies_df.groupBy(*keys).agg(quartiles_by_method.alias("_boxes"))
    )
    joined_df = lookup_join(
        frequencies_df.select(*keys, "value", "frequency"), quartiles_df, keys
    )
    within_fences = col("value").between(*iqr_fences())
    return (
        joined_df.select(*keys, "value", "frequency", inline("_boxes"))
        .groupBy(*keys, "method")
        .agg(
            F.sum("frequency").alias("n"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, col("value"))).alias("whisker_low"),
            F.max(when(within_fences, col("value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(col("frequency"))).alias("outliers"),
        )
    )


def filter_high_outliers(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Keep rows strictly above their group's fence, adding ``q1``, ``q3`` and ``upper_fence``."""
    fences_df = (
        compute_cumulative_frequencies(df, value_col, keys)
        .groupBy(*keys)
        .agg(*quartiles())
        .drop("median")
    )
    fences_df = materialize(
        fences_df.withColumn("upper_fence", iqr_fences(multiplier)[1])
    )
    return lookup_join(df, fences_df, keys).filter(
        finite(value_col) > col("upper_fence")
    )


def approx_quartiles(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Approximate quartiles in a single pass using mergeable sketches.

    ``rank_error`` is the maximum rank error, as a fraction of the row count.
    """
    percentiles = percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / rank_error)
    )
    summary_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("minimum"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(value_col).alias("maximum"),
        )
    )
    return summary_df.withColumn("upper_fence", iqr_fences()[1])
