"""Fisher's exact test on two-row contingency tables, for any number of segments of any size."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from tallyloom.operators.inference import contingency_cells
from tallyloom.runtime import spread

# A table is at least as extreme if its probability is at most the observed one times this factor.
TIE_TOLERANCE_FACTOR = 1.0000001
MAX_ENUMERATED_TABLES = 250_000
NUM_SIMULATED_TABLES = 250_000

_SMALL_LOG_FACTORIALS = np.array([math.lgamma(n + 1) for n in range(256)])


def fisher_exact(
    df: DataFrame,
    row: str,
    col: str,
    keys: Sequence[str] = (),
    max_enumerated: int = MAX_ENUMERATED_TABLES,
) -> DataFrame:
    """Run the two-sided test for each segment with exactly two rows and at least two ``columns``.

    Spark aggregates each segment to its cell counts, so only those are sent to Python. The p-value
    is exact if each half of the columns has at most ``max_enumerated`` partial tables. Larger
    tables get a seeded Monte Carlo estimate with a standard error of about 0.001. ``method`` is
    ``enumerated`` or ``simulated`` accordingly.
    """

    @pandas_udf("log_probability double, p_value double, method string")
    def fisher_test_udf(first_rows: pd.Series, col_totals: pd.Series) -> pd.DataFrame:
        results = (
            _test_table(*table, max_enumerated) for table in zip(first_rows, col_totals)
        )
        return pd.DataFrame(results, columns=["log_probability", "p_value", "method"])

    col_counts_df = (
        contingency_cells(df, row, col, keys)
        .groupBy(*keys, "col_no")
        .agg(
            F.sum("cell").alias("total"),
            F.sum(when(F.col("row_no") == 1, F.col("cell")).otherwise(0)).alias("top"),
            F.max("row_no").alias("rows"),
        )
    )
    tables_df = col_counts_df.groupBy(*keys).agg(
        F.sum("total").alias("n"),
        count("*").cast("int").alias("columns"),
        F.max("rows").alias("rows"),
        sort_array(collect_list(struct("total", "top"))).alias("table"),
    )
    valid_df = spread(tables_df.where((F.col("rows") == 2) & (F.col("columns") > 1)))
    results_df = valid_df.withColumn(
        "test", fisher_test_udf("table.top", "table.total")
    )
    return results_df.select(*keys, "n", "columns", "test.*")


def _test_table(
    first_row: np.ndarray, col_totals: np.ndarray, max_enumerated: int
) -> tuple[float, float, str]:
    """Test one table, given its first row and its column totals in ascending order."""
    if 2 * first_row.sum() > col_totals.sum():
        first_row = col_totals - first_row
    row_total = int(first_row.sum())
    log_observed = float(_log_choose(col_totals, first_row).sum())
    log_normalizer = float(_log_choose(col_totals.sum(), np.array(row_total)))
    log_threshold = log_observed + math.log(TIE_TOLERANCE_FACTOR)
    halves = _split_columns_evenly(col_totals, row_total)
    if max(_count_partial_tables(half, row_total) for half in halves) <= max_enumerated:
        method = "enumerated"
        p_value = _exact_p_value(halves, row_total, log_threshold, log_normalizer)
    else:
        method = "simulated"
        p_value = _monte_carlo_p_value(col_totals, row_total, log_threshold)
    return (
        log_observed - log_normalizer,
        min(1.0, max(p_value, math.exp(log_observed - log_normalizer))),
        method,
    )


def _log_factorial(n: np.ndarray) -> np.ndarray:
    x = n + 1.0
    stirling = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (1 - 1 / (30 * x * x)) / 12 / x
    )
    precomputed = _SMALL_LOG_FACTORIALS.take(n, mode="clip")
    return np.where(n < len(_SMALL_LOG_FACTORIALS), precomputed, stirling)


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _count_partial_tables(col_totals: Sequence[int], row_total: int) -> int:
    return math.prod(min(int(total), row_total) + 1 for total in col_totals)


def _split_columns_evenly(
    col_totals: np.ndarray, row_total: int
) -> tuple[list[int], list[int]]:
    halves = [], []
    for total in col_totals[::-1]:
        min(halves, key=lambda half: _count_partial_tables(half, row_total)).append(
            total
        )
    return halves


def _enumerate_log_weights(
    col_totals: Sequence[int], row_total: int
) -> dict[int, np.ndarray]:
    """Return the sorted log weights of these columns' partial tables, keyed by first-row sum."""
    row_sums = np.zeros(1, dtype=np.int64)
    log_weights = np.zeros(1)
    for total in col_totals:
        counts = np.arange(min(total, row_total) + 1)
        row_sums = np.add.outer(row_sums, counts).ravel()
        log_weights = np.add.outer(log_weights, _log_choose(total, counts)).ravel()
    order = np.lexsort((log_weights, row_sums))
    unique_sums, offsets = np.unique(row_sums[order], return_index=True)
    return dict(zip(unique_sums.tolist(), np.split(log_weights[order], offsets[1:])))


def _exact_p_value(
    halves: Sequence[list[int]],
    row_total: int,
    log_threshold: float,
    log_normalizer: float,
) -> float:
    """Compute the exact p-value by meet-in-the-middle enumeration.

    Cumulative sums pair each left partial table with all right partial tables that keep the
    combined log weight at or below ``log_threshold`` in a single lookup.
    """
    left, right = (_enumerate_log_weights(half, row_total) for half in halves)
    p_value = 0.0
    for left_sum, left_weights in left.items():
        if (right_weights := right.get(row_total - left_sum)) is not None:
            log_cumsum = np.concatenate(
                [[-np.inf], np.logaddexp.accumulate(right_weights)]
            )
            cutoffs = np.searchsorted(
                right_weights, log_threshold - left_weights, side="right"
            )
            p_value += float(
                np.exp(left_weights + log_cumsum[cutoffs] - log_normalizer).sum()
            )
    return p_value


def _monte_carlo_p_value(
    col_totals: np.ndarray, row_total: int, log_threshold: float
) -> float:
    """Estimate the p-value by importance sampling.

    All columns except the largest are sampled independently. Each sample is weighted by the
    likelihood of the remaining count in the largest column.
    """
    other_totals = col_totals[:-1]
    largest_total = col_totals[-1]
    rng = np.random.default_rng([row_total, *col_totals.tolist()])
    samples = rng.binomial(
        other_totals,
        row_total / col_totals.sum(),
        (NUM_SIMULATED_TABLES, len(other_totals)),
    )
    remainder = row_total - samples.sum(axis=1)
    is_feasible = (remainder >= 0) & (remainder <= largest_total)
    largest_log_weight = _log_choose(largest_total, remainder[is_feasible])
    log_importance = largest_log_weight + remainder[is_feasible] * math.log(
        row_total / (col_totals.sum() - row_total)
    )
    is_extreme = (
        _log_choose(other_totals, samples[is_feasible]).sum(axis=1) + largest_log_weight
        <= log_threshold
    )
    return float(
        np.average(is_extreme, weights=np.exp(log_importance - log_importance.max()))
    )
