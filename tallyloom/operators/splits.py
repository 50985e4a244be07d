"""Exact-size random samples, train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their id, so results are deterministic regardless of input
order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import row_index, top_k
from tallyloom.runtime import materialize

DEFAULT_SEED = 42
MAX_TRAINING_ROWS_PER_TASK = 1_000_000


def random_sort_keys(id_col: str, seed: int) -> list[Column]:
    """Return sort keys that define a reproducible random total order over unique ids."""
    return [xxhash64(xxhash64(lit(seed)), id_col), col(id_col)]


def fraction_of_count(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` exactly, parsing ``fraction`` from its decimal string."""
    ratio = Fraction(str(fraction))
    return call_function("div", count * ratio.numerator, lit(ratio.denominator))


def sample_rows(
    df: DataFrame, id_col: str, n: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement (all rows if fewer), numbered by ``draw``."""
    return top_k(df, random_sort_keys(id_col, seed), n, name="draw")


def add_random_ranks(
    df: DataFrame, id_col: str, strata: Sequence[str], seed: int
) -> DataFrame:
    """Add ``stratum_size`` and ``draw``, the row's 1-based random rank within its stratum."""
    ranked_df = row_index(df, random_sort_keys(id_col, seed), strata, name="draw")
    sizes_df = ranked_df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    return lookup_join(ranked_df, sizes_df, strata)


def _split_label(train_fraction: float) -> Column:
    is_train = col("draw") <= fraction_of_count(col("stratum_size"), train_fraction)
    return when(is_train, "train").otherwise("test")


def _fold_index(k: int) -> Column:
    return ((col("draw") - 1) % k).cast("int")


def random_split(
    df: DataFrame, id_col: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of the rows (rounded up), else ``train``."""
    split = _split_label(float(1 - Fraction(str(test_fraction))))
    return add_random_ranks(df, id_col, (), seed).select(
        *df.columns, split.alias("split")
    )


def stratified_split(
    df: DataFrame,
    id_col: str,
    label: str,
    train_percents: Sequence[int],
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per ``train_percent``, with a ``split`` stratified by ``label``.

    Training rows also get a stratified ``fold``. All percentages share a single sort.
    """
    assignments = []
    for percent in train_percents:
        split = _split_label(percent / 100)
        fold = when(split == "train", _fold_index(num_folds)).alias("fold")
        assignments.append(
            struct(lit(percent).alias("train_percent"), split.alias("split"), fold)
        )
    return add_random_ranks(df, id_col, [label], seed).select(
        *df.columns, inline(array(*assignments))
    )


def assign_stratified_folds(
    df: DataFrame, id_col: str, label: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``k - 1``. Within a class, fold sizes differ by at most one."""
    return add_random_ranks(df, id_col, [label], seed).select(
        *df.columns, _fold_index(k).alias("fold")
    )


def choose_training_partition_count(num_rows: int) -> int:
    """Return the number of partitions to use for iterative training.

    Each partition adds overhead to every pass, so the count grows slowly until partitions reach
    ``MAX_TRAINING_ROWS_PER_TASK``.
    """
    return max(
        2, math.isqrt(num_rows) // 35, math.ceil(num_rows / MAX_TRAINING_ROWS_PER_TASK)
    )


def repartition_for_training(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Materialize ``df`` with a partitioning and sort order that depend only on its rows.

    Seeded learners sample per partition, so this is required for reproducible training. ``df`` is
    counted first, so it should be cheap to scan.
    """
    num_partitions = choose_training_partition_count(df.count())
    return materialize(
        df.repartition(num_partitions, *id_cols).sortWithinPartitions(*id_cols)
    )
