"""Joins that handle data skew, where one join key holds a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.runtime import fits_broadcast, materialize, get_shuffle_partitions


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    names = (f"_right_key_{position}" for position in range(len(on)))
    aliases = dict(zip(on, unique_column_names(names, left.columns)))
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that grow with the data, so neither is broadcast.

    Spark estimates each side from its size on disk. Data that compresses well, or is exploded
    after the scan, could be underestimated and collected on the driver for a broadcast.
    """
    return left.join(right.hint("merge"), list(on), how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``lookup`` to ``df``, handling any skew in the join keys of ``df``.

    The lookup's size is checked first, so it should be cheap to scan. A small lookup is broadcast;
    a large one is shuffled, with each hot key salted in proportion to its share of the rows.
    Without join keys, ``lookup`` must be one row of totals and becomes a scalar subquery. ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not on:
        totals = lookup.select(struct("*")).scalar()
        return df.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), on, how)
    return salted_join(df, lookup, on, how)


def unskewed_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, but skip hot key detection. Use when keys are not skewed."""
    return null_safe_join(
        df, broadcast(lookup) if fits_broadcast(lookup) else lookup, on, how
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> PandasCogroupedOps:
    """Cogroup with a fixed partition count, for Python work that is costly for its input size."""
    num_partitions = max(get_shuffle_partitions(left.sparkSession), min_partitions)
    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    grouped = [
        df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    ]
    return grouped[0].cogroup(grouped[1])


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run the salted shuffle variant of :func:`lookup_join`, for lookups that grow with the data.

    Pass ``counts`` (the join keys followed by each key's row count) to avoid a scan of ``df``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salted, replicated, salt_col = _salt_hot_keys(
        df, lookup, on, num_partitions, counts
    )
    return null_safe_join(salted, replicated, [*on, salt_col], how).drop(salt_col)


def balanced_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], min_partitions: int
) -> DataFrame:
    """Run an inner :func:`salted_join` with at least ``min_partitions``. Null keys never match.

    Adaptive query execution only coalesces the session's shuffle partitions, so without an explicit
    partition count each task sorts more rows as the input grows.
    """
    num_partitions = max(get_shuffle_partitions(df.sparkSession), min_partitions)
    *sides, salt_col = _salt_hot_keys(df, lookup, on, num_partitions)
    join_keys = [*on, salt_col]
    repartitioned = (
        side.repartition(num_partitions, *map(column, join_keys)) for side in sides
    )
    return shuffle_join(*repartitioned, join_keys).drop(salt_col)


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    num_partitions: int,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Salt hot keys, returning the salted ``df``, replicated ``lookup`` and salt column name."""
    if counts is None:
        counts = materialize(df.groupBy(*map(column, on)).agg(count("*")))
    counts = counts.toDF(*on, "_rows")
    splits_col, salt_col = unique_column_names(
        ["_splits", "_salt"], [*df.columns, *lookup.columns]
    )
    row_fraction = col("_rows") / counts.select(F.sum("_rows")).scalar()
    num_splits = ceil(row_fraction * num_partitions).alias(splits_col)
    # Safe to broadcast: fewer than num_partitions keys can exceed one partition's share of rows.
    hot_keys = broadcast(
        counts.select(*map(column, on), num_splits).where(column(splits_col) > 1)
    )
    num_salts = coalesce(column(splits_col), lit(1))
    # Use a row hash rather than a random number so the salt is deterministic across task retries.
    row_hash = xxhash64(
        *(column(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )
    salted = null_safe_join(df, hot_keys, on, "left").withColumn(
        salt_col, pmod(row_hash, num_salts)
    )
    replicated = null_safe_join(lookup, hot_keys, on, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop(splits_col), replicated.drop(splits_col), salt_col
