"""Sorting, row numbering, running totals and top-k, without sending a whole group to one task.

A plain window puts each group on one executor. Here rows are range-partitioned instead, so a large
group spans many partitions (*slices*), and each only needs the totals of the preceding ones.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tallyloom.functions.columns import ColumnOrName, column, array_literal
from tallyloom.operators.joins import lookup_join, null_safe_join
from tallyloom.runtime import materialize

# monotonically_increasing_id stores the row offset in this many low bits, the partition ID above.
_ROW_BITS = 33
_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool = True, nulls_first: bool = False
) -> DataFrame:
    """Sort by the given columns, with explicit null ordering."""
    if ascending:
        direction = asc_nulls_first if nulls_first else asc_nulls_last
    else:
        direction = desc_nulls_first if nulls_first else desc_nulls_last
    return df.orderBy(*(direction(column(name)) for name in by))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: str = "first"
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key, deduplicating map-side before the shuffle."""
    agg_func = {"first": min_by, "last": max_by}[keep]
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(
        struct(*map(column, value_cols)), struct(*map(column, order_by))
    )
    deduplicated = df.groupBy(*map(column, keys)).agg(selected_row.alias("_row"))
    return deduplicated.select(*map(column, keys), "_row.*").select(
        *map(column, df.columns)
    )


def row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    name: str = "row_index",
) -> DataFrame:
    """Number the rows from 1 in a total order, globally or within each group of ``keys``."""
    sort_cols = [*keys, *order_by]
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = materialize(ordered.withColumn(name, monotonically_increasing_id()))
    numbered = partitioned.withColumn(name, _to_consecutive_ids(partitioned, name))
    if not keys:
        return numbered
    group_starts = numbered.groupBy(*keys).agg(F.min(name).alias("_first"))
    joined = lookup_join(numbered, group_starts, keys)
    return joined.withColumn(name, col(name) - col("_first") + 1).drop("_first")


def _to_consecutive_ids(partitioned: DataFrame, id_col: str) -> Column:
    """Make monotonically increasing IDs consecutive, collecting one row count per partition."""
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    row_offset = col(id_col).bitwiseAND(2**_ROW_BITS - 1)
    counts = dict(partitioned.groupBy(partition_id).count().collect())
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0))]
    return get(array_literal(accumulate(sizes, initial=1)), partition_id) + row_offset


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``cum_<amount>`` and group total ``total_<amount>`` per amount column."""
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    slice_keys = ["_slice", *keys]
    slice_window = Window.partitionBy(*slice_keys)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windows = {"cum": running_window, "total": slice_window}
    local_totals = {
        f"{prefix}_{c}": F.sum(c).over(window)
        for c in amount_cols
        for prefix, window in windows.items()
    }
    if partitioned.rdd.getNumPartitions() <= 1:
        return partitioned.withColumns(local_totals).drop("_slice")
    # Safe to broadcast: only a partition's first and last groups can cross its boundaries, so
    # there are at most two rows per partition.
    offsets = broadcast(_compute_slice_offsets(partitioned, amount_cols, keys))
    joined = null_safe_join(partitioned, offsets, slice_keys, "left")
    global_totals = {
        name: total + coalesce(col("_carried")[name], lit(0))
        for name, total in local_totals.items()
    }
    return joined.withColumns(global_totals).drop("_slice", "_carried")


def _compute_slice_offsets(
    partitioned: DataFrame, amount_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the offsets to add to the local totals of groups that span multiple partitions.

    The windows process only one pre-aggregated row per group and partition.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        *(F.sum(c).over(preceding_window).alias(f"cum_{c}") for c in amount_cols),
        *(
            (F.sum(c).over(group_window) - col(c)).alias(f"total_{c}")
            for c in amount_cols
        ),
    )
    subtotals = partitioned.groupBy("_slice", *keys).agg(
        *(F.sum(c).alias(c) for c in amount_cols)
    )
    spans_slices = count("*").over(group_window) > 1
    with_offsets = subtotals.select(
        "_slice", *keys, when(spans_slices, offsets).alias("_carried")
    )
    return with_offsets.dropna(subset="_carried")


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Below the window group limit threshold, Spark keeps ``k`` rows per group in each input task
    before the shuffle, so skewed groups add no cost. Larger ``k`` falls back to :func:`row_index`.
    """
    if k < int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF_KEY)):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        numbered = df.withColumn(name, row_number().over(window))
    else:
        numbered = row_index(df, order_by, keys, name)
    return numbered.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def slice_by_position(
    df: DataFrame, position_col: str, length: int = 10, offset: int = 0
) -> DataFrame:
    """Skip ``offset`` rows of a table numbered by :func:`row_index` and return ``length`` rows."""
    return df.filter(col(position_col).between(offset + 1, offset + length))
