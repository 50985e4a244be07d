"""Relational operators: projections, filters, reshaping, unions and joins."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    desc,
    explode_outer,
    get,
    lit,
    posexplode,
)
from pyspark.sql.types import NumericType, StringType

from tallyloom.functions.columns import column
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.ordering import row_index, top_k
from tallyloom.runtime import run_in_parallel


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    ignore_missing: bool = False,
) -> DataFrame:
    """Select, drop and rename columns. Raise on missing columns unless ``ignore_missing`` is set."""
    keep = df.columns if keep is None else keep
    rename = rename or {}
    missing_cols = [name for name in (*keep, *drop, *rename) if name not in df.columns]
    if missing_cols and not ignore_missing:
        raise ValueError(f"No such columns: {', '.join(missing_cols)}")
    selected_cols = [name for name in keep if name in df.columns and name not in drop]
    return df.select(
        *(column(name).alias(rename.get(name, name)) for name in selected_cols)
    )


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns of the given ``kind``, either ``numeric`` or ``string``."""
    data_type = {"numeric": NumericType, "string": StringType}[kind]
    return project(
        df, [field.name for field in df.schema if isinstance(field.dataType, data_type)]
    )


def filter_since(df: DataFrame, ts_col: str, start_date: datetime.date) -> DataFrame:
    """Cast ``ts_col`` to a date and keep rows on or after ``start_date``. Drop unparseable dates."""
    return df.withColumn(ts_col, column(ts_col).try_cast("date")).filter(
        column(ts_col) >= start_date
    )


def to_long(
    df: DataFrame,
    value_cols: Sequence[str] | Mapping[str, Column],
    keys: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot to ``(keys, name, value)`` rows so that all columns can be processed in one pass."""
    if not isinstance(value_cols, Mapping):
        value_cols = {label: column(label) for label in value_cols}
    labels = array(*map(lit, value_cols))
    exploded_df = df.select(
        *keys, posexplode(array(*value_cols.values())).alias("_position", "value")
    )
    return exploded_df.select(*keys, get(labels, "_position").alias(name), "value")


def unnest(df: DataFrame, keys: Sequence[str], array_col: str, name: str) -> DataFrame:
    """Explode an array column into one row per non-null element, keeping ``keys``.

    With a plain ``explode``, Spark pushes down a filter for empty arrays, which evaluates a derived
    array (such as tokenized text) twice.
    """
    return df.select(*keys, explode_outer(array_col).alias(name)).dropna(subset=name)


def union_results(results: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames, keeping duplicates, and record each row's source in column ``name``."""
    tagged_dfs = [
        df.select(lit(label).alias(name), "*") for label, df in results.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def ordinal_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order_col: str,
    right_order_col: str,
    scope: str = "global",
) -> DataFrame:
    """Left join two DataFrames on ``key`` and a generated ``row_index``.

    With ``scope='global'`` rows are numbered across the whole table sorted by key, so later groups
    are offset when earlier ones differ in size. ``scope='group'`` restarts at 1 for every key. The
    row index is part of the join key, so even a single skewed key is distributed across all tasks.
    """
    if scope not in ("global", "group"):
        raise ValueError(f"Unknown scope: {scope}")

    def add_row_index(side: tuple[DataFrame, str]) -> DataFrame:
        df, order_col = side
        return (
            row_index(df, [key, order_col])
            if scope == "global"
            else row_index(df, [order_col], [key])
        )

    indexed_dfs = run_in_parallel(
        left.sparkSession,
        add_row_index,
        [(left, left_order_col), (right, right_order_col)],
    )
    return null_safe_join(*indexed_dfs, [key, "row_index"], "left")


def top_groups_semi_join(
    df: DataFrame, key: str, value_col: str, k: int = 4
) -> DataFrame:
    """Keep the rows of the top ``k`` groups by mean, adding ``group_mean`` and ``group_rank``."""
    means_df = df.groupBy(key).agg(avg(value_col).alias("group_mean"))
    top_groups_df = top_k(means_df, [desc("group_mean"), key], k, name="group_rank")
    return null_safe_join(df, broadcast(top_groups_df), [key])
