"""Data profiling: summary statistics, counts, cross-tabulations and distributions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    first,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.functions.numeric import finite, safe_ratio
from tallyloom.operators.joins import lookup_join, null_safe_join
from tallyloom.operators.ordering import add_running_totals
from tallyloom.operators.quantiles import quartiles, compute_cumulative_frequencies
from tallyloom.operators.relational import to_long, union_results
from tallyloom.runtime import materialize, small_table, spread


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, type, kind (numeric or string), non-null and null counts."""
    column_profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(
                "numeric" if isinstance(field.dataType, NumericType) else "string"
            ).alias("kind"),
            count(column(field.name)).alias("present"),
            count_if(column(field.name).isNull()).alias("missing"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_profiles).alias("_rows")).select(inline("_rows"))


def _moments_struct(name: str) -> Column:
    value = finite(name)
    return struct(
        lit(name).alias("column_name"),
        count(value).alias("n"),
        count_if(value.isNull()).alias("missing"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )


def compute_moments(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev and range of each column's finite values in one pass."""
    summary = df.groupBy(*keys).agg(array(*map(_moments_struct, cols)).alias("_rows"))
    return summary.select(*keys, inline("_rows"))


def describe(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Return the statistics from :func:`compute_moments` plus exact quartiles."""
    group_keys = [*keys, "column_name"]
    values = to_long(df, {name: finite(name) for name in cols}, keys)
    quartiles_df = (
        compute_cumulative_frequencies(values, "value", group_keys)
        .groupBy(*group_keys)
        .agg(*quartiles())
    )
    return null_safe_join(
        compute_moments(df, cols, keys), quartiles_df, group_keys, "left"
    ).select(
        *group_keys,
        "n",
        "missing",
        "mean",
        "stddev",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def _summary_aggregates(
    means: Mapping[str, str], sums: Mapping[str, str]
) -> list[Column]:
    return [
        count("*").alias("frequency"),
        *(avg(column(source)).alias(name) for name, source in means.items()),
        *(F.sum(column(source)).alias(name) for name, source in sums.items()),
    ]


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``frequency`` per group, plus means and sums given as ``{alias: source column}``."""
    return df.groupBy(*keys).agg(*_summary_aggregates(means or {}, sums or {}))


def rollup_mean(
    df: DataFrame,
    key: str,
    means: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return :func:`summarize_groups` rows at ``rollup_level`` 1 and a grand total at level 0."""
    level = (1 - grouping(key)).cast("int").alias("rollup_level")
    summary = df.rollup(key).agg(level, *_summary_aggregates(means, sums or {}))
    return summary.select("rollup_level", key, *summary.columns[2:])


def frequency_table(
    df: DataFrame,
    cols: Sequence[str],
    include_missing: bool = False,
    by_count: bool = False,
) -> DataFrame:
    """Compute the count, percentage and running totals per value, for columns of the same type.

    Totals accumulate in value order with nulls first, or by descending frequency if ``by_count``.
    """
    values = to_long(df, cols) if include_missing else to_long(df, cols).dropna()
    order_by = [desc("frequency"), "value"] if by_count else ["value"]
    counts = summarize_groups(values, ["column_name", "value"])
    return add_running_totals(counts, order_by, ["frequency"], ["column_name"]).select(
        "column_name",
        "value",
        "frequency",
        _percent("frequency", "total_frequency").alias("percent"),
        "cum_frequency",
        _percent("cum_frequency", "total_frequency").alias("cum_percent"),
    )


def _percent(part: Column | str, total: Column | str) -> Column:
    return safe_ratio(100.0 * column(part), total)


def crosstab(df: DataFrame, row: str, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute two-way counts with cell, row and column percentages. Empty cells have frequency 0.

    The cells for each ``row`` value are collected into one map, so ``col`` should be the
    lower-cardinality column.
    """
    cells = materialize(
        summarize_groups(df.dropna(subset=[row, col]), [*keys, row, col])
    )
    marginals = cells.groupBy(*keys, col).agg(F.sum("frequency").alias("_column_total"))
    marginals = marginals.groupBy(*keys).agg(
        collect_list(struct(col, "_column_total")).alias("_columns"),
        F.sum("_column_total").alias("_total"),
    )
    cells_by_row = cells.groupBy(*keys, row).agg(
        map_from_entries(collect_list(struct(col, "frequency"))).alias("_cells"),
        F.sum("frequency").alias("_row_total"),
    )
    frequency = coalesce(try_element_at("_cells", F.col(col)), lit(0))
    return (
        lookup_join(cells_by_row, marginals, keys)
        .select("*", inline("_columns"))
        .select(
            *keys,
            row,
            col,
            frequency.alias("frequency"),
            _percent(frequency, "_total").alias("percent"),
            _percent(frequency, "_row_total").alias("row_percent"),
            _percent(frequency, "_column_total").alias("column_percent"),
        )
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their ``frequency``."""
    values = to_long(df, {name: column(name).cast("string") for name in cols})
    return summarize_groups(values, ["column_name", "value"])


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute exact distinct, null and total row counts per column in a single scan."""
    is_null = F.col("value").isNull()
    # One zero-frequency row per column keeps every column in the result when the input is empty.
    placeholders = small_table(
        df.sparkSession,
        [(name, 0) for name in cols],
        "column_name string, frequency bigint",
    )
    return (
        distinct_values(df, cols)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("value").alias("distinct_values"),
            F.sum(when(is_null, F.col("frequency")).otherwise(0)).alias("null_rows"),
            F.sum("frequency").alias("total_rows"),
        )
    )


def approx_distinct(name: str, precision_bits: int = 13) -> Column:
    """Return an aggregate estimating the non-null distinct count, with about 1% error by default.

    The HyperLogLog sketch starts out sparse, so a long tail of small groups is cheap to shuffle.
    """
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    hashed = when(column(name).isNotNull(), xxhash64(column(name)))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision_bits))


def compute_zero_share(
    df: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and percentage of rows in which ``value`` is exactly zero."""
    zero_count = count_if(column(value) == 0)
    return df.groupBy(*keys).agg(
        zero_count.alias("zero_count"),
        _percent(zero_count, count("*")).alias("zero_percent"),
    )


def audit_cleaning_stages(
    stages: Mapping[str, DataFrame],
    measures: Sequence[str],
    classes: Mapping[str, Column],
) -> DataFrame:
    """Report the row count, rows removed, class counts and moments for each stage and measure.

    Removed rows are counted relative to the previous stage.
    """
    counts = [count_if(condition).alias(name) for name, condition in classes.items()]
    statistics = array(*map(_moments_struct, measures)).alias("_rows")
    summaries = {
        stage: df.agg(
            lit(step).alias("_step"), count("*").alias("_size"), *counts, statistics
        )
        for step, (stage, df) in enumerate(stages.items())
    }
    previous_count = lag("_size").over(
        Window.partitionBy("column_name").orderBy("_step")
    )
    return (
        union_results(summaries, "stage")
        .select("*", inline("_rows"))
        .select(
            "stage",
            F.col("column_name").alias("measure"),
            F.col("_size").alias("stage_rows"),
            coalesce(previous_count - F.col("_size"), lit(0)).alias("removed_rows"),
            *classes,
            "n",
            "mean",
            "stddev",
            "minimum",
            "maximum",
        )
    )


def histogram(
    df: DataFrame, value: str, bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on both sides.
    Integer columns are binned with exact arithmetic.
    """
    values = df.filter(finite(value).isNotNull()).select(
        *keys, column(value).alias("_value")
    )
    bounds = [F.min("_value").alias("_low"), F.max("_value").alias("_high")]
    ranges = materialize(values.groupBy(*keys).agg(*bounds).dropna(subset="_low"))
    is_integral = isinstance(df.schema[value].dataType, IntegralType)
    binned = lookup_join(values, ranges, keys).withColumn(
        "bin", _bin_index(bins, is_integral)
    )
    counts = summarize_groups(binned, [*keys, "bin"])

    padding = when(F.col("_low") == F.col("_high"), 0.5).otherwise(0.0)
    start = F.col("_low") - padding
    span = F.col("_high") + padding - start
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return null_safe_join(all_bins, counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (start + span * F.col("bin") / bins).alias("bin_low"),
        (start + span * (F.col("bin") + 1) / bins).alias("bin_high"),
        coalesce("frequency", lit(0)).alias("frequency"),
    )


def _bin_index(bins: int, is_integral: bool) -> Column:
    low = F.col("_low").cast("decimal(25,0)" if is_integral else "double")
    offset = (F.col("_value") - low) * bins
    span = F.col("_high") - low
    index = call_function("div", offset, span) if is_integral else floor(offset / span)
    return when(span == 0, bins // 2).otherwise(least(index, lit(bins - 1))).cast("int")


def kernel_density(
    df: DataFrame, value: str, keys: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid per non-constant group."""
    values = df.select(*keys, finite(value).alias("_value")).dropna(subset="_value")
    kde_params = values.groupBy(*keys).agg(
        F.min("_value").alias("_low"),
        (F.max("_value") - F.min("_value")).alias("_span"),
        (stddev_samp("_value") * count("*") ** -0.2).alias("bandwidth"),
    )
    counts = lookup_join(
        summarize_groups(values, [*keys, "_value"]), materialize(kde_params), keys
    )
    x = F.col("_low") + F.col("_span") * F.col("point") / (points - 1)
    z = (x - F.col("_value")) / F.col("bandwidth")
    kernel = exp(-z * z / 2) / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        spread(counts.filter(F.col("_span") > 0))
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .groupBy(*keys, "point")
        .agg(
            first(x).alias("x"),
            first("bandwidth").alias("bandwidth"),
            (F.sum(F.col("frequency") * kernel) / F.sum("frequency")).alias("density"),
        )
    )


def levels(df: DataFrame, name: str) -> list:
    """Collect a column's sorted distinct non-null values, for pivot columns or class labels."""
    values = df.select(column(name)).filter(column(name).isNotNull()).distinct()
    return sorted(row[0] for row in values.collect())


def pivot_mean(
    df: DataFrame, index: Sequence[str], columns: str, value: str
) -> DataFrame:
    """Pivot to one column per sorted value of ``columns``, holding the mean of ``value``."""
    labels = levels(df, columns)
    means = df.filter(column(columns).isNotNull()).groupBy(*index, columns).avg(value)
    cells = map_from_entries(collect_list(struct(*map(column, means.columns[-2:]))))
    names = unique_column_names(map(str, labels), taken=index)
    pivot_cols = [
        try_element_at("_cells", lit(label)).alias(name)
        for label, name in zip(labels, names)
    ]
    return means.groupBy(*index).agg(cells.alias("_cells")).select(*index, *pivot_cols)
