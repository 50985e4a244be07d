"""Type casting, recoding and missing value imputation for raw tables."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from tallyloom.functions.columns import column
from tallyloom.functions.numeric import finite, map_values, parse_number, row_total
from tallyloom.functions.text import blank_to_null
from tallyloom.operators.quantiles import quantile, compute_cumulative_frequencies
from tallyloom.operators.relational import select_by_type, to_long

# Placeholder for a missing number in exports from statistical software.
MISSING_VALUE_MARKER = "."


class FieldSpec(NamedTuple):
    """A column's name, data type and, for strings, maximum length."""

    name: str
    dtype: str = "string"
    width: int | None = None


def apply_field_specs(df: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Cast raw columns to their declared types and widths without failing on invalid values.

    Strings are trimmed and truncated, and blank strings become null. In a numeric field, a string
    that is not a plain number becomes null and sets ``bad_number``, unless it is blank or
    ``MISSING_VALUE_MARKER``.
    """
    raw_types = dict(df.dtypes)
    typed_cols, error_flags = [], [lit(False)]
    for name, dtype, width in fields:
        if dtype == "string":
            typed_cols.append(blank_to_null(name, width).alias(name))
        elif raw_types[name] == "string":
            parsed = parse_number(name, dtype)
            typed_cols.append(parsed.alias(name))
            error_flags.append(
                parsed.isNull() & (blank_to_null(name) != MISSING_VALUE_MARKER)
            )
        else:
            typed_cols.append(column(name).try_cast(dtype).alias(name))
    bad_number = coalesce(reduce(operator.or_, error_flags), lit(False))
    return df.select(*typed_cols, bad_number.alias("bad_number"))


def coerce_numeric(
    df: DataFrame, cols: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Parse string columns as numbers. Values that are not plain numbers become null."""
    return df.withColumns({name: parse_number(name, dtype) for name in cols})


def recode(df: DataFrame, mappings: Mapping[str, Mapping[Any, Any]]) -> DataFrame:
    """Recode each named column using its mapping. Unmapped values become null."""
    return df.withColumns(
        {name: map_values(name, mapping) for name, mapping in mappings.items()}
    )


def replace_values(
    df: DataFrame, mapping: Mapping[str, str | None], cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches in ``cols`` (default: all string columns), keeping other values."""
    target_cols = select_by_type(df, "string").columns if cols is None else list(cols)
    return df.replace(dict(mapping), subset=target_cols)


def row_missing_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``missing_count``, the number of ``cols`` that are null, blank or non-finite."""
    missing_flags = [_is_missing(df, name).cast("int") for name in cols]
    return df.withColumn("missing_count", row_total(missing_flags))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (default: all columns)."""
    return df.filter(
        reduce(operator.and_, (~_is_missing(df, name) for name in cols or df.columns))
    )


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.typeName()
    if dtype == "string":
        return blank_to_null(name).isNull()
    return (finite(name) if dtype in ("float", "double") else column(name)).isNull()


def fill_constant(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Fill nulls and non-finite numbers with a value per column. Numbers are cast to double."""
    dtypes = dict(df.dtypes)
    valid_values = {
        name: column(name) if dtypes[name] == "string" else finite(name)
        for name in fill_values
    }
    return df.withColumns(
        {
            name: coalesce(valid_values[name], lit(value))
            for name, value in fill_values.items()
        }
    )


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values."""
    return dict(zip(cols, df.select(*(avg(finite(name)) for name in cols)).first()))


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values."""
    if not cols:
        return {}
    cumulative_df = compute_cumulative_frequencies(
        to_long(df, {name: finite(name) for name in cols}), "value", ["column_name"]
    )
    medians_df = cumulative_df.groupBy("column_name").agg(quantile(0.5))
    return dict.fromkeys(cols) | dict(medians_df.collect())


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's most frequent non-null value. Ties go to the smallest value."""
    if not cols:
        return {}
    counts_df = to_long(df, cols).dropna().groupBy("column_name", "value").count()
    mode = F.min(struct(-col("count"), "value"))["value"]
    return dict.fromkeys(cols) | dict(
        counts_df.groupBy("column_name").agg(mode).collect()
    )


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute missing values in numeric columns with the column mean."""
    return fill_constant(df, column_means(df, cols))


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute missing values in numeric columns with the exact column median."""
    return fill_constant(df, column_medians(df, cols))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute nulls in string columns with the column mode."""
    return fill_constant(df, column_modes(df, cols))
