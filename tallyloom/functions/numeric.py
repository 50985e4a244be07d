"""Numeric expressions that return null instead of raising on invalid input."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_divide, when

from tallyloom.functions.columns import ColumnOrName, column

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


class BinRange(NamedTuple):
    """A labelled range with inclusive bounds."""

    label: str
    low: float = -math.inf
    high: float = math.inf


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return true where all values are non-null and finite."""
    return reduce(operator.and_, (finite(value).isNotNull() for value in values))


def parse_number(text: ColumnOrName, dtype: str = "double") -> Column:
    """Parse a plain decimal string. ``1,204``, ``200+``, ``1e3`` and ``NaN`` all return null."""
    trimmed = trim(column(text))
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(dtype))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return when(
        column(denominator) > 0, try_divide(column(numerator), column(denominator))
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return coalesce(safe_ratio(numerator, denominator), lit(0.0))


def row_total(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(column, values))


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial by Horner's method, with coefficients ordered highest degree first."""
    return reduce(
        lambda acc, coeff: acc * x + coeff, coefficients[1:], lit(coefficients[0])
    )


def map_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Map values through a small dictionary; unmapped values become null."""
    source = column(value)
    matches = [when(source == old, lit(new)) for old, new in mapping.items()]
    return coalesce(*matches, lit(None))


def bin_ranges(
    value: ColumnOrName, bins: Sequence[BinRange], default: str | None = None
) -> Column:
    """Return the label of the first bin containing the value, or ``default``. Null stays null."""
    source = column(value)
    labels = [when(source.between(b.low, b.high), b.label) for b in bins]
    return when(source.isNotNull(), coalesce(*labels, lit(default)))
