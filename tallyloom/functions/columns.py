"""Helpers for naming and building columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, from_json, lit, sort_array, struct

ColumnOrName = Column | str


def column(source: ColumnOrName) -> Column:
    """Return a Column, quoting a name so that it may contain dots, spaces or backticks."""
    if isinstance(source, Column):
        return source
    return col("`" + source.replace("`", "``") + "`")


def array_literal(numbers: Iterable[int]) -> Column:
    """Build an array literal of any length in one JVM call; ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")


def collect_list_ordered(value: str, order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. For small groups only."""
    return sort_array(collect_list(struct(order_by, value)))[value]


def unique_column_names(labels: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Derive unique column names from data values, appending ``#2``, ``#3``, ... on collision.

    Names are compared case-insensitively, as they are in Spark.
    """
    used_names = {name.casefold() for name in taken}
    names = []
    for label in labels:
        name, suffix = label, 1
        while not name or name.casefold() in used_names:
            suffix += 1
            name = f"{label}#{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names
