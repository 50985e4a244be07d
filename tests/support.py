"""Helpers for building inputs and comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.runtime import to_arrow_table


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by the ``order_by`` columns with nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in order_by]
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values()) for row in collect_dicts(selected_df, *selected_df.columns)
    ]


def collect_values(df: DataFrame, expression: Column) -> list:
    """Evaluate an expression on a hand-built DataFrame and return the values in row order."""
    return df.select(expression.alias("value")).toArrow()["value"].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def write_table(data_dir: Path, name: str, rows: list[tuple], schema: str) -> str:
    """Write rows to ``<data_dir>/<name>.parquet`` and return the directory path."""
    table = to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(sql)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def _order(row: dict) -> tuple:
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order and float rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}, expected {expected_row}"
