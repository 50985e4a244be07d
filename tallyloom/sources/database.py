"""Parallel reads from a SQLite database file."""

import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.files import exists

FETCH_SIZE = 10_000
RANGES_PER_TASK = 8


def to_local_path(path: str) -> Path:
    """Convert a plain path or ``file:`` URI to an absolute local path."""
    uri = urlparse(path)
    if uri.scheme not in ("", "file"):
        raise ValueError(
            f"A database file has to lie on a mounted file system, not at {path}"
        )
    return Path(uri.path if uri.scheme else path).absolute()


def _connect(db_path: Path) -> closing[sqlite3.Connection]:
    if not db_path.is_file():
        raise FileNotFoundError(f"No database file at {db_path}")
    return closing(sqlite3.connect(f"{db_path.as_uri()}?mode=ro", uri=True))


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a table, assigning several rowid ranges to each task.

    Files on a mounted file system are read in place. Spark copies remote files to the executors.
    """
    resolve_path = _make_path_resolver(spark, path)
    spark_schema = StructType.fromDDL(schema)
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    with _connect(resolve_path()) as connection:
        _require_columns(connection, path, table, spark_schema.names)
        ranges = _split_row_id_ranges(
            connection, table, num_partitions * RANGES_PER_TASK
        )
    projection = ", ".join(map(_quote_identifier, spark_schema.names))
    query = f"SELECT {projection} FROM {_quote_identifier(table)} WHERE _rowid_ BETWEEN ? AND ?"
    arrow_schema = to_arrow_schema(spark_schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(resolve_path()) as connection:
            for partition_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                for bounds in ranges[partition_id::num_partitions]:
                    cursor = connection.execute(query, bounds)
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        read_ranges, spark_schema
    )


def _make_path_resolver(spark: SparkSession, path: str) -> Callable[[], Path]:
    """Return a function that resolves the file's local path on the driver or an executor."""
    if urlparse(path).scheme in ("", "file"):
        local_path = to_local_path(path)
        return lambda: local_path
    if not exists(spark, path):
        raise FileNotFoundError(f"No database file at {path}")
    spark.sparkContext.addFile(path)
    return lambda: Path(SparkFiles.get(Path(path).name))


def _require_columns(
    connection: sqlite3.Connection, path: str, table: str, required_cols: list[str]
) -> None:
    cursor = connection.execute(
        "SELECT lower(name) FROM pragma_table_info(?)", (table,)
    )
    existing_cols = {name for (name,) in cursor}
    if not existing_cols:
        raise LookupError(f"{path} has no table named {table}")
    if missing_cols := [
        name for name in required_cols if name.lower() not in existing_cols
    ]:
        raise LookupError(f"Table {table} lacks the columns {', '.join(missing_cols)}")


def _split_row_id_ranges(
    connection: sqlite3.Connection, table: str, num_ranges: int
) -> list[tuple[int, int]]:
    """Split the rowids into at most ``num_ranges`` ranges by repeatedly bisecting the widest one.

    Each range is trimmed to its actual min and max rowid, which skips gaps between sparse ids.
    Each bound takes one index lookup, so no rows are scanned.
    """

    def trim_range(low: int, high: int) -> tuple[int, int]:
        range_clause = f"FROM {_quote_identifier(table)} WHERE _rowid_ BETWEEN ? AND ?"
        queries = (f"SELECT {agg}(_rowid_) {range_clause}" for agg in ("min", "max"))
        return tuple(
            connection.execute(query, (low, high)).fetchone()[0] or 0
            for query in queries
        )

    ranges = {trim_range(-(2**63), 2**63 - 1)}
    while len(ranges) < num_ranges:
        low, high = max(ranges, key=lambda bounds: bounds[1] - bounds[0])
        if low == high:
            break
        middle = (low + high) // 2
        ranges ^= {(low, high), trim_range(low, middle), trim_range(middle + 1, high)}
    return sorted(ranges)
