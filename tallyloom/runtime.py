"""Cluster runtime utilities: shared scratch storage, size checks and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.functions.columns import column

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.tallyloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated overhead per row and per field in a broadcast table, including the hash index.
_SLOT_BYTES = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


class TooManyRowsError(ValueError):
    """Raised when a result that must be small, such as pivot values, exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and accurate size statistics.

    Use this in loops, because a checkpoint inherits size estimates that compound with each join.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationStateTable:
    """Loop state stored like :func:`materialize_table`, retaining only the latest iteration."""

    def __init__(self):
        self._written: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, then delete the previous state, which must not be read again."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "pass")
        df.write.parquet(path)
        previous_path, self._written = self._written, path
        if previous_path:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(previous_path)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
        return spark.read.schema(df.schema).parquet(path)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join limit in bytes, as set by ``spark.tallyloom.broadcastBytes``."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit, reading only enough rows to decide."""
    limit = get_broadcast_limit(df.sparkSession)
    row_overhead = _SLOT_BYTES * (len(df.columns) + 1)
    row_bytes = lit(row_overhead).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(column(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(column(field.name))))
    row_sizes = df.select(row_bytes.alias("bytes")).limit(
        min(limit // row_overhead + 1, 2**31 - 1)
    )
    return (row_sizes.select(F.sum("bytes")).first()[0] or 0) <= limit


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising :class:`TooManyRowsError` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Found more than {limit} {description}")
    return rows


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples."""
    columns = list(zip(*rows))
    return pa.table(columns, schema=schema) if columns else schema.empty_table()


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid a Python task on every scan."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_tasks(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses every core and caps each task's share at ``max_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would run such work in a few long tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Apply :func:`spread` only if the scan would leave most cores idle; skip large scans."""
    is_underpartitioned = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism // 2
    )
    return spread(df) if is_underpartitioned else df


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
