"""Publish a job's output tables as a single report.

A report atomically replaces the previous one in the same output directory. Readers resolve it with
:func:`get_latest_report_path`, so they never see a partial report, and a failed run has no effect.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.runtime import run_in_parallel, new_scratch_path
from tallyloom.sources.commits import list_commits, new_commit

Tables = dict[str, DataFrame]
Writer = Callable[[str], None]

log = logging.getLogger(__name__)


def publish_report(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    exports: Mapping[str, Writer] | None = None,
) -> Tables:
    """Write ``tables`` to Parquet in parallel and return DataFrames that read the written files.

    A table may be passed as a callable, so that any Spark jobs needed to build it run concurrently
    with the others. ``exports`` maps names to writers for other formats, each called with its
    output path. Without ``output_dir``, the report goes to a new path in the shared scratch
    directory.
    """
    exports = exports or {}

    def write_output(name: str) -> DataFrame | None:
        path = f"{commit.path}/{name}"
        if name in exports:
            return exports[name](path)
        table = tables[name]
        return parquet_roundtrip(
            table if isinstance(table, DataFrame) else table(), path
        )

    with new_commit(
        spark, output_dir or new_scratch_path(spark, "report"), "report"
    ) as commit:
        results = run_in_parallel(spark, write_output, [*tables, *exports])
    log.info("Published %s under %s", ", ".join([*tables, *exports]), commit.path)
    return dict(zip(tables, results))


def get_latest_report_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest committed report, which has one subdirectory per table."""
    commits = list_commits(spark, output_dir)
    if not commits:
        raise FileNotFoundError(f"No report has been published at {output_dir}")
    return commits[-1].path


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as zstd-compressed Parquet and read it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text_report(
    df: DataFrame,
    path: str,
    text_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``text_col`` as one sorted text file per value of ``partition_by``."""
    partitioned_df = (
        df.repartition(*partition_by) if partition_by else df.repartition(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_by, *order_by).select(
        *partition_by, col(text_col)
    )
    sorted_df.write.partitionBy(*partition_by).text(path)
