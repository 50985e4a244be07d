"""Shared helpers for the streaming jobs.

If a query stops before committing a micro-batch, Spark replays it with the same batch ID. Each job
labels its table commits with that ID, so every micro-batch is applied exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_label)`` for each micro-batch.

    The checkpoint is stored under ``target``. The query stops after processing all available data,
    unless ``trigger_interval`` is set, e.g. to ``1 minute``.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch={batch_id}")
        )
        .trigger(**trigger)
        .start()
    )
