"""Streaming aggregation of weekly case totals, including late-arriving corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, weekday, when

from tallyloom.functions.dates import week_end
from tallyloom.plans.cases.series import CASES, REPORT_SCHEMA, filter_recent_reports
from tallyloom.runtime import materialize
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.reports import Tables
from tallyloom.streaming.batches import read_parquet_stream, start_foreach_batch

WEEKLY_TOTALS_SCHEMA = "state_name string, week_end date, reports bigint, days_reported int, weekly_cases bigint"


def run_weekly_totals(
    spark: SparkSession,
    input_dir: str,
    target: str,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> Tables:
    """Aggregate reports in ``input_dir`` by state and week, and upsert the totals under ``target``.

    There is no watermark, because corrections must be applied no matter how late they arrive. The
    aggregation state is three numbers per key, one of which is a bitmask of the reported days.
    """
    totals_table = KeyedTable(
        spark, f"{target}/totals", WEEKLY_TOTALS_SCHEMA, ["state_name", "week_end"]
    )
    day_bit = when(
        col(CASES.value).isNotNull(), F.pow(2, weekday(CASES.ts)).cast("int")
    )
    totals_df = (
        filter_recent_reports(
            read_parquet_stream(spark, input_dir, REPORT_SCHEMA, files_per_batch)
        )
        .dropna(subset="state_name")
        .groupBy("state_name", week_end(CASES.ts).alias("week_end"))
        .agg(
            count("*").alias("reports"),
            bit_count(bit_or(day_bit)).alias("days_reported"),
            F.sum(CASES.value).alias("weekly_cases"),
        )
        .fillna(0)
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Spark updates the state store only when the batch is evaluated, so materialize it even
        # if the table has already committed this batch.
        totals_table.upsert(materialize(batch_df), batch_label)

    start_foreach_batch(
        totals_df, target, process_batch, trigger_interval
    ).awaitTermination()
    return {"totals": totals_table.read()}
