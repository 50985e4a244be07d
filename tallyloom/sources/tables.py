"""Load Parquet tables by name from a common base directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import exists


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, either a single file or a directory of part files."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"Table {name} is absent: nothing at {path}")
    return spark.read.parquet(path)
