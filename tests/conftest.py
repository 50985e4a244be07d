"""Shared fixtures."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.runtime import BROADCAST_BYTES_KEY, small_table
from tallyloom.session import build_session
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import get_executed_plan

TEST_SPARK_CONF = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the generated tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Return the path of a copy of ``data_dir`` with handwritten edge-case rows added."""
    return copy_with_edge_case_rows(Path(data_dir), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plans of checkpoints and Parquet writes, which the final query plan omits."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def recording_parquet(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", recording_parquet)
    return plans


@pytest.fixture
def at_scale(configure):
    """Simulate large inputs by disabling broadcast joins and AQE partition coalescing."""
    configure(BROADCAST_BYTES_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
