"""Tests for shared scratch directories, size checks and skew-aware joins."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tallyloom import runtime
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.files import exists
from tests.support import get_executed_plan, collect_tuples


def _mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    session, checkpoint_dirs = _mock_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(session)
    session.conf[runtime.CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert runtime.new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_local_session_gets_default_checkpoint_dir():
    session, checkpoint_dirs = _mock_session_without_checkpoint_dir("local[4]")
    assert [runtime.get_shared_dir(session)] == checkpoint_dirs


def test_iteration_state_table_deletes_only_its_own_previous_files(spark):
    other_df = runtime.IterationStateTable().replace(spark.range(2))
    state_table = runtime.IterationStateTable()
    first_df = state_table.replace(spark.range(3))
    first_files = first_df.inputFiles()
    with pytest.raises(Exception, match="interrupted"):
        state_table.replace(first_df.filter(isnull(raise_error(lit("interrupted")))))
    second_df = state_table.replace(first_df.selectExpr("id + 1 as id"))
    assert collect_tuples(second_df) == [(1,), (2,), (3,)]
    assert first_files and not any(exists(spark, path) for path in first_files)
    assert other_df.count() == 2


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "levels")) == 3
    with pytest.raises(runtime.TooManyRowsError, match="more than 2 levels"):
        runtime.collect_bounded(spark.range(3), 2, "levels")


def test_small_lookup_is_broadcast(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = lookup_join(
        spark.range(3), table([(1, "a")], "id long, x string"), ["id"]
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert collect_tuples(joined_df) == [(1, "a")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_null_safe_join(table, at_scale, how):
    df = table(
        [(n, ["hot", "hot", None, f"k{n}"][n % 4]) for n in range(200)],
        "id int, key string",
    )
    lookup_df = table(
        [("hot", 1), ("hot", 2), (None, 3), ("k3", 4), ("unused", 5)],
        "key string, x int",
    )
    reference_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how)
    expected_df = reference_df.select("id", df.key, *reference_df.columns[3:])
    assert collect_tuples(lookup_join(df, lookup_df, ["key"], how)) == collect_tuples(
        expected_df
    )


def test_hot_key_is_split_across_partitions(spark, at_scale):
    skewed_df = spark.range(8000).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id"))
    )
    joined_df = lookup_join(skewed_df, spark.range(8000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


def test_global_aggregates_are_added_without_a_join(spark):
    joined_df = lookup_join(
        spark.range(2), spark.range(5).select(F.sum("id").alias("total")), ()
    )
    assert "Join" not in get_executed_plan(joined_df)
    assert collect_tuples(joined_df) == [(0, 10), (1, 10)]
