"""Test the Feistel permutation and the resulting shard assignment."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm.sharding import assign_shards, permuted_position, write_shards
from tests.support import get_executed_plan, collect_tuples, collect_values


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 64, 101, 10_001])
def test_positions_form_a_permutation(spark, count):
    positions = collect_values(spark.range(count), permuted_position(col("id"), count))
    assert sorted(positions) == list(range(count))


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds(spark):
    permutations = [
        collect_values(spark.range(5000), permuted_position(col("id"), 5000, seed))
        for seed in (0, 1)
    ]
    correlations = np.corrcoef(
        [range(5000), *permutations, np.roll(permutations[0], 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_positions_stay_in_range_for_a_trillion_rows(spark):
    count = 10**12 + 7
    positions = collect_values(
        spark.range(count - 500, count), permuted_position(col("id"), count)
    )
    assert len(set(positions)) == 500 and 0 <= min(positions) and max(positions) < count


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    corpus, at_scale
):
    rows = [(i, "same") for i in range(95)] + [
        (None, None),
        (None, ""),
        (3, "same"),
        (4, "x" * 10**6),
    ]
    docs = corpus(rows).withColumn("slot", lit("mine"))
    sharded_df = assign_shards(docs, 7)
    assert collect_tuples(sharded_df, "slot", "shard") == [
        divmod(position, 7) for position in range(99)
    ]
    assert collect_tuples(assign_shards(docs.repartition(5), 7)) == collect_tuples(
        sharded_df
    )
    assert "Python" not in get_executed_plan(sharded_df)


def test_written_shards_are_sorted_by_slot(corpus, tmp_path):
    write_shards(
        assign_shards(corpus([(i, "t") for i in range(30)]), 3), str(tmp_path / "out")
    )
    part_files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(10))
