"""Tests that compare bitmap-based ID lookups with plain Python lookups."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.llm.id_bitmaps import attach_values_by_id, exclude_ids, filter_by_ids
from tallyloom.runtime import BROADCAST_BYTES_KEY, fits_broadcast
from tests.support import get_executed_plan, collect_tuples

IDS = [-(2**63), *range(-70, 140), 2**40 + 63, 2**63 - 1]


@pytest.mark.parametrize("is_large", [False, True])
def test_attaches_value_to_each_row_by_id(table, request, is_large):
    if is_large:
        request.getfixturevalue("at_scale")
    values_by_id = {doc_id: doc_id % 6 for doc_id in IDS if doc_id % 11}
    docs_df = table(
        [(i, "mine") for i in (None, *IDS, IDS[-1])], "doc_id long, _block string"
    )
    lookup_df = table(
        [*values_by_id.items(), *values_by_id.items(), (None, 5)], "doc_id long, n int"
    )
    expected = [(i, "mine", values_by_id.get(i, 0)) for i in (None, *IDS, IDS[-1])]
    assert (
        collect_tuples(attach_values_by_id(docs_df, lookup_df, "n", largest=5))
        == expected
    )


@pytest.mark.parametrize("listed", [[], [None, -1, 63, 63, 64]])
def test_filter_and_exclude_are_complementary(table, listed):
    docs_df = table([(i,) for i in (None, *IDS)], "doc_id long")
    ids_df = table([(i,) for i in listed], "doc_id int")
    assert collect_tuples(filter_by_ids(docs_df, ids_df)) == [
        (i,) for i in IDS if i in listed
    ]
    assert collect_tuples(exclude_ids(docs_df, ids_df)) == [
        (None,),
        *((i,) for i in IDS if i not in listed),
    ]


def test_avoids_shuffle_when_raw_ids_exceed_broadcast_threshold(spark, configure):
    configure(BROADCAST_BYTES_KEY, "100000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = spark.range(100_000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    ids_df = docs_df.filter("doc_id % 2 = 0").select("doc_id")
    result_df = exclude_ids(docs_df, ids_df)
    assert not fits_broadcast(ids_df)
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert result_df.filter("doc_id % 2 = 1").count() == result_df.count() == 50_000
