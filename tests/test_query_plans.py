"""Tests for the physical plan properties that determine query performance at scale."""

import re

from tallyloom.plans.cases.series import case_series_prepare
from tallyloom.plans.comments.corpus import comment_approx_like_quartiles
from tallyloom.plans.reviews.wording import review_tfidf_search
from tests.support import get_executed_plan, collect_tuples, write_table


def _count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_case_series_pushes_down_filter_and_shares_one_shuffle_across_windows(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(case_series_prepare(spark, data_dir))
    assert "GreaterThanOrEqual(report_date,2022-01-01)" in plan
    assert _count_shuffles(plan) == 2


def test_comment_dedup_uses_partial_aggregation_and_prunes_text_column(spark, data_dir):
    plan = get_executed_plan(comment_approx_like_quartiles(spark, data_dir))
    assert "partial_max_by" in plan
    assert "text_original" not in plan


def test_tfidf_search_shuffles_only_top_matches_per_partition(spark, tmp_path):
    reviews = [(1, "calm", "ache", "calm at last"), (2, "calm", "flu", "no effect")]
    schema = "review_id long, drug_name string, ailment string, review string"
    write_table(tmp_path, "drug_reviews", reviews, schema)
    input_dir = write_table(
        tmp_path, "word_list", [("at", True)], "word string, is_stop boolean"
    )
    matches_df = review_tfidf_search(spark, input_dir)
    assert _count_shuffles(get_executed_plan(matches_df)) == 2
    assert collect_tuples(matches_df, "query", "position", "review_id") == [
        ("calm", 1, 1)
    ]
