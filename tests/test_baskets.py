"""Test frequent itemset mining and association rules."""

import math

import pytest
from pyspark.errors import PySparkException

from tallyloom.operators import baskets
from tests.support import collect_dicts, collect_tuples


def _make_baskets_df(table, *item_lists):
    return baskets.baskets_from_lists(
        table(enumerate(item_lists), "id int, names array<string>"), "names"
    )


def test_rules_support_multi_item_consequents(table):
    itemsets = baskets.frequent_itemsets(
        _make_baskets_df(table, list("abc"), list("cbaa"), ["d"]), 0.5
    )
    rules = collect_dicts(baskets.association_rules(itemsets, 0.8))
    assert (itemsets.count(), len(rules)) == (7, 12)
    assert sum(len(rule["consequent"]) == 2 for rule in rules) == 3
    assert {(rule["lift"], rule["conviction"]) for rule in rules} == {(1.5, math.inf)}


def test_support_and_confidence_thresholds_are_inclusive(table):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    df = _make_baskets_df(table, *[["a", "b"]] * 7, *[["a"]] * 18, *[None] * 75)
    rules = baskets.association_rules(baskets.frequent_itemsets(df, 0.07), 0.28)
    assert collect_tuples(rules, "antecedent", "support", "confidence") == [
        (["a"], 0.07, 0.28),
        (["b"], 0.07, 1.0),
    ]


def test_one_hot_encoding_round_trips(table):
    df = _make_baskets_df(table, ["tea", "Tea", None], ["id", "a.b", ""], None)
    encoded_df = baskets.encode_baskets(df, "id")
    assert encoded_df.columns == ["id", "Tea", "a.b", "id#2", "tea#2"]
    decoded_df = baskets.baskets_from_indicators(
        encoded_df, baskets.product_columns(df)
    )
    assert collect_tuples(decoded_df, "id", "items") == [
        (0, ["Tea", "tea"]),
        (1, ["a.b", "id"]),
        (2, []),
    ]


@pytest.mark.parametrize("value", ["2", "yes", None])
def test_rejects_invalid_indicator_values(table, value):
    df = table([("TRUE", "0"), ("1", value)], "a string, b string")
    with pytest.raises(PySparkException, match="Indicator of beans"):
        baskets.baskets_from_indicators(df, {"a": "apples", "b": "beans"}).collect()
