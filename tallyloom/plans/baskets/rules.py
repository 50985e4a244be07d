"""Frequent itemset and association rule mining for product baskets."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.baskets import (
    association_rules,
    baskets_from_indicators,
    baskets_from_lists,
    encode_baskets,
    frequent_itemsets,
)
from tallyloom.runtime import materialize, repartition_small_scan
from tallyloom.sources.delimited import read_first_record, read_csv_as_strings
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table


def load_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Load each basket's id and distinct ``items``."""
    raw_baskets = repartition_small_scan(load_table(spark, folder, "baskets"))
    return baskets_from_lists(raw_baskets, "item_list").drop("item_list")


def basket_frequent_itemsets(
    spark: SparkSession, folder: str, min_support: float = 0.1
) -> DataFrame:
    """Return all itemsets with a support of at least ``min_support``."""
    return frequent_itemsets(load_baskets(spark, folder), min_support)


def run_list_rules(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_support: float = 0.4,
    min_confidence: float = 0.8,
) -> Tables:
    """Mine association rules from product lists, and also publish the one-hot encoded baskets."""
    baskets = materialize(load_baskets(spark, folder))
    itemsets = frequent_itemsets(baskets, min_support)
    tables = {
        "rules": lambda: association_rules(itemsets, min_confidence),
        "itemsets": itemsets,
        "indicators": lambda: encode_baskets(baskets, "basket_id"),
    }
    return publish_report(spark, output, tables)


def basket_list_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules with a support of at least 0.4 and a confidence of at least 0.8."""
    return run_list_rules(spark, folder)["rules"]


def run_indicator_rules(
    spark: SparkSession,
    indicators_csv: str,
    output: str | None = None,
    min_support: float = 0.1,
    min_confidence: float = 0.65,
    multiline: bool = False,
) -> Tables:
    """Mine association rules from a CSV with a product header and 0/1 indicator values."""
    products = read_first_record(spark, indicators_csv, multiline=multiline)
    indicators = read_csv_as_strings(
        spark, indicators_csv, products, multiline=multiline
    )
    baskets = baskets_from_indicators(
        indicators, dict(zip(indicators.columns, products))
    )
    itemsets = frequent_itemsets(baskets, min_support)
    return publish_report(
        spark,
        output,
        {"rules": association_rules(itemsets, min_confidence), "itemsets": itemsets},
    )
