"""Market-basket analysis. A basket is a row with a sorted array ``items`` of distinct names."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_get,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    lower,
    raise_error,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.profiling import levels
from tallyloom.operators.relational import unnest
from tallyloom.runtime import materialize


def baskets_from_lists(df: DataFrame, item_list_col: str) -> DataFrame:
    """Add ``items``, the list's distinct non-empty names. A null list becomes an empty basket."""
    non_empty_items = F.filter(
        coalesce(item_list_col, array()), lambda name: name != ""
    )
    return df.withColumn("items", sort_array(array_distinct(non_empty_items)))


def baskets_from_indicators(df: DataFrame, products: Mapping[str, str]) -> DataFrame:
    """Add ``items`` from one indicator column per product, given as ``{column: product}``.

    The job fails on any value other than 0, 1, true and false.
    """

    def decode_indicator(value: Column, product: Column) -> Column:
        error_message = format_string(
            "Indicator of %s is %s, not 0, 1, true or false", product, value
        )
        return (
            when((value == "0") | (lower(value) == "false"), None)
            .when((value == "1") | (lower(value) == "true"), product)
            .otherwise(raise_error(error_message))
        )

    indicators = array(*(column(name).cast("string") for name in products)).cast(
        "array<string>"
    )
    items = zip_with(
        indicators, lit(list(products.values())).cast("array<string>"), decode_indicator
    )
    return df.withColumn("items", sort_array(array_distinct(array_compact(items))))


def product_columns(baskets_df: DataFrame) -> dict[str, str]:
    """Return ``{column: product}`` in product order, suffixing names that differ only in case."""
    products = levels(unnest(baskets_df, (), "items", "product"), "product")
    return dict(zip(unique_column_names(products, taken=baskets_df.columns), products))


def encode_baskets(baskets_df: DataFrame, id_col: str) -> DataFrame:
    """Convert to wide format: the id and a boolean column per :func:`product_columns` entry."""
    columns = product_columns(baskets_df).items()
    return baskets_df.select(
        id_col,
        *(array_contains("items", product).alias(name) for name, product in columns),
    )


def frequent_itemsets(baskets_df: DataFrame, min_support: float) -> DataFrame:
    """Return all itemsets, of any size, with a support of at least ``min_support``.

    FP-growth merges baskets into prefix trees before the shuffle, so a product that appears in most
    baskets does not cause data skew. The threshold is applied to exact counts.
    """
    items_df = materialize(baskets_df.select("items"))
    num_baskets = max(items_df.count(), 1)
    min_count = max(math.ceil(num_baskets * Fraction(str(min_support))), 1)
    frequent_df = (
        FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / num_baskets)
        .fit(items_df)
        .freqItemsets
    )
    itemsets_df = frequent_df.select(
        sort_array("items").alias("itemset"),
        size("items").alias("item_count"),
        col("freq").alias("basket_count"),
        (col("freq") / num_baskets).alias("support"),
    )
    return materialize(itemsets_df)


def association_rules(itemsets_df: DataFrame, min_confidence: float) -> DataFrame:
    """Return all rules from the frequent itemsets with a confidence of at least ``min_confidence``.

    Unlike MLlib's rules, these include multi-item consequents.
    """

    def filter_items_by_mask(bit: int) -> Column:
        return F.filter("itemset", lambda _, index: bit_get("_mask", index) == bit)

    max_mask = F.pow(2, "item_count").cast("long") - 2
    rules_df = (
        itemsets_df.filter(col("item_count") > 1)
        .withColumn("_mask", explode(sequence(lit(1), max_mask)))
        .withColumns(
            {
                "antecedent": filter_items_by_mask(1),
                "consequent": filter_items_by_mask(0),
            }
        )
    )
    for side in ("antecedent", "consequent"):
        support_df = itemsets_df.select("itemset", "basket_count", "support")
        rules_df = lookup_join(
            rules_df, support_df.toDF(side, f"{side}_count", f"{side}_support"), [side]
        )
    threshold = Fraction(str(min_confidence))
    joint_count = col("basket_count")
    antecedent_count = col("antecedent_count")
    confidence = joint_count / antecedent_count
    consequent_support = col("consequent_support")
    conviction = when(
        joint_count < antecedent_count,
        (1 - consequent_support) * antecedent_count / (antecedent_count - joint_count),
    )
    return rules_df.filter(
        joint_count * threshold.denominator >= antecedent_count * threshold.numerator
    ).select(
        "antecedent",
        "consequent",
        "antecedent_support",
        "consequent_support",
        "support",
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
        (col("support") - col("antecedent_support") * consequent_support).alias(
            "leverage"
        ),
        conviction.otherwise(math.inf).alias("conviction"),
    )
