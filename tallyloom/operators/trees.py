"""Single decision trees, trained with MLlib and evaluated as native column expressions."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    struct,
    when,
)

from tallyloom.functions.numeric import all_finite
from tallyloom.operators.features import feature_vector
from tallyloom.operators.profiling import levels
from tallyloom.operators.splits import DEFAULT_SEED, repartition_for_training

THRESHOLDS_PER_FEATURE = 256
_BRANCH_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A split condition on a root-to-leaf path."""

    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"

    def holds(self) -> Column:
        """Return the condition as a boolean column expression."""
        value = col(self.feature)
        return (
            value <= self.threshold
            if self.comparison == "<="
            else value > self.threshold
        )


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as root-to-leaf paths of conditions. An untrained tree has none."""

    features: Sequence[str]
    paths: Sequence[Sequence[Condition]]

    def leaf(self) -> Column:
        """Return each row's leaf index, or null if any feature is missing or non-finite."""
        leaves = [
            when(
                reduce(operator.and_, (cond.holds() for cond in path), lit(True)), index
            )
            for index, path in enumerate(self.paths)
        ]
        return when(all_finite(self.features), coalesce(*leaves, lit(None).cast("int")))


def fit_tree(
    train: DataFrame, id_col: str, features: Sequence[str], target: str, max_depth: int
) -> Tree:
    """Fit a tree using Gini impurity for a string target and squared error for a numeric one.

    The criteria are equivalent for a 0/1 target, but the regressor keeps sibling leaves that
    MLlib's classifier would merge because they predict the same class.
    """
    train_df = train.select(id_col, feature_vector(features).alias("features"), target)
    train_df = repartition_for_training(train_df, [id_col])
    if train_df.isEmpty():
        return Tree(features, [])
    params = {
        "maxDepth": max_depth,
        "maxBins": THRESHOLDS_PER_FEATURE,
        "seed": DEFAULT_SEED,
    }
    if dict(train_df.dtypes)[target] == "string":
        indexer = StringIndexerModel.from_labels(
            levels(train_df, target), target, "_class"
        )
        model = DecisionTreeClassifier(labelCol="_class", **params).fit(
            indexer.transform(train_df)
        )
    else:
        model = DecisionTreeRegressor(labelCol=target, **params).fit(train_df)
    return Tree(features, _parse_leaf_paths(model.toDebugString, features))


def _parse_leaf_paths(
    debug_string: str, features: Sequence[str]
) -> list[list[Condition]]:
    """Parse root-to-leaf paths from MLlib's ``toDebugString``, indented one space per level."""
    paths, path = [], []
    for line in debug_string.splitlines()[1:]:
        path = path[: len(line) - len(line.lstrip()) - 2]
        if branch := _BRANCH_PATTERN.fullmatch(line.strip()):
            path.append(
                Condition(features[int(branch[1])], branch[2], float(branch[3]))
            )
        else:
            paths.append(path)
    return paths


def _with_leaf_values(df: DataFrame, tree: Tree, leaf_values: DataFrame) -> DataFrame:
    # The lookup table has one row per leaf, so it is safe to broadcast.
    joined = df.withColumn("leaf", tree.leaf()).join(
        broadcast(leaf_values), "leaf", "left"
    )
    return joined.select(*df.columns, "leaf", "prediction")


def predict_leaf_means(
    df: DataFrame, train: DataFrame, tree: Tree, target: str
) -> DataFrame:
    """Add each row's ``leaf`` and that leaf's mean training target as ``prediction``."""
    means = train.groupBy(tree.leaf().alias("leaf")).agg(
        avg(target).alias("prediction")
    )
    return _with_leaf_values(df, tree, means)


def tree_regress(
    df: DataFrame, id_col: str, features: Sequence[str], target: str, max_depth: int = 5
) -> DataFrame:
    """Fit on complete rows, then add each row's ``leaf`` and predict that leaf's mean target."""
    train = df.filter(all_finite([*features, target]))
    return predict_leaf_means(
        df, train, fit_tree(train, id_col, features, target, max_depth), target
    )


def tree_classify(
    df: DataFrame, id_col: str, features: Sequence[str], label: str, max_depth: int = 4
) -> DataFrame:
    """Fit on complete rows, then add each row's ``leaf`` and predict that leaf's majority class."""
    train = df.filter(all_finite(features)).dropna(subset=label)
    string_label_df = train.withColumn(label, col(label).cast("string"))
    tree = fit_tree(string_label_df, id_col, features, label, max_depth)
    counts = train.groupBy(tree.leaf().alias("leaf"), label).count()
    majority_class = F.min(struct(-col("count"), label))[label].alias("prediction")
    return _with_leaf_values(df, tree, counts.groupBy("leaf").agg(majority_class))


def tree_rules(train: DataFrame, tree: Tree, label: str) -> DataFrame:
    """Return each leaf's ``conditions``, ``rows``, ``positives`` and prediction for a 0/1 label."""
    leaf_conditions = [array(*(lit(str(cond)) for cond in path)) for path in tree.paths]
    rules = array(*leaf_conditions).cast("array<array<string>>")
    counts = train.groupBy(tree.leaf().alias("leaf")).agg(
        count("*").alias("rows"), F.sum(label).alias("positives")
    )
    majority_class = (
        (2 * col("positives") > col("rows")).cast("int").alias("prediction")
    )
    return counts.select(
        "leaf",
        get(rules, "leaf").alias("conditions"),
        "rows",
        "positives",
        majority_class,
    )
