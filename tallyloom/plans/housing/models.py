"""Models that read a headerless CSV of census blocks, score every row and write the results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyloom.functions.numeric import all_finite, map_values
from tallyloom.operators.clustering import kmeans_cluster
from tallyloom.operators.evaluation import regression_cost
from tallyloom.operators.features import standard_scale
from tallyloom.operators.neighbours import knn_classify, knn_regress
from tallyloom.operators.regression import (
    gradient_descent,
    compute_joint_moments,
    least_squares,
    linear_regression,
)
from tallyloom.operators.splits import random_split
from tallyloom.operators.trees import tree_classify, tree_regress
from tallyloom.runtime import materialize, small_table
from tallyloom.sources.delimited import read_headerless_csv, csv_sink
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

BLOCK_SCHEMA = """block_id bigint, longitude double, latitude double, housing_median_age double,
    total_rooms double, total_bedrooms double, population double, households double,
    median_income double, median_house_value double, ocean_proximity string"""
ID = "block_id"
HOUSE_VALUE = "median_house_value"
PROXIMITY = "ocean_proximity"

# Model feature sets and cluster names.
NEIGHBOURHOOD_FEATURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "median_income",
)
LOCATION_INCOME_FEATURES = ("longitude", "latitude", "median_income")
HOUSING_STOCK_FEATURES = ("median_income", "housing_median_age", "total_rooms")
CLUSTER_NAMES = {0: "a", 1: "b", 2: "c"}


def _score_file(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None,
    multiline: bool,
    model: Callable[[DataFrame], DataFrame],
) -> Tables:
    """Apply ``model`` to the file and publish the result as ``scored``, a CSV with a header."""
    blocks = materialize(
        read_headerless_csv(spark, blocks_csv, BLOCK_SCHEMA, multiline=multiline)
    )
    scored = materialize(model(blocks))
    publish_report(spark, output, {}, exports={"scored": partial(csv_sink, scored)})
    return {"scored": scored}


def run_tree_classify(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Predict each block's proximity to the ocean with a decision tree of depth 4."""
    model = partial(
        tree_classify,
        id_col=ID,
        features=NEIGHBOURHOOD_FEATURES,
        label=PROXIMITY,
        max_depth=4,
    )
    return _score_file(spark, blocks_csv, output, multiline, model)


def run_tree_regress(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Predict each block's house value with a regression tree of depth 5."""
    model = partial(
        tree_regress,
        id_col=ID,
        features=HOUSING_STOCK_FEATURES,
        target=HOUSE_VALUE,
        max_depth=5,
    )
    return _score_file(spark, blocks_csv, output, multiline, model)


def run_knn_classify(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Predict each block's ocean proximity by majority vote of its five nearest neighbours."""
    model = partial(
        knn_classify, id_col=ID, features=NEIGHBOURHOOD_FEATURES, label=PROXIMITY
    )
    return _score_file(spark, blocks_csv, output, multiline, model)


def run_knn_regress(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Predict each block's house value as the mean of its five nearest neighbours."""
    model = partial(
        knn_regress, id_col=ID, features=LOCATION_INCOME_FEATURES, target=HOUSE_VALUE
    )
    return _score_file(spark, blocks_csv, output, multiline, model)


def run_linear_regress(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Predict each block's house value by multiple linear regression."""

    def fit_predict(blocks: DataFrame) -> DataFrame:
        return linear_regression(
            blocks.drop(PROXIMITY), LOCATION_INCOME_FEATURES, HOUSE_VALUE
        )

    return _score_file(spark, blocks_csv, output, multiline, fit_predict)


def run_kmeans_clusters(
    spark: SparkSession,
    blocks_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Group the blocks into five k-means clusters. Only the first three clusters are named."""

    def fit_predict(blocks: DataFrame) -> DataFrame:
        cluster_name = map_values("cluster", CLUSTER_NAMES).alias("cluster_name")
        clustered = kmeans_cluster(blocks, ID, NEIGHBOURHOOD_FEATURES, k=5)
        return clustered.select(*blocks.columns, "cluster", cluster_name, "distance")

    return _score_file(spark, blocks_csv, output, multiline, fit_predict)


def run_gradient_descent(
    spark: SparkSession, folder: str, output: str | None = None
) -> Tables:
    """Regress house value on scaled income by both gradient descent and exact least squares."""
    blocks = load_table(spark, folder, "housing_blocks").filter(
        all_finite(["median_income", HOUSE_VALUE])
    )
    points = blocks.select(
        ID, col("median_income").alias("x"), (col(HOUSE_VALUE) / 1000).alias("y")
    )
    points = random_split(points, ID, test_fraction=0.2)
    is_train = col("split") == "train"
    points = standard_scale(points, points.filter(is_train), ["x"])
    moments = compute_joint_moments(points.filter(is_train), ["x", "y"])
    history, params_by_method = [], {}
    if (slopes := least_squares(moments)) is not None:
        history = gradient_descent(moments)
        intercept = moments.means[1] - slopes[0] * moments.means[0]
        params_by_method = {
            "descent": history[-1][:3],
            "least_squares": (0, float(slopes[0]), float(intercept)),
        }
    fits = small_table(
        spark,
        [
            (method, split, *params)
            for method, params in params_by_method.items()
            for split in ("train", "test")
        ],
        "method string, split string, steps int, slope double, intercept double",
    )
    # Both broadcast tables have one row per method and split.
    predicted = points.join(broadcast(fits), "split").select(
        "method",
        ID,
        "split",
        "x",
        "y",
        "slope",
        "intercept",
        "steps",
        (col("slope") * col("x") + col("intercept")).alias("prediction"),
    )
    costs = regression_cost(predicted, "y", "prediction", ["method", "split"])
    scored = predicted.join(broadcast(costs), ["method", "split"])
    tables = {
        "predictions": scored.select(
            *predicted.columns, col("cost").alias("split_cost")
        ),
        "descent": small_table(
            spark, history, "step int, slope double, intercept double, cost double"
        ),
    }
    return publish_report(spark, output, tables)


def housing_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's predictions from both fits, with each fit's training and test cost."""
    return run_gradient_descent(spark, folder)["predictions"]
