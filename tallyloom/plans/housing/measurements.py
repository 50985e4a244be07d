"""Run classification, regression and clustering on any headerless CSV file of measurements."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyloom.functions.columns import unique_column_names
from tallyloom.operators.clustering import kmeans_cluster
from tallyloom.operators.neighbours import knn_classify, knn_regress
from tallyloom.operators.regression import linear_regression
from tallyloom.operators.relational import union_results
from tallyloom.operators.trees import tree_classify, tree_regress
from tallyloom.runtime import run_in_parallel, materialize_table
from tallyloom.sources.delimited import read_headerless_csv, csv_sink
from tallyloom.sources.reports import Tables, publish_report

# Maps each model name to its operator and the column role it requires.
MODELS = {
    "tree_classify": (
        partial(tree_classify, id_col="id", label="label", max_depth=4),
        "label",
    ),
    "knn_classify": (partial(knn_classify, id_col="id", label="label"), "label"),
    "tree_regress": (
        partial(tree_regress, id_col="id", target="target", max_depth=5),
        "target",
    ),
    "knn_regress": (partial(knn_regress, id_col="id", target="target"), "target"),
    "linear_regress": (partial(linear_regression, target="target"), "target"),
    "kmeans_clusters": (partial(kmeans_cluster, id_col="id", k=5), "id"),
}


def run_measurement_models(
    spark: SparkSession,
    measurements_csv: str,
    columns: Sequence[str],
    id_column: str,
    features: Sequence[str],
    label: str | None = None,
    target: str | None = None,
    models: Sequence[str] = tuple(MODELS),
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Fit ``models`` to a file with the given ``columns``, and score every row with each model.

    Classifiers predict ``label`` and regressors predict ``target``. All models use the unscaled
    ``features``. IDs must be unique; they are compared numerically if all are integers, and as
    strings otherwise.

    Each model's output is written under its name as CSV with a header: the unchanged input
    columns, followed by its result columns. The ``results`` table unions all model outputs, with
    the leaf or cluster as ``segment`` and ``prediction`` cast to string.
    """
    feature_cols = [f"feature_{i}" for i in range(len(features))]
    roles = {
        "id": id_column,
        "label": label,
        "target": target,
        **dict(zip(feature_cols, features)),
    }
    roles = {role: name for role, name in roles.items() if name is not None}
    if unknown := [*(set(roles.values()) - set(columns)), *(set(models) - set(MODELS))]:
        raise ValueError(f"No such columns or models: {', '.join(sorted(unknown))}")
    if missing_roles := {MODELS[model][1] for model in models} - set(roles):
        raise ValueError(
            f"The chosen models need a {' and a '.join(sorted(missing_roles))}"
        )
    # Use positional and role names internally so user columns cannot collide with model columns.
    fields = [f"field_{position}" for position in range(len(columns))]
    schema = ", ".join(f"{field} string" for field in fields)
    raw = materialize_table(
        read_headerless_csv(spark, measurements_csv, schema, multiline=multiline)
    )
    source_cols = {
        role: F.col(fields[list(columns).index(name)]) for role, name in roles.items()
    }
    types = {"id": _infer_id_type(raw, source_cols["id"]), "label": "string"}
    # The models scan the data many times, so cast once and materialize the result.
    typed_cols = {
        role: col.try_cast(types.get(role, "double"))
        for role, col in source_cols.items()
    }
    typed_df = materialize_table(raw.withColumns(typed_cols))

    def score(model: str) -> DataFrame:
        return materialize_table(MODELS[model][0](typed_df, features=feature_cols))

    def restore_column_names(scored: DataFrame) -> DataFrame:
        export_df = scored.drop(*roles)
        return export_df.toDF(
            *unique_column_names([*columns, *export_df.columns[len(columns) :]])
        )

    scored = dict(zip(models, run_in_parallel(spark, score, models)))
    results = union_results(
        {m: _select_model_outputs(df, types["id"]) for m, df in scored.items()}, "model"
    )
    exports = {
        model: partial(csv_sink, restore_column_names(df))
        for model, df in scored.items()
    }
    return publish_report(spark, output, {"results": results}, exports)


def _infer_id_type(raw: DataFrame, id_col: Column) -> str:
    all_integers = raw.filter(
        ~id_col.try_cast("bigint").cast("string").eqNullSafe(id_col)
    ).isEmpty()
    return "bigint" if all_integers else "string"


def _select_model_outputs(scored: DataFrame, id_type: str) -> DataFrame:
    def coalesce_existing(names: Sequence[str], dtype: str) -> Column:
        existing_cols = [F.col(name) for name in names if name in scored.columns]
        return coalesce(*existing_cols, lit(None)).cast(dtype)

    return scored.select(
        "id",
        coalesce_existing(["leaf", "cluster"], "int").alias("segment"),
        coalesce_existing(["neighbour_ids"], f"array<{id_type}>").alias(
            "neighbour_ids"
        ),
        coalesce_existing(["prediction"], "string").alias("prediction"),
    )
