"""Telco account churn: recoding, exploratory analysis and interpretable models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, exp, greatest, lit, log1p

from tallyloom.functions.numeric import map_values, row_total
from tallyloom.operators.classifiers import (
    GaussianNaiveBayes,
    Logistic,
    fit_classifier,
    with_prediction,
)
from tallyloom.operators.cleaning import coerce_numeric, drop_incomplete, recode
from tallyloom.operators.evaluation import classification_report
from tallyloom.operators.features import feature_vector, one_hot_encode
from tallyloom.operators.inference import correlation_matrix
from tallyloom.operators.profiling import crosstab, describe, distinct_values
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.relational import to_long, union_results
from tallyloom.operators.splits import (
    DEFAULT_SEED,
    random_split,
    sample_rows,
    repartition_for_training,
)
from tallyloom.operators.trees import Tree, fit_tree, predict_leaf_means, tree_rules
from tallyloom.runtime import run_in_parallel, materialize
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

ACCOUNT_SCHEMA = """account_id bigint, gender string, senior_citizen int, partner string,
    dependents string, tenure int, phone_service string, multiple_lines string,
    internet_service string, online_security string, online_backup string,
    device_protection string, tech_support string, streaming_tv string, streaming_movies string,
    paperless_billing string, monthly_charges double, total_charges string, churn string"""
ID = "account_id"
LABEL = "churn"

INTERNET_EXTRAS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
# Mappings from the export's categorical values to numeric codes.
YES_NO = {"No": 0, "Yes": 1}
CATEGORY_CODES = {
    "gender": {"Female": 0, "Male": 1},
    **dict.fromkeys(
        ("partner", "dependents", "phone_service", "paperless_billing", LABEL), YES_NO
    ),
    "multiple_lines": YES_NO | {"No phone service": 0},
    **dict.fromkeys(INTERNET_EXTRAS, YES_NO | {"No internet service": 0}),
}
INTERNET_INDICATORS = {
    "internet_dsl": ("internet_service", "DSL"),
    "internet_fiber": ("internet_service", "Fiber optic"),
    "internet_none": ("internet_service", "No"),
}
RECODED_COLUMNS = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    *INTERNET_EXTRAS,
    "paperless_billing",
    *INTERNET_INDICATORS,
    "monthly_charges",
    "total_charges",
    LABEL,
)
# Columns cross-tabulated against churn.
ATTRIBUTES = (
    "gender",
    "senior_citizen",
    "partner",
    "phone_service",
    "multiple_lines",
    *INTERNET_EXTRAS,
    "paperless_billing",
)
NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
# Model input columns.
FEATURES = (
    "senior_citizen",
    "partner",
    "phone_service",
    "device_protection",
    "online_security",
    "online_backup",
    "tech_support",
    "paperless_billing",
    *NUMERIC_COLUMNS,
)
TREE_DEPTH = 3


def recode_accounts(raw: DataFrame) -> DataFrame:
    """Encode accounts as numeric rows and deduplicate them; unmapped values become null."""
    encoded = one_hot_encode(
        recode(coerce_numeric(raw, ["total_charges"]), CATEGORY_CODES),
        INTERNET_INDICATORS,
    )
    return encoded.select(ID, *RECODED_COLUMNS).distinct()


def telco_recode_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Load and recode the accounts, dropping rows with missing values."""
    return drop_incomplete(recode_accounts(load_table(spark, folder, "telco_accounts")))


def _with_features(accounts: DataFrame) -> DataFrame:
    return accounts.withColumns(
        {"features": feature_vector(FEATURES), "label": col(LABEL)}
    )


def _build_churn_crosstabs(accounts: DataFrame) -> DataFrame:
    return crosstab(
        to_long(accounts, ATTRIBUTES, [LABEL], "attribute"),
        "value",
        LABEL,
        ["attribute"],
    )


def _extract_churn_rules(train: DataFrame, tree: Tree) -> DataFrame:
    return tree_rules(train, tree, LABEL).withColumnsRenamed(
        {"rows": "accounts", "positives": "churned"}
    )


def telco_churn_crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate churn against each attribute, with cell, row and column percentages."""
    return _build_churn_crosstabs(telco_recode_clean(spark, folder))


def telco_answer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts per raw categorical value and flag whether the value has a numeric code."""
    accounts = (
        load_table(spark, folder, "telco_accounts")
        .select(ID, *CATEGORY_CODES)
        .distinct()
    )
    known_values = map_values(
        "column_name", {name: list(codes) for name, codes in CATEGORY_CODES.items()}
    )
    is_coded = array_contains(known_values, col("value")).eqNullSafe(True)
    return distinct_values(accounts, list(CATEGORY_CODES)).withColumn(
        "is_coded", is_coded
    )


def telco_random_sample(
    spark: SparkSession, folder: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a uniform random sample of raw accounts for inspection."""
    output_cols = [ID, "tenure", "total_charges", LABEL]
    accounts = (
        load_table(spark, folder, "telco_accounts").select(output_cols).distinct()
    )
    population = accounts.select(count("*")).scalar().alias("population")
    return sample_rows(accounts, ID, size, seed).select(
        "draw", population, *output_cols
    )


def telco_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a shallow decision tree to churn and return one rule per leaf."""
    accounts = materialize(telco_recode_clean(spark, folder))
    return _extract_churn_rules(
        accounts, fit_tree(accounts, ID, FEATURES, LABEL, TREE_DEPTH)
    )


def telco_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn probabilities with Gaussian naive Bayes; empty if the data has no variance."""
    accounts = _with_features(materialize(telco_recode_clean(spark, folder)))
    classifier = fit_classifier(accounts, GaussianNaiveBayes())
    scored = classifier.score(accounts).select(ID, LABEL, "probability", "prediction")
    return scored.filter(lit(classifier.model is not None))


def telco_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return L2-regularized logistic coefficients and the objective; empty with only one class."""
    accounts = _with_features(
        repartition_for_training(telco_recode_clean(spark, folder), [ID])
    )
    weights, intercept = fit_classifier(accounts, Logistic()).linear_terms(
        len(FEATURES)
    )
    logit = (
        row_total(col(name) * weight for name, weight in zip(FEATURES, weights))
        + intercept
    )
    loss = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - col(LABEL) * logit
    fit_stats = accounts.select(
        (F.sum(loss) + sum(weight * weight for weight in weights) / 2).alias(
            "objective"
        ),
        count("*").alias("n"),
        (F.min(LABEL) < F.max(LABEL)).alias("both_classes"),
    )
    terms = {
        name: lit(value)
        for name, value in zip((*FEATURES, "intercept"), (*weights, intercept))
    }
    unpivoted = to_long(
        fit_stats.filter("both_classes"), terms, ["objective", "n"], name="term"
    )
    return unpivoted.select("term", col("value").alias("coefficient"), "objective", "n")


def run_churn_models(
    spark: SparkSession,
    accounts_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Clean and profile the export, then train and evaluate decision tree and logistic models."""
    raw = read_delimited(spark, accounts_csv, ACCOUNT_SCHEMA, multiline=multiline)
    recoded = materialize(recode_accounts(raw))
    complete = drop_incomplete(recoded)
    accounts = _with_features(
        repartition_for_training(random_split(complete, ID, test_fraction=0.3), [ID])
    )
    train = accounts.filter(col("split") == "train")
    fit_tasks = [
        lambda: fit_tree(train, ID, FEATURES, LABEL, TREE_DEPTH),
        lambda: fit_classifier(train, Logistic()),
    ]
    tree, logistic = run_in_parallel(spark, lambda task: task(), fit_tasks)
    tree_scores = predict_leaf_means(accounts, train, tree, LABEL).withColumnRenamed(
        "prediction", "probability"
    )
    scored = {
        "tree": with_prediction(tree_scores.drop("leaf")),
        "logistic": logistic.score(accounts),
    }
    predictions = materialize(
        union_results(scored, "model").select(
            "model", ID, "split", LABEL, "probability", "prediction"
        )
    )
    test_predictions = predictions.filter(col("split") == "test")
    stages = union_results({"recoded": recoded, "complete": complete}, "stage")
    measures = to_long(complete, NUMERIC_COLUMNS, [LABEL], name="measure")
    tables = {
        "predictions": predictions,
        "statistics": lambda: describe(stages, RECODED_COLUMNS, ["stage"]),
        "correlations": correlation_matrix(complete, RECODED_COLUMNS),
        "churn_counts": lambda: _build_churn_crosstabs(complete),
        "amount_boxes": lambda: box_stats(measures, "value", [LABEL, "measure"]),
        "tree_rules": _extract_churn_rules(train, tree),
        "test_report": classification_report(
            test_predictions, LABEL, "prediction", [0, 1], ["model"]
        ),
    }
    return publish_report(spark, output, tables)
