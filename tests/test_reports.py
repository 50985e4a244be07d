"""Check that file-based jobs publish all tables, read large files in parallel and never truncate."""

import csv
import sqlite3
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators.features import Encoding
from tallyloom.operators.profiling import pivot_mean
from tallyloom.plans.baskets.rules import run_indicator_rules, run_list_rules
from tallyloom.plans.cases.forecasts import run_national_forecast
from tallyloom.plans.cases.reports import run_hotspot_report
from tallyloom.plans.churn.accounts import run_churn_models
from tallyloom.plans.employment import merge, studies
from tallyloom.plans.housing import models as housing
from tallyloom.plans.housing.measurements import MODELS, run_measurement_models
from tallyloom.plans.reviews.classify import run_text_classify
from tallyloom.plans.reviews.sentiment import run_sentiment_report
from tallyloom.plans.words import load_word_list
from tallyloom.sources.delimited import csv_sink
from tallyloom.sources.reports import get_latest_report_path
from tallyloom.sources.tables import load_table
from tests.support import collect_dicts, collect_tuples, write_table


@pytest.fixture
def as_csv(spark, data_dir, tmp_path):
    def export_table(name):
        separator = ";" if name == "page_posts" else ","
        has_header = name != "housing_blocks"
        csv_sink(
            load_table(spark, data_dir, name),
            f"{tmp_path}/{name}",
            has_header,
            separator,
        )
        return f"{tmp_path}/{name}"

    return export_table


def _get_non_empty_table_names(report):
    return {name for name, df in report.items() if not df.isEmpty()}


def test_sentiment_and_hours_reports_publish_all_tables(spark, as_csv, data_dir):
    sentiment_report = run_sentiment_report(
        spark, as_csv("drug_reviews"), load_word_list(spark, data_dir)
    )
    assert (
        _get_non_empty_table_names(sentiment_report)
        == set(sentiment_report)
        > {"lowest_agreeing"}
    )
    hours_report = studies.run_hours_study(spark, data_dir)
    assert _get_non_empty_table_names(hours_report) == {
        "regression",
        "rows",
        "efficiency_boxes",
        "anova",
        "pairs",
    }


def test_text_classifiers_publish_test_metrics(spark, data_dir, tmp_path):
    lines = [
        f"{n}\t{['awful rash', 'great relief'][n % 2]}\t{1 + 8 * (n % 2)}"
        for n in range(40)
    ]
    (tmp_path / "in.tsv").write_text("\n".join(["review_id\treview\trating", *lines]))
    report = run_text_classify(
        spark, str(tmp_path / "in.tsv"), load_word_list(spark, data_dir)
    )
    assert _get_non_empty_table_names(report) == {
        "predictions",
        "vocabulary",
        "test_confusion",
        "test_report",
    }
    assert (
        collect_tuples(report["test_confusion"], "test_rows", "accuracy")
        == [(12, 1)] * 3
    )


@pytest.mark.parametrize(
    ("job", "added"),
    [
        (housing.run_tree_classify, ["leaf", "prediction"]),
        (housing.run_tree_regress, ["leaf", "prediction"]),
        (housing.run_knn_classify, ["neighbour_ids", "prediction"]),
        (housing.run_knn_regress, ["neighbour_ids", "prediction"]),
        (housing.run_kmeans_clusters, ["cluster", "cluster_name", "distance"]),
    ],
)
def test_housing_jobs_write_all_rows_with_result_columns(
    spark, as_csv, data_dir, tmp_path, job, added
):
    job(spark, as_csv("housing_blocks"), f"{tmp_path}/out")
    scored_df = spark.read.csv(
        f"{get_latest_report_path(spark, f'{tmp_path}/out')}/scored", header=True
    )
    blocks_df = load_table(spark, data_dir, "housing_blocks")
    assert (scored_df.columns, scored_df.count()) == (
        blocks_df.columns + added,
        blocks_df.count(),
    )


def test_indicator_rules_are_published_with_itemsets(spark, tmp_path):
    (tmp_path / "in.csv").write_text("tea,milk\n1,1\n0,true\n0,0\n")
    report = run_indicator_rules(spark, str(tmp_path / "in.csv"))
    assert collect_tuples(report["rules"], "antecedent", "consequent") == [
        (["tea"], ["milk"])
    ]
    assert report["itemsets"].count() == 3


def test_hotspot_report_counts_duplicates_and_nulls(spark, tmp_path):
    lines = [
        "2021-12-31,a,9",
        "2022-01-03,a,4",
        "2022-01-03,a,4",
        "2022-01-17,a,1",
        "2022-01-04,b,",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["report_date,state_name,cases_new", *lines])
    )
    report = run_hotspot_report(spark, str(tmp_path / "in.csv"))
    assert collect_tuples(report["state_by_week"]) == [
        ("a", 8, 0, 1),
        ("b", 0, None, None),
    ]
    assert collect_tuples(report["state_averages"]) == [("a", 3, 1), ("b", 0, 2)]
    assert collect_tuples(report["coverage"], "reports", "null_counts") == [(4, 1)]
    assert collect_tuples(report["daily_statistics"], "n", "mean", "median") == [
        (3, 3, 4)
    ]
    assert collect_tuples(report["weekly_statistics"], "n", "maximum") == [(4, 8)]
    assert collect_tuples(report["weekly_boxes"], "state_name", "median") == [
        ("a", 1),
        ("b", 0),
    ]
    assert report["hotspots"].count() == 4


def test_national_forecast_covers_all_days_and_publishes_diagnostics(spark, as_csv):
    report = run_national_forecast(spark, as_csv("case_counts"))
    expected_tables = """days forecasts errors models stationarity autocorrelation orders_tried residuals
        coefficient_tests residual_histogram residual_density residual_quantiles ljung_box"""
    assert _get_non_empty_table_names(report) == set(expected_tables.split())
    days = collect_dicts(report["days"], "report_date")
    train = days[: int(0.7 * len(days))]
    test = days[int(0.7 * len(days)) :]
    errors = np.array([day["actual"] - day["forecast"] for day in test])
    assert {(day["split"], day["forecast"]) for day in train} == {("train", None)}
    assert {(day["split"], day["residual"]) for day in test} == {("test", None)}
    assert sum(day["residual"] is None for day in train) == days[0]["p"] + days[0]["d"]
    assert [day["mse"] for day in days] == pytest.approx(
        [np.mean(errors**2)] * len(days)
    )


def test_high_cardinality_pivots_and_encodings_keep_all_categories(spark, tmp_path):
    baskets = [(n, ["milk", f"product {n:04d}"]) for n in range(2100)]
    input_dir = write_table(
        tmp_path, "baskets", baskets, "basket_id long, item_list array<string>"
    )
    assert len(run_list_rules(spark, input_dir)["indicators"].columns) == 2102
    long_df = spark.range(2100).withColumns(
        {"key": lit("a"), "code": col("id").cast("string")}
    )
    assert len(pivot_mean(long_df, ["key"], "id", "id").columns) == 2101
    vector = (
        Encoding.fit(long_df, ["id"], ["code"])
        .transform(long_df)
        .filter("id = 7")
        .first()
        .features
    )
    assert (vector.size, vector.numNonzeros()) == (2100, 2)


def test_measurement_models_accept_arbitrary_column_names(spark, tmp_path):
    lines = [f"{'ab'[n >= 20]},{n},{n},{n % 3},{2 * n + 1}" for n in range(40)] + [
        "a,40,NaN,0,1"
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    columns = ["prediction", "no.", "x y", "label", "id"]
    job_args = spark, str(tmp_path / "in.csv"), columns, "no.", ["x y", "label"]
    report = run_measurement_models(
        *job_args, "prediction", "id", output=str(tmp_path / "out")
    )

    rows = {(row["model"], row["id"]): row for row in collect_dicts(report["results"])}
    assert len(rows) == 6 * 41
    assert [rows["tree_classify", n]["prediction"] for n in (19, 20)] == ["a", "b"]
    assert rows["knn_classify", 10]["neighbour_ids"] == [10, 9, 11, 8, 12]
    assert float(rows["knn_regress", 10]["prediction"]) == 21
    assert float(rows["linear_regress", 30]["prediction"]) == pytest.approx(61)
    assert {rows["kmeans_clusters", n]["segment"] for n in range(40)} == set(range(5))
    assert {
        value for model in MODELS for value in list(rows[model, 40].values())[2:]
    } == {None}
    part_file = next(
        Path(get_latest_report_path(spark, str(tmp_path / "out")), "tree_regress").glob(
            "*.csv"
        )
    )
    assert next(csv.reader(part_file.read_text().splitlines())) == [
        *columns,
        "leaf",
        "prediction#2",
    ]

    with pytest.raises(ValueError, match="need a target"):
        run_measurement_models(*job_args, label="prediction")
    with pytest.raises(ValueError, match="5 columns, but 4"):
        run_measurement_models(
            *job_args[:2], columns[1:], *job_args[3:], models=["kmeans_clusters"]
        )
