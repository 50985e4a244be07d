"""End-to-end tests for jobs and for queries without reference SQL, based on output invariants."""

import math
import re
import shutil
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import onnxruntime
import pytest

from tallyloom.cli import main
from tallyloom.functions.stemming import stem
from tallyloom.plans.cases import forecasts
from tallyloom.plans.cases.reports import run_national_report
from tallyloom.plans.churn import accounts
from tallyloom.plans.churn import sql as churn_sql
from tallyloom.plans.employment import sql as employment_sql
from tallyloom.plans.employment import studies
from tallyloom.plans.housing import models as housing
from tallyloom.plans.reviews import wording
from tallyloom.plans.sql_parts import STOP_WORDS
from tallyloom.sources.reports import get_latest_report_path
from tests.support import collect_dicts, run_duckdb_sql, collect_tuples


def _group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_arima_report_has_widening_intervals_and_diagnostics(spark, odd_dir):
    report = forecasts.run_arima_forecast(spark, odd_dir)
    rows_by_state = _group_rows(
        collect_dicts(report["forecasts"], "report_date"), "state_name"
    )
    assert "one week" not in rows_by_state
    assert {
        (day["forecast"], day["lower"], day["meets_target"])
        for day in rows_by_state["constant"]
    } == {(5, 5, True)}
    for days in rows_by_state.values():
        actual, forecast, lower, upper = (
            np.array([day[name] for day in days])
            for name in ("actual", "forecast", "lower", "upper")
        )
        assert upper - forecast == pytest.approx(forecast - lower)
        assert (np.diff(upper - lower) > -1e-9).all()
        assert days[0]["rmse"] == pytest.approx(
            math.sqrt(np.mean((actual - forecast) ** 2))
        )
    bin_counts = collect_tuples(report["residual_histogram"], "frequency")
    assert len(bin_counts) == 40 * len(rows_by_state)
    assert (
        sum(count for (count,) in bin_counts)
        == report["residuals"].count()
        == report["residual_quantiles"].count()
    )
    assert {lag for (lag,) in collect_tuples(report["ljung_box"], "lag")} == {
        7,
        14,
        21,
        28,
        35,
    }


def test_national_report_skips_decomposition_for_short_series(spark, tmp_path, caplog):
    lines = [
        "2021-12-31,a,9",
        "2022-01-01,a,0",
        "2022-01-04,a,5",
        "2022-01-04,,3",
        "someday,a,7",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["report_date,state_name,cases_new", *lines])
    )
    report = run_national_report(spark, str(tmp_path / "in.csv"))
    summary = collect_tuples(
        report["summary"], "day_count", "filled_days", "zero_percent", "high_days"
    )
    assert summary == [(4, 2, 75.0, 1)]
    assert report["histogram"].count() == 50
    assert report["decomposition"].isEmpty()
    assert "under 14 days" in caplog.text


def test_wellbeing_study_compares_on_site_with_remote(spark, odd_dir):
    report = studies.run_wellbeing_study(spark, odd_dir)
    rows_by_type = _group_rows(
        run_duckdb_sql(f"WITH {employment_sql.STAGES_CTE} FROM deduplicated", odd_dir),
        "employment_type",
    )
    on_site, remote = (
        np.array([row["well_being_score"] for row in rows_by_type[t]])
        for t in ("On-site", "Remote")
    )
    _, welch = collect_dicts(report["t_tests"], "method")
    std_error = math.sqrt(
        on_site.var(ddof=1) / len(on_site) + remote.var(ddof=1) / len(remote)
    )
    assert (welch["n_onsite"], welch["n_remote"]) == (len(on_site), len(remote))
    assert welch["t_value"] == pytest.approx(
        (on_site.mean() - remote.mean()) / std_error
    )
    assert (
        collect_tuples(report["exact_test"], "n")
        == collect_tuples(report["chi_square"], "n")
        == [(len(on_site) + len(remote),)]
    )


def test_bag_of_words_counts_stems_per_review(spark, odd_dir):
    words = run_duckdb_sql(
        f"""SELECT review_id, lower(word) AS word FROM drug_reviews,
            unnest(regexp_extract_all(review, '[A-Za-z]+')) words(word)
            WHERE lower(word) NOT IN {STOP_WORDS}""",
        odd_dir,
    )
    stem_counts = Counter(
        (row["review_id"], stem(row["word"]))
        for row in words
        if len(stem(row["word"])) > 1
    )
    vocabulary = sorted({term for _, term in stem_counts})
    expected = sorted(
        (review_id, term, vocabulary.index(term), count)
        for (review_id, term), count in stem_counts.items()
    )
    assert collect_tuples(wording.review_bag_of_words(spark, odd_dir)) == expected


def test_logistic_coefficients_match_l2_regularised_optimum(spark, odd_dir):
    rows = run_duckdb_sql(churn_sql.TELCO_RECODE_CLEAN, odd_dir)
    design = np.array([[*(row[name] for name in accounts.FEATURES), 1] for row in rows])
    labels = np.array([row["churn"] for row in rows])
    penalty = np.r_[np.ones(11), 0]
    weights = np.zeros(12)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty * weights
        )
    rows_by_term = {
        row["term"]: row
        for row in collect_dicts(accounts.telco_logistic_coefficients(spark, odd_dir))
    }
    assert [
        rows_by_term[term]["coefficient"] for term in (*accounts.FEATURES, "intercept")
    ] == pytest.approx(weights, abs=2e-5)
    loss = np.logaddexp(0, design @ weights).sum() - labels @ design @ weights
    assert rows_by_term["intercept"]["objective"] == pytest.approx(
        loss + penalty @ weights**2 / 2
    )


def test_tree_rule_counts_match_filtered_accounts(spark, odd_dir):
    rules = collect_dicts(accounts.telco_tree_rules(spark, odd_dir))
    assert 1 < len(rules) <= 8
    for rule in rules:
        matching_rows = run_duckdb_sql(
            f"FROM ({churn_sql.TELCO_RECODE_CLEAN}) WHERE {' AND '.join(rule['conditions'])}",
            odd_dir,
        )
        assert (rule["accounts"], rule["churned"]) == (
            len(matching_rows),
            sum(row["churn"] for row in matching_rows),
        )


def test_gradient_descent_converges_to_least_squares_fit(spark, odd_dir):
    report = housing.run_gradient_descent(spark, odd_dir)
    rows_by_method = _group_rows(collect_dicts(report["predictions"]), "method")
    for method, tolerance in [("least_squares", 1e-9), ("descent", 0.1)]:
        train = _group_rows(rows_by_method[method], "split")["train"]
        x, y, fitted = (
            np.array([row[name] for row in train]) for name in ("x", "y", "prediction")
        )
        assert len(rows_by_method[method]) - len(train) == math.ceil(
            len(rows_by_method[method]) / 5
        )
        assert (x.mean(), x.std()) == pytest.approx((0, 1))
        assert (train[0]["slope"], train[0]["intercept"]) == pytest.approx(
            np.polyfit(x, y, 1), abs=tolerance
        )
        assert train[0]["split_cost"] == pytest.approx(np.mean((fitted - y) ** 2))
    assert report["descent"].count() == rows_by_method["descent"][0]["steps"] + 1


def _lloyd_cost(vectors, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(vectors, axis=0), 5, replace=False
    )
    for _ in range(40):
        squared_distances = (
            (vectors**2).sum(axis=1)
            - 2 * centroids @ vectors.T
            + np.c_[(centroids**2).sum(axis=1)]
        )
        assignments = squared_distances.argmin(axis=0)
        centroids = np.array(
            [vectors[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
    return squared_distances.min(axis=0).sum()


def test_review_embeddings_mean_pool_non_stop_words(spark, odd_dir):
    word_vectors = {
        w["word"]: w["word_vector"]
        for w in run_duckdb_sql("FROM word_list WHERE NOT is_stop", odd_dir)
    }
    texts = {
        r["review_id"]: r["review"] or ""
        for r in run_duckdb_sql("FROM drug_reviews", odd_dir)
    }
    rows = collect_dicts(wording.review_embeddings(spark, odd_dir))
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall("[a-z]+", texts[row["review_id"]].lower())
        pooled_vectors = [word_vectors[word] for word in words if word in word_vectors]
        assert row["pooled_words"] == len(pooled_vectors)
        if pooled_vectors:
            total = np.sum(pooled_vectors, axis=0)
            assert row["embedding"] == pytest.approx(
                total / np.linalg.norm(total), abs=1e-6
            )


def test_lstm_rmse_stays_near_random_walk_baseline_without_clipping(spark, data_dir):
    input_dir = str(Path(data_dir).with_name("sf0.01"))
    baseline_rmse = dict(
        collect_tuples(
            forecasts.case_random_walk_backtest(spark, input_dir), "state_name", "rmse"
        )
    )
    lstm_rmse = dict(
        collect_tuples(
            forecasts.case_lstm_forecast(spark, input_dir), "state_name", "lstm_rmse"
        )
    )
    assert (
        np.median(
            [
                rmse / baseline_rmse[s]
                for s, rmse in lstm_rmse.items()
                if baseline_rmse[s]
            ]
        )
        < 1.1
    )


def test_cli_runs_jobs_and_queries(spark, data_dir, tmp_path):
    (tmp_path / "blocks.csv").write_text(
        "".join(f"{n},{n},{n * n},,,,,,{n % 2},{3 * n},bay\n" for n in range(6))
    )
    main(
        [
            "run_linear_regress",
            "--blocks-csv",
            str(tmp_path / "blocks.csv"),
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    scored_df = spark.read.csv(
        f"{get_latest_report_path(spark, str(tmp_path))}/scored",
        header=True,
        inferSchema=True,
    )
    assert "ocean_proximity" not in scored_df.columns
    assert [
        value for (value,) in collect_tuples(scored_df, "prediction")
    ] == pytest.approx(range(0, 18, 3), abs=1e-9)

    sample_path = str(tmp_path / "sample")
    main(
        [
            "telco_random_sample",
            "--folder",
            data_dir,
            "--size",
            "3",
            "--save-to",
            sample_path,
        ],
        spark,
    )
    assert collect_tuples(spark.read.parquet(sample_path), "draw") == [(1,), (2,), (3,)]
