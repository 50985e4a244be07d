"""Test how employment type and weekly hours relate to well-being and productivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.numeric import BinRange, bin_ranges
from tallyloom.functions.text import blank_to_null
from tallyloom.operators.fisher import MAX_ENUMERATED_TABLES, fisher_exact
from tallyloom.operators.inference import (
    anova_oneway,
    chi_square,
    correlation_test,
    simple_regression,
    t_test,
    tukey_hsd,
)
from tallyloom.operators.profiling import crosstab, frequency_table, rollup_mean
from tallyloom.operators.quantiles import box_stats
from tallyloom.operators.relational import to_long
from tallyloom.plans.employment.merge import (
    SURVEY_MEASURES,
    ON_SITE,
    REMOTE,
    load_cleaning_stages,
)
from tallyloom.runtime import materialize
from tallyloom.sources.delimited import read_csv_infer_schema
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

# Labelled bins for well-being scores and weekly hours.
WELL_BEING_BANDS = (
    BinRange("Bad", high=25),
    BinRange("Below_Average", 26, 50),
    BinRange("Above_Average", 51, 75),
    BinRange("Good", 76, 100),
)
DEFAULT_BAND_LABEL = "Insufficient_Data"
HOURS_BANDS = (
    BinRange("Short", high=30),
    BinRange("Medium", 31, 40),
    BinRange("Long", low=41),
)

EMPLOYMENT_TYPE = "employment_type"
WELL_BEING_STATUS = "well_being_status"
EFFICIENCY = "productivity_per_hour"
HOURS, PRODUCTIVITY, WELL_BEING = SURVEY_MEASURES
QUANTILE_METHODS = ("averaged",)


def _load_with_well_being_status(spark: SparkSession, folder: str) -> DataFrame:
    df = load_cleaning_stages(spark, folder)["deduplicated"]
    return df.withColumn(
        WELL_BEING_STATUS, bin_ranges(WELL_BEING, WELL_BEING_BANDS, DEFAULT_BAND_LABEL)
    )


def _load_with_hours_category(spark: SparkSession, folder: str) -> DataFrame:
    df = load_cleaning_stages(spark, folder)["deduplicated"].dropna(subset=EFFICIENCY)
    return df.withColumn("category", bin_ranges(HOURS, HOURS_BANDS))


def _drop_missing_employment_type(survey: DataFrame) -> DataFrame:
    return survey.withColumn(EMPLOYMENT_TYPE, blank_to_null(EMPLOYMENT_TYPE)).dropna(
        subset=EMPLOYMENT_TYPE
    )


def run_wellbeing_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> Tables:
    """Compare raw and binned well-being scores between on-site and remote work."""
    df = materialize(_load_with_well_being_status(spark, folder))
    overall = df.withColumn("scope", lit("all"))
    renames = {
        "n_a": "n_onsite",
        "n_b": "n_remote",
        "mean_a": "mean_onsite",
        "mean_b": "mean_remote",
    }
    tables = {
        "t_tests": t_test(
            df, EMPLOYMENT_TYPE, WELL_BEING, (ON_SITE, REMOTE)
        ).withColumnsRenamed(renames),
        "rows": df,
        "status_counts": lambda: frequency_table(df, [WELL_BEING_STATUS]),
        "score_boxes": lambda: box_stats(
            df, WELL_BEING, [EMPLOYMENT_TYPE], QUANTILE_METHODS
        ),
        "type_by_status": lambda: crosstab(df, EMPLOYMENT_TYPE, WELL_BEING_STATUS),
        "chi_square": lambda: chi_square(
            overall, EMPLOYMENT_TYPE, WELL_BEING_STATUS, ["scope"]
        ),
        "exact_test": lambda: fisher_exact(
            overall, EMPLOYMENT_TYPE, WELL_BEING_STATUS, ["scope"]
        ),
    }
    return publish_report(spark, output, tables)


def wellbeing_ttest_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run two-sample t-tests of well-being for on-site versus remote work."""
    return run_wellbeing_study(spark, folder)["t_tests"]


def wellbeing_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether well-being status is independent of employment type in each industry."""
    return chi_square(
        _load_with_well_being_status(spark, folder),
        EMPLOYMENT_TYPE,
        WELL_BEING_STATUS,
        ["industry"],
    )


def wellbeing_fisher_exact(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_enumerated: int = MAX_ENUMERATED_TABLES,
) -> DataFrame:
    """Run Fisher's exact test of employment type against well-being status for each company.

    The published table also includes the ``method`` used to compute each p-value.
    """
    tests = fisher_exact(
        _load_with_well_being_status(spark, folder),
        EMPLOYMENT_TYPE,
        WELL_BEING_STATUS,
        ["comp_name"],
        max_enumerated,
    )
    published = publish_report(
        spark, output, {"tests": tests.withColumnRenamed("columns", "statuses")}
    )
    return published["tests"].drop("method")


def run_hours_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> Tables:
    """Regress productivity per hour on weekly hours and compare it across hours categories."""
    df = materialize(_load_with_hours_category(spark, folder))
    tables = {
        "regression": simple_regression(df, HOURS, EFFICIENCY),
        "rows": df,
        "efficiency_boxes": lambda: box_stats(
            df, EFFICIENCY, ["category"], QUANTILE_METHODS
        ),
        "anova": lambda: anova_oneway(df, "category", EFFICIENCY),
        "pairs": lambda: tukey_hsd(df, "category", EFFICIENCY),
    }
    return publish_report(spark, output, tables)


def hours_efficiency_study(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of productivity per hour on weekly hours."""
    return run_hours_study(spark, folder)["regression"]


def hours_tukey_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare productivity per hour between short, medium and long weeks with Tukey's HSD."""
    return tukey_hsd(_load_with_hours_category(spark, folder), "category", EFFICIENCY)


def run_productivity_study(
    spark: SparkSession,
    survey_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Test whether productivity and well-being differ by employment type in the raw survey."""
    raw = read_csv_infer_schema(spark, survey_csv, multiline=multiline)
    measure_cols = [
        col(name).try_cast("double").alias(name) for name in SURVEY_MEASURES
    ]
    survey = materialize(
        raw.select(
            col(EMPLOYMENT_TYPE).cast("string").alias(EMPLOYMENT_TYPE), *measure_cols
        )
    )
    valid_df = _drop_missing_employment_type(survey)
    scores = to_long(
        valid_df, [PRODUCTIVITY, WELL_BEING], [EMPLOYMENT_TYPE], name="measure"
    )
    tables = {
        "anova": lambda: anova_oneway(scores, EMPLOYMENT_TYPE, "value", ["measure"]),
        "mean_productivity": rollup_mean(
            valid_df, EMPLOYMENT_TYPE, {"avg_productivity": PRODUCTIVITY}
        ),
        "productivity_boxes": lambda: box_stats(
            valid_df, PRODUCTIVITY, [EMPLOYMENT_TYPE], QUANTILE_METHODS
        ),
        "correlations": correlation_test(survey, SURVEY_MEASURES),
    }
    return publish_report(spark, output, tables)


def survey_rollup_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of each survey measure per employment type, with a grand-total row."""
    means = {
        "avg_productivity": PRODUCTIVITY,
        "avg_well_being": WELL_BEING,
        "avg_hours": HOURS,
    }
    survey = _drop_missing_employment_type(load_table(spark, folder, "work_survey"))
    return rollup_mean(survey, EMPLOYMENT_TYPE, means, sums={"total_hours": HOURS})


def survey_correlation_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return correlations between weekly hours, productivity and well-being, with t-tests."""
    return correlation_test(load_table(spark, folder, "work_survey"), SURVEY_MEASURES)
