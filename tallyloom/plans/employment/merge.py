"""Cast job postings and employee survey responses to their schemas, then join and clean them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyloom.functions.numeric import safe_ratio
from tallyloom.functions.text import blank_to_null
from tallyloom.operators.cleaning import (
    MISSING_VALUE_MARKER,
    FieldSpec,
    apply_field_specs,
    drop_incomplete,
    replace_values,
    row_missing_count,
)
from tallyloom.operators.profiling import (
    audit_cleaning_stages,
    frequency_table,
    summarize_groups,
    compute_moments,
)
from tallyloom.operators.relational import ordinal_left_join, union_results
from tallyloom.runtime import materialize
from tallyloom.sources.delimited import read_csv_by_position
from tallyloom.sources.reports import Tables, publish_report
from tallyloom.sources.tables import load_table

# Declared schemas of the job postings and survey files.
JOB_FIELDS = (
    FieldSpec("line_no", "bigint"),
    FieldSpec("job_id", "bigint"),
    FieldSpec("job_title", width=31),
    FieldSpec("company_id", "bigint"),
    FieldSpec("comp_name", width=70),
    FieldSpec("work_type", width=7),
    FieldSpec("involvement", width=10),
    FieldSpec("employees_count", "double"),
    FieldSpec("total_applicants", "double"),
    FieldSpec("follower_count", "double"),
    FieldSpec("job_details", width=12569),
    FieldSpec("details_id", "bigint"),
    FieldSpec("industry", width=51),
    FieldSpec("job_level", width=16),
    FieldSpec("city", width=26),
    FieldSpec("state_name", width=17),
)
SURVEY_FIELDS = (
    FieldSpec("employee_id", "bigint"),
    FieldSpec("employment_type", width=9),
    FieldSpec("hours_worked_per_week", "int"),
    FieldSpec("productivity_score", "int"),
    FieldSpec("well_being_score", "int"),
)
# The scraper's placeholder for missing values. The misspelling matches the source files.
MISSING_SENTINEL = "Not Avilable"
ON_SITE = "On-site"
REMOTE = "Remote"

SURVEY_MEASURES = ("hours_worked_per_week", "productivity_score", "well_being_score")
JOB_COLUMNS = ("job_title", "comp_name", "total_applicants", "industry")
REQUIRED_TEXT_COLUMNS = ("employment_type", "job_title", "comp_name", "industry")

log = logging.getLogger(__name__)


def clean_jobs(typed_jobs: DataFrame) -> DataFrame:
    """Keep on-site and remote postings, counting missing fields before replacing the sentinel."""
    with_missing_count = row_missing_count(
        typed_jobs, [field.name for field in JOB_FIELDS[1:]]
    )
    jobs = with_missing_count.filter(col("work_type").isin(ON_SITE, REMOTE)).select(
        "line_no",
        "job_title",
        "comp_name",
        "work_type",
        "total_applicants",
        "industry",
        "missing_count",
        "bad_number",
    )
    return replace_values(jobs, {MISSING_SENTINEL: MISSING_VALUE_MARKER})


def join_jobs_to_survey(
    jobs: DataFrame, typed_survey: DataFrame, scope: str = "global"
) -> DataFrame:
    """Left join jobs to survey responses on type and row number, as they share no join key."""
    postings = jobs.select(
        "line_no", col("work_type").alias("employment_type"), *JOB_COLUMNS
    )
    survey = replace_values(typed_survey.drop("bad_number"), {"In-Office": ON_SITE})
    return ordinal_left_join(
        postings, survey, "employment_type", "line_no", "employee_id", scope
    )


def build_cleaning_stages(jobs: DataFrame, typed_survey: DataFrame) -> Tables:
    """Build the ``merged``, ``cleaned`` and ``deduplicated`` tables."""
    merged = materialize(
        join_jobs_to_survey(jobs, typed_survey).select(
            "row_index", "employment_type", *JOB_COLUMNS, *SURVEY_MEASURES
        )
    )
    cleaned = drop_incomplete(
        merged, [*REQUIRED_TEXT_COLUMNS, *SURVEY_MEASURES]
    ).withColumn(
        "productivity_per_hour",
        safe_ratio("productivity_score", "hours_worked_per_week"),
    )
    deduplicated = cleaned.groupBy(cleaned.columns[1:]).agg(
        F.min("row_index").alias("row_index")
    )
    return {
        "merged": merged,
        "cleaned": cleaned,
        "deduplicated": deduplicated.select(cleaned.columns),
    }


def _load_typed_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    jobs = clean_jobs(
        apply_field_specs(load_table(spark, folder, "job_postings"), JOB_FIELDS)
    )
    return jobs, apply_field_specs(
        load_table(spark, folder, "work_survey"), SURVEY_FIELDS
    )


def load_cleaning_stages(spark: SparkSession, folder: str) -> Tables:
    """Run :func:`build_cleaning_stages` on the Parquet tables in ``folder``."""
    return build_cleaning_stages(*_load_typed_tables(spark, folder))


def audit(stages: Tables) -> DataFrame:
    """Return the row count, employment type counts and summary statistics for each stage."""
    employment_type = col("employment_type")
    count_conditions = {
        "onsite_rows": employment_type == ON_SITE,
        "remote_rows": employment_type == REMOTE,
    }
    return audit_cleaning_stages(
        stages, [*SURVEY_MEASURES, "total_applicants"], count_conditions
    )


def _load_jobs(spark: SparkSession, jobs_csv: str) -> DataFrame:
    return materialize(
        clean_jobs(read_csv_by_position(spark, jobs_csv, JOB_FIELDS, multiline=True))
    )


def run_job_load(
    spark: SparkSession, jobs_csv: str, output: str | None = None
) -> Tables:
    """Load the job postings with their declared schema and summarise applicant counts."""
    jobs = _load_jobs(spark, jobs_csv)
    tables = {
        "jobs": jobs,
        "applicant_statistics": compute_moments(jobs, ["total_applicants"]),
        "applicants_by_type": summarize_groups(
            jobs, ["work_type"], sums={"applicants": "total_applicants"}
        ),
    }
    return publish_report(spark, output, tables)


def run_employment_merge(
    spark: SparkSession,
    jobs_csv: str,
    survey_csv: str,
    output: str | None = None,
    multiline: bool = False,
) -> Tables:
    """Load, join and clean both files, then publish every stage with an audit.

    Job postings are always read as multiline CSV; ``multiline`` enables this for the survey too.
    """
    jobs = _load_jobs(spark, jobs_csv)
    survey = materialize(
        read_csv_by_position(spark, survey_csv, SURVEY_FIELDS, multiline=multiline)
    )
    stages = build_cleaning_stages(jobs, survey)
    stages["deduplicated"] = materialize(stages["deduplicated"])
    _validate_required_text(stages["deduplicated"], REQUIRED_TEXT_COLUMNS)
    summaries = {
        "audit": audit(stages),
        "by_type": _summarize_by_employment_type(stages["cleaned"]),
        "flagged_jobs": jobs.filter("bad_number"),
        "flagged_answers": survey.filter("bad_number"),
    }
    published = publish_report(spark, output, stages | summaries)
    removed_count = (
        published["audit"].filter(col("stage") == "cleaned").first()["removed_rows"]
    )
    log.info("Cleaning removed %d rows", removed_count)
    return published


def _summarize_by_employment_type(cleaned: DataFrame) -> DataFrame:
    means = dict(
        zip(("avg_hours", "avg_productivity", "avg_well_being"), SURVEY_MEASURES)
    )
    return summarize_groups(cleaned, ["employment_type"], means)


def _validate_required_text(df: DataFrame, cols: Sequence[str]) -> None:
    incomplete_count = (
        row_missing_count(df, cols).filter(col("missing_count") > 0).count()
    )
    if incomplete_count:
        raise ValueError(
            f"{incomplete_count} cleaned rows lack one of {', '.join(cols)}"
        )


def employment_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of cleaning and deduplication on the merged table."""
    return audit(load_cleaning_stages(spark, folder))


def employment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean hours, productivity and well-being of the cleaned rows per employment type."""
    return _summarize_by_employment_type(load_cleaning_stages(spark, folder)["cleaned"])


def employment_pairing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the jobs matched to a survey response under global and per-type row numbering."""
    tables = _load_typed_tables(spark, folder)
    joined = union_results(
        {scope: join_jobs_to_survey(*tables, scope) for scope in ("global", "group")},
        "scope",
    )
    return joined.groupBy("scope", "employment_type").agg(
        count("*").alias("jobs"), count("employee_id").alias("paired")
    )


def job_frequency_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, percentages and running totals for the main text columns, including nulls."""
    cols = ["work_type", "job_title", "comp_name", "industry"]
    trimmed = load_table(spark, folder, "job_postings").withColumns(
        {c: blank_to_null(c) for c in cols}
    )
    return frequency_table(trimmed, cols, include_missing=True)
