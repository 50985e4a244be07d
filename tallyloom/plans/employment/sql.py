"""DuckDB SQL equivalents of the employment queries."""

from itertools import combinations

from tallyloom.plans.sql_parts import chi_square_p_value_sql, f_p_value_sql, union_all

_SURVEY_MEASURES = ("hours_worked_per_week", "productivity_score", "well_being_score")
_COUNT_COLUMNS = ("employees_count", "total_applicants", "follower_count")
_OTHER_FIELDS = (
    """job_id job_title company_id comp_name work_type involvement job_details
    details_id industry job_level city state_name""".split()
)


def _parse_number(name: str) -> str:
    is_numeric = rf"regexp_full_match(trim({name}, ' '), '[+-]?\d+(\.\d+)?')"
    return f"CASE WHEN {is_numeric} THEN {name}::DOUBLE END"


def _truncate_text(name: str, width: int) -> str:
    return f"nullif(trim(left(trim({name}, ' '), {width}), ' '), '')"


def _clean_job_text(name: str, width: int) -> str:
    return f"regexp_replace({_truncate_text(name, width)}, '^Not Avilable$', '.') AS {name}"


_MISSING_COUNT_EXPR = " + ".join(
    [f"(coalesce(trim({name}::VARCHAR, ' '), '') = '')::INT" for name in _OTHER_FIELDS]
    + [f"({_parse_number(name)} IS NULL)::INT" for name in _COUNT_COLUMNS]
)
_INVALID_NUMBER_PREDICATE = " OR ".join(
    f"({_parse_number(name)} IS NULL AND coalesce(trim({name}, ' '), '') NOT IN ('', '.'))"
    for name in _COUNT_COLUMNS
)
CLEANED_JOBS = f"""
SELECT line_no, {_clean_job_text("job_title", 31)}, {_clean_job_text("comp_name", 70)},
    {_clean_job_text("work_type", 7)}, {_parse_number("total_applicants")} AS total_applicants,
    {_clean_job_text("industry", 51)}, {_MISSING_COUNT_EXPR} AS missing_count, {_INVALID_NUMBER_PREDICATE} AS bad_number
FROM job_postings WHERE {_truncate_text("work_type", 7)} IN ('On-site', 'Remote')
"""

STAGES_CTE = f"""
jobs AS (SELECT *, row_number() OVER (ORDER BY work_type, line_no) AS row_index
    FROM ({CLEANED_JOBS})),
answers AS (
    SELECT *, replace({_truncate_text("employment_type", 9)}, 'In-Office', 'On-site') AS work_type,
        row_number() OVER (ORDER BY work_type NULLS FIRST, employee_id) AS row_index
    FROM work_survey
),
merged AS (
    SELECT row_index, work_type AS employment_type, job_title, comp_name, total_applicants,
        industry,
        {", ".join(_SURVEY_MEASURES)}
    FROM jobs LEFT JOIN answers USING (work_type, row_index)
),
cleaned AS (
    SELECT *,
        CASE WHEN hours_worked_per_week > 0 THEN productivity_score / hours_worked_per_week END
        AS productivity_per_hour
    FROM merged WHERE COLUMNS(* EXCLUDE (total_applicants)) IS NOT NULL
),
deduplicated
    AS (SELECT min(row_index) AS row_index, * EXCLUDE (row_index) FROM cleaned GROUP BY ALL)"""

_AUDIT_ROWS = union_all(
    f"""SELECT '{stage}' AS stage, '{name}' AS measure, count(*) AS stage_rows,
        (SELECT count(*) FROM {prev_stage}) - count(*) AS removed_rows,
        count(*) FILTER (employment_type = 'On-site') AS onsite_rows,
        count(*) FILTER (employment_type = 'Remote') AS remote_rows,
        count({name}) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev,
        min({name})::DOUBLE AS minimum, max({name})::DOUBLE AS maximum FROM {stage}"""
    for prev_stage, stage in [
        ("merged", "merged"),
        ("merged", "cleaned"),
        ("cleaned", "deduplicated"),
    ]
    for name in (*_SURVEY_MEASURES, "total_applicants")
)
EMPLOYMENT_CLEANING_AUDIT = f"WITH {STAGES_CTE} {_AUDIT_ROWS}"

EMPLOYMENT_TYPE_SUMMARY = f"""
WITH {STAGES_CTE}
SELECT employment_type, count(*) AS frequency, avg(hours_worked_per_week) AS avg_hours,
    avg(productivity_score) AS avg_productivity, avg(well_being_score) AS avg_well_being
FROM cleaned GROUP BY employment_type
"""

EMPLOYMENT_PAIRING_COVERAGE = f"""
WITH {STAGES_CTE}
SELECT 'global' AS scope, work_type AS employment_type, count(*) AS jobs,
    count(employee_id) AS paired
FROM jobs LEFT JOIN answers USING (work_type, row_index) GROUP BY work_type
UNION ALL
SELECT 'group', work_type, count(*),
    least(count(*), (SELECT count(*) FROM answers WHERE work_type = jobs.work_type))
FROM jobs GROUP BY work_type
"""

JOB_FREQUENCY_TABLES = union_all(
    f"""SELECT '{name}' AS column_name, value, count(*) AS frequency,
        100 * frequency / sum(count(*)) OVER () AS percent,
        sum(count(*)) OVER (ORDER BY value NULLS FIRST)::BIGINT AS cum_frequency,
        100 * cum_frequency / sum(count(*)) OVER () AS cum_percent
    FROM (SELECT nullif(trim({name}, ' '), '') AS value FROM job_postings) GROUP BY value"""
    for name in ("work_type", "job_title", "comp_name", "industry")
)

WELLBEING_CHI_SQUARE = f"""
WITH {STAGES_CTE},
banded AS (
    SELECT industry, dense_rank() OVER (PARTITION BY industry ORDER BY employment_type) AS x,
        dense_rank() OVER (PARTITION BY industry ORDER BY CASE
            WHEN well_being_score <= 25 THEN 'Bad' WHEN well_being_score <= 50 THEN 'Below_Average'
            WHEN well_being_score <= 75 THEN 'Above_Average' WHEN well_being_score <= 100
                THEN 'Good'
            ELSE 'Insufficient_Data' END) AS y
    FROM deduplicated
),
sizes AS (
    SELECT industry, count(*) AS n, ((max(x) - 1) * (max(y) - 1))::INT AS df,
        round(corr(x, y), 14) AS r
    FROM banded GROUP BY industry HAVING df > 0
),
cells AS (
    SELECT sizes.*, coalesce(cell, 0) AS observed, across * down / n AS expected
    FROM sizes
    JOIN (SELECT industry, x, count(*) AS across FROM banded GROUP BY ALL) USING (industry)
    JOIN (SELECT industry, y, count(*) AS down FROM banded GROUP BY ALL) USING (industry)
    LEFT JOIN (SELECT industry, x, y, count(*) AS cell FROM banded
        GROUP BY ALL) USING (industry, x, y)
),
tests AS (
    SELECT industry, n, df, r, sum(pow(observed - expected, 2) / expected) AS chi_square,
        2 * sum(observed * ln(nullif(observed, 0) / expected)) AS likelihood_ratio,
        (n - 1) * r * r AS mantel_haenszel
    FROM cells GROUP BY industry, n, df, r
)
SELECT industry, n, df, chi_square, {chi_square_p_value_sql("chi_square", "df")} AS p_value,
    likelihood_ratio, {chi_square_p_value_sql("likelihood_ratio", "df")} AS likelihood_p,
    mantel_haenszel, {chi_square_p_value_sql("mantel_haenszel", "1")} AS mantel_p,
    CASE WHEN df = 1 THEN sign(r) ELSE 1 END * sqrt(chi_square / n) AS phi, phi AS cramers_v,
    sqrt(chi_square / (chi_square + n)) AS contingency
FROM tests
"""

HOURS_EFFICIENCY_STUDY = f"""
WITH {STAGES_CTE},
points AS (
    SELECT hours_worked_per_week::DOUBLE AS x, productivity_per_hour AS y FROM deduplicated
    WHERE y IS NOT NULL
),
line AS (
    SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        regr_sxx(y, x) AS sxx, avg(x * x) AS mean_square, corr(x, y) AS pearson_r
    FROM points HAVING n >= 3 AND min(x) < max(x) AND min(y) < max(y)
),
fit AS (
    SELECT *,
        sqrt((SELECT sum(pow(y - intercept - slope * x, 2)) FROM points) / (n - 2)) AS root_mse
        FROM line
),
terms AS (
    SELECT *, unnest(['intercept', 'slope']) AS term, unnest([intercept, slope]) AS estimate,
        root_mse * sqrt(unnest([mean_square, 1]) / sxx) AS std_error
    FROM fit
)
SELECT term, estimate, std_error, estimate / std_error AS t_value,
    {f_p_value_sql("pow(estimate / std_error, 2)", "1", "n - 2")} AS p_value,
    n, pearson_r, pearson_r * pearson_r AS r_squared,
    1 - (1 - r_squared) * (n - 1) / (n - 2) AS adj_r_squared, root_mse,
    pow(slope / root_mse, 2) * sxx AS f_value
FROM terms
"""

SURVEY_WITH_EMPLOYMENT_TYPE = """(
    SELECT * REPLACE (trim(employment_type, ' ') AS employment_type) FROM work_survey
    WHERE trim(employment_type, ' ') <> ''
)"""

SURVEY_ROLLUP_MEANS = f"""
SELECT (employment_type IS NOT NULL)::INT AS rollup_level, employment_type, count(*) AS frequency,
    avg(productivity_score) AS avg_productivity, avg(well_being_score) AS avg_well_being,
    avg(hours_worked_per_week) AS avg_hours, sum(hours_worked_per_week)::BIGINT AS total_hours
FROM {SURVEY_WITH_EMPLOYMENT_TYPE} GROUP BY ROLLUP (employment_type) HAVING frequency > 0
"""

_PAIRWISE_CORRELATIONS = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n,
        CASE WHEN n >= 3 THEN nullif(corr({a}, {b}), 'NaN') END AS pearson_r FROM work_survey"""
    for a, b in combinations(_SURVEY_MEASURES, 2)
)
SURVEY_CORRELATION_TESTS = f"""
SELECT *,
    CASE WHEN abs(pearson_r) = 1 THEN 0 ELSE {f_p_value_sql("t_value * t_value", "1", "n - 2")} END
        AS p_value
FROM (SELECT *, pearson_r * sqrt((n - 2) / nullif(1 - pearson_r * pearson_r, 0)) AS t_value
    FROM ({_PAIRWISE_CORRELATIONS}))
"""
