"""DuckDB reference SQL for the churn queries."""

from tallyloom.plans.churn.accounts import (
    ATTRIBUTES,
    CATEGORY_CODES,
    FEATURES,
    INTERNET_EXTRAS,
)
from tallyloom.plans.churn.subscribers import NUMERIC, TEXT
from tallyloom.plans.sql_parts import finite_or_null_sql, union_all


def _encode_yes_no(name: str, no_alias: str = "No") -> str:
    return f"CASE {name} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 WHEN '{no_alias}' THEN 0 END AS {name}"


TELCO_RECODE_CLEAN = rf"""
SELECT * FROM (
    SELECT DISTINCT account_id, CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS gender,
        senior_citizen, {_encode_yes_no("partner")}, {_encode_yes_no("dependents")}, tenure,
        {_encode_yes_no("phone_service")}, {_encode_yes_no("multiple_lines", "No phone service")},
        {", ".join(_encode_yes_no(name, "No internet service") for name in INTERNET_EXTRAS)},
        {_encode_yes_no("paperless_billing")},
        (internet_service IS NOT DISTINCT FROM 'DSL')::INT AS internet_dsl,
        (internet_service IS NOT DISTINCT FROM 'Fiber optic')::INT AS internet_fiber,
        (internet_service IS NOT DISTINCT FROM 'No')::INT AS internet_none,
        {finite_or_null_sql("monthly_charges")} AS monthly_charges,
        CASE WHEN regexp_full_match(trim(total_charges, ' '), '[+-]?\d+(\.\d+)?')
            THEN total_charges::DOUBLE END AS total_charges,
        {_encode_yes_no("churn")}
    FROM telco_accounts
) WHERE COLUMNS(*) IS NOT NULL
"""

TELCO_ANSWER_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(DISTINCT account_id) AS frequency,
        coalesce(value IN {list(codes)}, false) AS is_coded FROM telco_accounts GROUP BY value"""
    for name, codes in CATEGORY_CODES.items()
)

TELCO_CHURN_CROSSTABS = f"""
WITH accounts AS ({TELCO_RECODE_CLEAN}),
answers AS (UNPIVOT accounts ON {", ".join(ATTRIBUTES)} INTO NAME attribute VALUE value),
cells AS (
    SELECT attribute, value, churn, count(account_id) AS frequency
    FROM (SELECT DISTINCT attribute, value FROM answers)
    CROSS JOIN (SELECT DISTINCT churn FROM accounts)
    LEFT JOIN answers USING (attribute, value, churn) GROUP BY ALL
)
SELECT *, 100 * frequency / sum(frequency) OVER (PARTITION BY attribute) AS percent,
    100 * frequency / sum(frequency) OVER (PARTITION BY attribute, value) AS row_percent,
    100 * frequency / sum(frequency) OVER (PARTITION BY attribute, churn) AS column_percent
FROM cells
"""

TELCO_NAIVE_BAYES = f"""
WITH accounts AS ({TELCO_RECODE_CLEAN}),
cells AS (UNPIVOT accounts ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
widest AS (SELECT max(v) AS v FROM (SELECT var_pop(x) AS v FROM cells GROUP BY feature)),
normals AS (
    SELECT churn AS class, feature, count(*) AS size, avg(x) AS mean,
        var_pop(x) + 1e-9 * (SELECT v FROM widest) AS variance
    FROM cells GROUP BY churn, feature
),
evidence AS (
    SELECT account_id, churn, class,
        ln(size) - sum(ln(variance) + pow(x - mean, 2) / variance) / 2 AS weight
    FROM cells JOIN normals USING (feature) WHERE variance > 0
    GROUP BY account_id, churn, class, size
)
SELECT account_id, churn, 1 / (1 + exp(least(sum(weight * (1 - 2 * class)), 700))) AS probability,
    (probability > 0.5)::INT AS prediction
FROM evidence GROUP BY account_id, churn HAVING count(*) = 2
"""

SUBSCRIBER_DESCRIBE = union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS n, count(*) - n AS missing, avg(x) AS mean,
        stddev_samp(x) AS stddev, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
            median(x) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT {finite_or_null_sql(name)} AS x FROM mobile_subscribers)"""
    for name in NUMERIC
)


def _impute_median(name: str) -> str:
    return f"coalesce({finite_or_null_sql(name)}, median({finite_or_null_sql(name)}) OVER ()) AS {name}"


def _indicator(name: str) -> str:
    imputed = f"""coalesce({name}, (
        SELECT {name} FROM mobile_subscribers
        GROUP BY {name} ORDER BY count({name}) DESC, {name} LIMIT 1))"""
    return f"'{name}=' || nullif({imputed}, min({name}) OVER ())"


SUBSCRIBER_IMPUTE_ENCODE = f"""
SELECT * REPLACE (list_sort(list_distinct(indicators)) AS indicators) FROM (
    SELECT subscriber_id,
        {", ".join(map(_impute_median, NUMERIC))},
        [{", ".join(map(_indicator, TEXT))}] AS indicators, churn
    FROM mobile_subscribers
)
"""


def _z_score(name: str) -> str:
    value = finite_or_null_sql(name)
    train_window = "FILTER (churn IN (0, 1)) OVER ()"
    stddev = f"coalesce(nullif(stddev_pop({value}) {train_window}, 0), 1)"
    return f"({value} - avg({value}) {train_window}) / {stddev} AS {name}"


SUBSCRIBER_STANDARD_SCALE = f"""
SELECT subscriber_id, coalesce(churn IN (0, 1), false) AS is_training,
    {", ".join(map(_z_score, NUMERIC))}
FROM mobile_subscribers
"""

CHURN_ROC_CURVE = """
SELECT 0.0 - change_mou AS threshold,
    sum(sum(churn)) OVER (ORDER BY change_mou)::BIGINT AS true_positives,
    sum(sum(1 - churn)) OVER (ORDER BY change_mou)::BIGINT AS false_positives,
    true_positives / nullif(sum(sum(churn)) OVER (), 0) AS tpr,
    false_positives / nullif(sum(sum(1 - churn)) OVER (), 0) AS fpr
FROM mobile_subscribers WHERE churn IN (0, 1) AND isfinite(change_mou) GROUP BY change_mou
"""

CHURN_FEATURE_AUC = union_all(
    f"""SELECT '{name}' AS feature, count(*) FILTER (churn = 1) AS positives,
        count(*) FILTER (churn = 0) AS negatives,
        (avg(mid_rank) FILTER (churn = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
    FROM (
        SELECT churn,
            (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mid_rank
        FROM mobile_subscribers WHERE churn IN (0, 1) AND isfinite({name}::DOUBLE)
    )""" for name in NUMERIC
)
