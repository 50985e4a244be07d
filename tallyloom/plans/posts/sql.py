"""DuckDB SQL equivalents of the post queries."""

from tallyloom.plans.posts.metrics import (
    INTERACTION_METRICS,
    LIFETIME_METRICS,
    METRICS,
    TIMING_COLUMNS,
)
from tallyloom.plans.sql_parts import union_all


def _averaged_quantile(p: float) -> str:
    return f"(sorted[ceil(n * {p})::BIGINT] + sorted[floor(n * {p})::BIGINT + 1]) / 2"


POST_BOX_STATS = f"""
WITH cells AS (UNPIVOT page_posts ON like_count, {", ".join(LIFETIME_METRICS)} INTO NAME measure VALUE x),
samples AS (
    SELECT post_type, measure, count(*) AS n, list(x ORDER BY x) AS sorted,
        quantile_cont(x, [0.25, 0.5, 0.75]) AS q
    FROM cells GROUP BY post_type, measure
),
boxes AS (
    SELECT post_type, measure, 'interpolated' AS method, n, q[1] AS q1, q[2] AS median, q[3] AS q3
    FROM samples
    UNION ALL
    SELECT post_type, measure, 'averaged', n, {_averaged_quantile(0.25)}, {_averaged_quantile(0.5)}, {_averaged_quantile(0.75)}
    FROM samples
),
judged AS (
    SELECT boxes.*, x, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN cells USING (post_type, measure)
)
SELECT * EXCLUDE (x, inside), min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL
"""

POST_HISTOGRAMS = f"""
WITH cells AS (UNPIVOT page_posts ON {", ".join(INTERACTION_METRICS)} INTO NAME measure VALUE x),
doubled AS (
    SELECT measure, 2 * min(x)::HUGEINT - (min(x) = max(x))::INT AS low,
        2 * greatest(max(x)::HUGEINT - min(x), 1) AS span
    FROM cells GROUP BY measure
)
SELECT measure, bin::INT AS bin, (low + span * bin / 20) / 2 AS bin_low,
    (low + span * (bin + 1) / 20) / 2 AS bin_high,
    count(*) FILTER (20 * (2 * x::HUGEINT - low) >= span * bin
        AND (20 * (2 * x::HUGEINT - low) < span * (bin + 1) OR bin = 19)) AS frequency
FROM cells JOIN doubled USING (measure) CROSS JOIN range(20) bins(bin)
GROUP BY measure, bin, low, span
"""

POST_CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT post, unnest({list(METRICS)}) AS name, unnest([{", ".join(METRICS)}]) AS x
    FROM (SELECT *, row_number() OVER () AS post FROM page_posts UNION ALL BY NAME SELECT 0 AS post)
)
SELECT a.name AS column_a, b.name AS column_b, regr_count(a.x, b.x)::BIGINT AS n,
    nullif(corr(a.x, b.x), 'NaN') AS pearson_r
FROM cells a JOIN cells b USING (post) GROUP BY ALL
"""

POST_TIMING_SUMMARY = union_all(
    f"""SELECT '{dimension}' AS dimension, {dimension}::VARCHAR AS value, count(*) AS frequency,
        {", ".join(f"avg({metric}) AS mean_{metric}" for metric in ("total_reach", *INTERACTION_METRICS))}
    FROM page_posts GROUP BY {dimension}"""
    for dimension in ("post_type", *TIMING_COLUMNS)
)
