"""DuckDB SQL equivalents of the review queries."""

from tallyloom.plans.sql_parts import (
    STOP_WORDS,
    sentiment_scores_sql,
    tokenize_sql,
    remove_special_chars_sql,
)

RATING_CLASS = """
CASE WHEN rating < 5 THEN 'Negative' WHEN rating = 5 THEN 'Neutral' ELSE 'Positive' END
"""
_SENTIMENT_SCORES_SQL = sentiment_scores_sql(
    "SELECT review_id AS id, review AS body FROM drug_reviews"
)


def _normalized_tfidf_sql(tokens_table: str) -> str:
    return f"""(
    SELECT id, term,
        count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {tokens_table} JOIN vocabulary USING (term) GROUP BY id, term, idf
)"""


_TFIDF_CTES = f"""
tokens AS (SELECT review_id AS id, unnest({tokenize_sql(remove_special_chars_sql("review"))}) AS term
    FROM drug_reviews),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM drug_reviews)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM tokens WHERE term NOT IN {STOP_WORDS} GROUP BY term
),
weights AS {_normalized_tfidf_sql("tokens")}"""

REVIEW_TOP_WORDS = f"""
WITH tokens AS (SELECT rating, unnest({tokenize_sql("review")}) AS term FROM drug_reviews),
scoped AS (
    SELECT 'all' AS scope, term FROM tokens
    UNION ALL SELECT rating::VARCHAR, term FROM tokens WHERE rating IS NOT NULL
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, term)::INT AS position,
    term, count(*) AS occurrences
FROM scoped WHERE term NOT IN {STOP_WORDS} GROUP BY scope, term QUALIFY position <= 200
"""

REVIEW_TFIDF_SEARCH = f"""
WITH {_TFIDF_CTES},
query_tokens AS (
    SELECT drug_name AS id, unnest({tokenize_sql(remove_special_chars_sql("drug_name"))}) AS term
    FROM (SELECT DISTINCT drug_name FROM drug_reviews)
),
scores AS (
    SELECT q.id AS query, r.id AS review_id, sum(q.weight * r.weight) AS score
    FROM {_normalized_tfidf_sql("query_tokens")} q JOIN weights r USING (term) GROUP BY ALL
)
SELECT query,
    row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, review_id)::INT
        AS position,
    review_id, score
FROM scores QUALIFY position <= 100
"""

AILMENT_CENTROID_SIMILARITY = f"""
WITH {_TFIDF_CTES},
ailments AS (SELECT DISTINCT ailment FROM drug_reviews WHERE ailment IS NOT NULL),
directions AS (
    SELECT ailment, term,
        sum(weight) / sqrt(sum(pow(sum(weight), 2)) OVER (PARTITION BY ailment)) AS weight
    FROM weights JOIN drug_reviews ON id = review_id GROUP BY ailment, term
),
products AS (
    SELECT a.ailment AS ailment_a, b.ailment AS ailment_b, sum(a.weight * b.weight) AS cosine
    FROM directions a JOIN directions b USING (term) GROUP BY ALL
)
SELECT a.ailment AS ailment_a, b.ailment AS ailment_b, coalesce(cosine, 0) AS cosine
FROM ailments a CROSS JOIN ailments b
LEFT JOIN products ON ailment_a = a.ailment AND ailment_b = b.ailment
"""

SENTIMENT_CLASSIFICATION_REPORT = f"""
WITH judged AS (
    SELECT {RATING_CLASS} AS actual, sentiment
    FROM drug_reviews JOIN {_SENTIMENT_SCORES_SQL} ON id = review_id WHERE rating IS NOT NULL
),
classes AS (
    SELECT label, count(*) FILTER (actual = label) AS support,
        count(*) FILTER (actual = label AND sentiment = 'Negative') AS as_negative,
        count(*) FILTER (actual = label AND sentiment = 'Neutral') AS as_neutral,
        count(*) FILTER (actual = label AND sentiment = 'Positive') AS as_positive,
        coalesce(avg((actual = label)::INT) FILTER (sentiment = label), 0) AS "precision",
        coalesce(avg((sentiment = label)::INT) FILTER (actual = label), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (VALUES ('Negative'), ('Neutral'), ('Positive')) labels(label) LEFT JOIN judged ON true
    GROUP BY label
),
means AS (
    SELECT kind, sum(COLUMNS('support|as_'))::BIGINT,
        coalesce(sum("precision" * weight) / nullif(sum(weight), 0), 0),
        coalesce(sum(recall * weight) / nullif(sum(weight), 0), 0),
        coalesce(sum(f1 * weight) / nullif(sum(weight), 0), 0)
    FROM (SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([1, support]) AS weight
        FROM classes)
    GROUP BY kind
)
SELECT *, (SELECT coalesce(avg((actual = sentiment)::INT), 0) FROM judged) AS accuracy
FROM (SELECT * FROM classes UNION ALL SELECT * FROM means)
"""
