"""DuckDB reference SQL for the comment queries."""

from tallyloom.plans.sql_parts import (
    LATEST_COMMENTS,
    STOP_WORDS,
    sentiment_scores_sql,
    tokenize_sql,
    union_all,
    parse_date_sql,
)

_COLUMNS = (
    """comment_id kind channel_id video_id author_id text_original parent_comment_id
    like_count published_at updated_at file_no load_seq""".split()
)

_TFIDF_CTE = f"""
comments AS {LATEST_COMMENTS},
counts AS (
    SELECT comment_id, term, count(*)::INT AS term_count
    FROM (SELECT comment_id, unnest({tokenize_sql("text_original")}) AS term FROM comments)
    WHERE term NOT IN {STOP_WORDS} GROUP BY ALL
),
raw AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS doc_frequency,
        term_count * (ln((1 + (SELECT count(*) FROM comments)) / (1 + doc_frequency)) + 1)
            AS raw_weight
    FROM counts
    QUALIFY doc_frequency >= 5 AND 100 * doc_frequency <= 85 * (SELECT count(*) FROM comments)
),
weights AS (
    SELECT * EXCLUDE (raw_weight),
        raw_weight / sqrt(sum(raw_weight * raw_weight) OVER (PARTITION BY comment_id)) AS weight
    FROM raw
)"""

_TEXTS_QUERY = f"SELECT comment_id AS id, text_original AS body FROM {LATEST_COMMENTS}"
SCORED_COMMENTS = (
    f"{LATEST_COMMENTS} JOIN {sentiment_scores_sql(_TEXTS_QUERY)} ON id = comment_id"
)
SENTIMENT_AGGREGATES = """
count(*) AS comment_count, count(*) FILTER (sentiment = 'Positive') AS positive,
count(*) FILTER (sentiment = 'Neutral') AS neutral,
    count(*) FILTER (sentiment = 'Negative') AS negative,
avg(sentiment_score) AS mean_score
"""

COMMENT_DISTINCT_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values,
        count(*) - count({name}) AS null_rows, count(*) AS total_rows FROM video_comments"""
    for name in _COLUMNS
)

COMMENT_SORTED_POSITIONS = f"""
SELECT comment_id, video_id, like_count,
    row_number() OVER (ORDER BY like_count DESC NULLS LAST, comment_id) AS position,
    row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, comment_id)
        AS video_position
FROM {LATEST_COMMENTS}
"""

COMMENT_MERGE_LOG = """
WITH files AS (
    SELECT file_no, count(*) AS rows_in, count(*) - count(comment_id) AS rejected
    FROM video_comments GROUP BY file_no
),
states AS (
    SELECT files.file_no AS after_file, c.file_no AS from_file, comment_id, text_original,
        like_count
    FROM files JOIN video_comments c ON c.file_no <= files.file_no AND comment_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY after_file, comment_id ORDER BY from_file DESC, load_seq DESC) = 1
),
steps AS (
    SELECT *, from_file = after_file AS won, lag(comment_id) OVER in_turn IS NOT NULL AS was_stored,
        text_original IS DISTINCT FROM lag(text_original) OVER in_turn AS differs
    FROM states WINDOW in_turn AS (PARTITION BY comment_id ORDER BY after_file)
)
SELECT file_no, rows_in, rejected, rows_in - rejected - count(*) FILTER (won) AS superseded,
    count(*) FILTER (won AND NOT was_stored) AS inserted,
        count(*) FILTER (won AND was_stored) AS replaced,
    count(*) FILTER (was_stored AND differs) AS text_changed,
    count(comment_id) AS table_rows, coalesce(sum(like_count), 0)::BIGINT AS table_likes
FROM files LEFT JOIN steps ON after_file = file_no GROUP BY file_no, rows_in, rejected
"""

COMMENT_TFIDF = f"WITH {_TFIDF_CTE} SELECT * FROM weights"

CHANNEL_TOP_TERMS = f"""
WITH {_TFIDF_CTE},
sizes AS (SELECT channel_id, count(*) AS comment_count FROM comments GROUP BY channel_id),
means AS (
    SELECT channel_id, term, sum(weight) / comment_count AS mean_weight, comment_count
    FROM weights JOIN comments USING (comment_id) JOIN sizes USING (channel_id)
    GROUP BY channel_id, term, comment_count
)
SELECT channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY round(mean_weight, 9) DESC, term)::INT
        AS position,
    term, mean_weight, comment_count
FROM means QUALIFY position <= 50
"""

COMMENT_RISING_TERMS = f"""
WITH dated AS (
    SELECT date_trunc('month', {parse_date_sql("published_at")})::DATE AS month_start,
        list_distinct({tokenize_sql("text_original")}) AS terms
    FROM {LATEST_COMMENTS}
),
totals AS (SELECT month_start, count(*) AS texts FROM dated GROUP BY ALL),
counts AS (
    SELECT month_start, term, count(*) AS mentions
    FROM (SELECT month_start, unnest(terms) AS term FROM dated)
    WHERE term NOT IN {STOP_WORDS} GROUP BY ALL
),
gains AS (
    SELECT now.*, now.mentions / total.texts AS share,
        coalesce(earlier.mentions, 0) / earlier_total.texts AS previous_share,
        now.mentions * earlier_total.texts - coalesce(earlier.mentions, 0) * total.texts
            AS exact_gain
    FROM counts now JOIN totals total USING (month_start)
    JOIN totals earlier_total ON earlier_total.month_start = now.month_start - INTERVAL 1 MONTH
    LEFT JOIN counts earlier ON earlier.month_start = earlier_total.month_start
        AND earlier.term = now.term
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY exact_gain DESC, term)::INT AS position,
    term, mentions, share, previous_share, share - previous_share AS gain
FROM gains WHERE exact_gain > 0 QUALIFY position <= 20
"""

COMMENT_SENTIMENT_SCORES = (
    f"SELECT comment_id, sentiment_score, sentiment FROM {SCORED_COMMENTS}"
)

VIDEO_SENTIMENT_SUMMARY = f"""
SELECT video_id, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} GROUP BY video_id
"""

EMBEDDING_NEAREST_NEIGHBOURS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
)
SELECT vec_id,
    row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 9), neighbour_id)::INT
        AS position,
    neighbour_id, distance
FROM pairs QUALIFY position <= 5
"""
