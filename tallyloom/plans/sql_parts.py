"""DuckDB SQL fragments shared by the ``sql`` modules of several packages."""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
STOP_WORDS = "(SELECT word FROM word_list WHERE is_stop)"
LATEST_COMMENTS = """(
    SELECT * FROM video_comments WHERE comment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY load_seq DESC) = 1
)"""


def lowercase_sql(expr: str) -> str:
    """Build SQL that applies full Unicode lowercasing, treating null as an empty string.

    U+0130 (dotted capital I) is handled explicitly because DuckDB's ``lower`` drops the dot.
    """
    return f"lower(replace(coalesce({expr}, ''), chr(304), 'i' || chr(775)))"


def tokenize_sql(expr: str) -> str:
    """Build SQL that tokenizes text into lowercase terms, including stop words."""
    return rf"regexp_extract_all({lowercase_sql(expr)}, '[\pL\pN_]{{2,}}')"


def remove_special_chars_sql(expr: str) -> str:
    """Build SQL that keeps only ASCII letters, ASCII digits and whitespace."""
    return f"regexp_replace(coalesce({expr}, ''), '[^a-zA-Z0-9{WHITESPACE_CHARS}]', '', 'g')"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a timestamp string to a date, or null if it does not round-trip."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {expr} THEN {parsed}::DATE END"


def finite_or_null_sql(col_name: str) -> str:
    """Build SQL that casts a column to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({col_name}::DOUBLE) THEN {col_name}::DOUBLE END"


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(queries)


def sentiment_scores_sql(source_query: str) -> str:
    """Build a subquery returning ``(id, sentiment_score, sentiment)`` from ``(id, body)`` rows."""

    def apply_modifiers(valence: str, offset: int, decay: float) -> str:
        boost = f"coalesce(lag(boost, {offset}) OVER in_text, 0) * {decay}"
        negation = (
            f"CASE WHEN lag(is_negator, {offset}) OVER in_text THEN -0.74 ELSE 1 END"
        )
        return f"({valence} + CASE WHEN {valence} < 0 THEN -1 ELSE 1 END * {boost}) * {negation}"

    return f"""(
    WITH texts AS ({source_query}),
    pieces AS (
        SELECT id, generate_subscripts(parts, 1) AS place,
            regexp_replace(unnest(parts), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
        FROM (SELECT id, regexp_split_to_array(body, '[{WHITESPACE_CHARS}]+') AS parts FROM texts)
    ),
    tokens AS (
        SELECT *,
            regexp_matches(token, '\\p{{Lu}}') AND NOT regexp_matches(token, '\\p{{Ll}}') AS loud
        FROM pieces LEFT JOIN word_list ON word = {lowercase_sql("token")} WHERE length(token) >= 2
    ),
    started AS (
        SELECT *, min(place) FILTER (lower(token) = 'but') OVER (PARTITION BY id) AS contrast,
            valence + sign(valence) * 0.733
                * (loud AND NOT bool_and(loud) OVER (PARTITION BY id))::INT AS v
        FROM tokens
    ),
    modified AS (
        SELECT id, (valence <> 0)::INT * {apply_modifiers(apply_modifiers(apply_modifiers("v", 1, 1), 2, 0.95), 3, 0.9)}
            * (1 + coalesce(sign(place - contrast), 0) * 0.5) AS v
        FROM started WINDOW in_text AS (PARTITION BY id ORDER BY place)
    ),
    sums AS (
        SELECT id, round(coalesce(sum(v), 0), 9) AS plain,
            plain + sign(plain) * 0.292 * least(4, len(string_split(any_value(body), '!')) - 1) AS s
        FROM texts LEFT JOIN modified USING (id) GROUP BY id
    )
    SELECT id, round(s / sqrt(s * s + 15), 4) AS sentiment_score,
        CASE WHEN sentiment_score >= 0.05 THEN 'Positive'
             WHEN sentiment_score <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS sentiment
    FROM sums
)"""


def chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build SQL for the upper-tail chi-square p-value, using the incomplete gamma power series."""
    a = f"({dof}) / 2"
    x = f"least(greatest({statistic}, 1e-300), 2000) / 2"
    term = f"exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))"
    return f"greatest(0, 1 - list_sum([{term} FOR k IN range(2000)]))"


def f_p_value_sql(statistic: str, numerator_dof: str, denominator_dof: str) -> str:
    """Build SQL for the upper-tail F-test p-value, using the incomplete beta power series."""
    a = f"(({numerator_dof}) / 2)"
    b = f"(({denominator_dof}) / 2)"
    odds = f"({a} * ({statistic} + 1e-300) / {b})"

    def lower_tail(odds: str, a: str, b: str) -> str:
        log_gammas = f"lgamma({a} + {b} + k) - lgamma({a} + k + 1) - lgamma({b})"
        log_powers = f"({a} + k) * ln({odds}) - ({a} + {b} + k) * ln(1 + {odds})"
        term_indices = f"range((500 + 2 * {b} * {odds})::BIGINT)"
        return f"list_sum([exp({log_gammas} + {log_powers}) FOR k IN {term_indices}])"

    return f"""CASE WHEN {odds} < 1 THEN greatest(0, 1 - {lower_tail(odds, a, b)})
        WHEN {odds} >= 1 THEN {lower_tail(f"(1 / {odds})", b, a)} END"""
