"""Detect and redact credentials using known patterns and randomness tests.

Only built-in column functions are used, and document text is never shuffled. The first pass builds
a histogram of the p-values of all candidate keys. The second flags those that are significant under
the Benjamini-Hochberg procedure, among strings of the same encoding and similar length.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyloom.llm.randomness import (
    run_randomness_tests,
    infer_encoding,
    pattern_p_value,
)
from tallyloom.llm.spans import let, match_spans, running_max_end, replace_spans


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters."""

    regex: str
    min_length: int
    group: int = 0


SECRET_PATTERNS = {
    "assign": SecretPattern(
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}", min_length=18),
    "hex": SecretPattern("[0-9a-f]{16,}", min_length=16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_KEY_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# P-values are rounded up into this many log-scale buckets per decade to keep the histogram small.
_SCORE_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def compute_fdr_cutoffs(
    docs_df: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, int]:
    """Return the minimum randomness score of a secret for each encoding and length bucket.

    All distinct candidate keys in the corpus are tested. Within each hypothesis family, the
    expected fraction of patterned strings among those reported is at most about
    ``false_discovery_rate``.
    """
    tokens_df = docs_df.select(
        explode(regexp_extract_all("text", lit(_KEY_CANDIDATE_PATTERN), 0)).alias(
            "token"
        )
    )
    tokens_df = tokens_df.filter(infer_encoding(col("token")).isNotNull()).distinct()
    grouped_scores = tokens_df.select(
        inline(array(_score_randomness(col("token"))))
    ).groupBy("family", "grade")
    family_window = Window.partitionBy("family")
    rank_fraction = F.sum("count").over(family_window.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(10, -col("grade") / _SCORE_STEPS_PER_DECADE)
    histogram_df = grouped_scores.count().withColumn(
        "passes", p_value <= false_discovery_rate * rank_fraction
    )
    return dict(
        histogram_df.filter("passes").groupBy("family").agg(F.min("grade")).collect()
    )


def secret_spans(
    text: Column, cutoffs: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in a text.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Each pattern is matched
    independently, so spans of different kinds may overlap. A random string is reported unless it is
    fully contained in a pattern's span. A null text has no secrets. An assignment's span covers
    only its value, or starts at its key name if ``whole_matches`` is set.
    """
    spans_by_kind = [
        _find_pattern_spans(text, pattern, whole_matches)
        for pattern in SECRET_PATTERNS.values()
    ]
    if cutoffs:
        spans_by_kind.append(_find_random_spans(text, cutoffs))
    sorted_spans = sort_array(
        concat(
            *(_add_sort_keys(spans, rank) for rank, spans in enumerate(spans_by_kind))
        )
    )

    def to_output_span(span: Column, prev_max_end: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        output_span = struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )
        return when((kind != RANDOM_KIND) | (span["end"] > prev_max_end), output_span)

    return let(
        sorted_spans,
        lambda s: array_compact(zip_with(s, running_max_end(s), to_output_span)),
    )


def find_secrets(
    docs_df: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add each row's :func:`secret_spans` as ``secrets``, replacing any column of that name."""
    cutoffs = compute_fdr_cutoffs(docs_df, false_discovery_rate)
    return docs_df.withColumn(
        "secrets", secret_spans(col("text"), cutoffs, whole_matches)
    )


def redact_secrets(
    docs_df: DataFrame,
    false_discovery_rate: float = 0.05,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, preserving all rows and nulls."""
    spans = secret_spans(
        col("text"), compute_fdr_cutoffs(docs_df, false_discovery_rate)
    )
    return docs_df.withColumn("text", replace_spans(col("text"), spans, placeholder))


def _score_randomness(token: Column) -> Column:
    """Return a token's hypothesis ``family`` and ``grade`` (higher is more likely random)."""

    def compute_score(encoding: Column) -> Column:
        p_value = pattern_p_value(run_randomness_tests(token, encoding), length(token))
        score = floor(
            -_SCORE_STEPS_PER_DECADE * log10(greatest(p_value, lit(_MIN_P_VALUE)))
        )
        family = concat_ws("/", encoding, floor(log2(length(token))))
        return when(
            encoding.isNotNull(), struct(family.alias("family"), score.alias("grade"))
        )

    return let(infer_encoding(token), compute_score)


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, whole_matches: bool
) -> Column:
    matches = match_spans(text, pattern.regex, pattern.group, whole_matches)
    return F.filter(matches, lambda span: length(span["value"]) >= pattern.min_length)


def _find_random_spans(text: Column, cutoffs: Mapping[str, int]) -> Column:
    cutoff_map = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))

    def is_random(span: Column) -> Column:
        return let(
            _score_randomness(span["value"]),
            lambda score: score["grade"] >= cutoff_map[score["family"]],
        )

    return F.filter(match_spans(text, _KEY_CANDIDATE_PATTERN), is_random)


def _add_sort_keys(spans: Column, rank: int) -> Column:
    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
        )

    return transform(spans, to_sort_key)
