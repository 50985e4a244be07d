"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

All rules tighten together, in fixed steps from lenient to strict. Within each stratum, exact
binomial tests on labelled good documents certify the steps in sequence until one fails, with a
Bonferroni correction across strata (Angelopoulos et al., "Learn then Test", 2021). Nothing is
fitted to the labels before testing, so all of them serve as the holdout set.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyloom.llm.texts import (
    EncodedWords,
    mix_hash64,
    segment_ids,
    segment_sums,
    split_words,
    make_text_udf,
    utf8_bytes,
    window_hashes,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime import materialize_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CALIBRATION_STEPS = 20
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_exclamations",
)
_CALIBRATION_SCHEMA = """step long, n_good long, good_rejected long, n_bad long, bad_rejected long,
    risk_bound double"""


class QualityRule(NamedTuple):
    """A rule that rejects a text when the ratio of ``signal`` to ``per`` exceeds the cutoff."""

    name: str
    signal: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the cutoff for a step from 1 to ``CALIBRATION_STEPS``, or null for step 0."""
        progress = (step - 1) / (CALIBRATION_STEPS - 1)
        return when(step > 0, self.lenient + (self.strict - self.lenient) * progress)

    def first_failing_step(self) -> Column:
        """Return the first step whose cutoff is exceeded, or ``CALIBRATION_STEPS + 1`` if none."""
        ratio = zeroifnull(try_divide(self.signal, self.per))
        position = (
            (self.lenient - ratio)
            / (self.lenient - self.strict)
            * (CALIBRATION_STEPS - 1)
        )
        return least(greatest(floor(position) + 2, lit(1)), lit(CALIBRATION_STEPS + 1))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.05),
    QualityRule("capitals", "n_capital_words", "n_words", 0.95, 0.25),
    QualityRule("letterless", "n_letterless_words", "n_words", 0.8, 0.2),
    QualityRule("exclamations", "n_exclamations", "n_words", 1.0, 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
)


def compute_quality_signals(docs_df: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the full-text ``SIGNALS`` and ``base_failed`` for each row.

    The base rules need no labels: a text fails if it has fewer than ``MIN_WORDS`` words, or if
    repeated n-grams cover more than ``MAX_REPEAT_PERCENT`` percent of its words. A null text has
    all-zero signals and fails.
    """
    signals_udf = make_text_udf(
        _compute_signal_batch, ", ".join(f"{name} long" for name in SIGNALS)
    )
    signals_df = docs_df.select(
        "doc_id",
        docs_df[stratum_col].alias("stratum"),
        signals_udf("text").alias("found"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals_df.select("doc_id", "stratum", "found.*").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_thresholds(
    signals_df: DataFrame,
    labels_df: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Select each stratum's ``step`` from labels (``doc_id``; ``quality`` is 1 if good, 0 if bad).

    With the given ``confidence``, simultaneously across all strata, the rules reject at most a
    fraction ``max_false_rejection`` of the good documents that pass the base rules. The certified
    step with the fewest labelled errors is selected, with ties going to the most lenient. Too few
    labels give step 0, which rejects nothing. Null is its own stratum. Null labels are ignored, and
    labels are deduplicated by id: a document is good if any of its labels is good.

    The result also includes the counts behind each selection, the upper bound they give on the
    false rejection rate, and the ``cutoffs`` for each rule.
    """
    valid_labels_df = labels_df.filter(col("quality").cast("int").isin(0, 1))
    failing_step = least(
        *(rule.first_failing_step() for rule in rules), lit(CALIBRATION_STEPS + 1)
    )
    holdout_df = (
        signals_df.filter("not base_failed")
        .select("doc_id", "stratum", failing_step.alias("failing"))
        .join(
            valid_labels_df.select(
                "doc_id", col("quality").cast("boolean").alias("good")
            ),
            "doc_id",
        )
        .groupBy("doc_id", "stratum")
        .agg(F.min("failing").alias("failing"), F.max("good").alias("good"))
    )
    counts_df = materialize_table(
        holdout_df.groupBy("stratum", "failing", "good").count()
    )
    alpha = (1 - confidence) / max(counts_df.select("stratum").distinct().count(), 1)

    def calibrate_stratum(group: pa.Table) -> pa.Table:
        failing_steps = group["failing"].to_numpy()
        doc_counts = group["count"].to_numpy()
        is_good = group["good"].to_numpy()
        cum_good, cum_bad = (
            np.bincount(failing_steps[mask], doc_counts[mask], CALIBRATION_STEPS + 2)
            .cumsum()
            .astype(np.int64)
            for mask in (is_good, ~is_good)
        )
        certified_step = 0
        while certified_step < CALIBRATION_STEPS and (
            binomial_cdf(
                cum_good[certified_step + 1], cum_good[-1], max_false_rejection
            )
            <= alpha
        ):
            certified_step += 1
        best_step = int(np.argmax((cum_bad - cum_good)[: certified_step + 1]))
        risk_bound = (
            binomial_upper_bound(cum_good[best_step], cum_good[-1], alpha)
            if best_step
            else 0.0
        )
        stats = (
            best_step,
            cum_good[-1],
            cum_good[best_step],
            cum_bad[-1],
            cum_bad[best_step],
            risk_bound,
        )
        return pa.table(
            [group["stratum"][:1], *([stat] for stat in stats)], schema.names
        )

    schema = StructType.fromDDL(
        f"{counts_df.select('stratum').schema.toDDL()}, {_CALIBRATION_SCHEMA}"
    )
    calibration_df = counts_df.groupBy("stratum").applyInArrow(
        calibrate_stratum, schema
    )
    cutoffs = struct(*(rule.cutoff(col("step")).alias(rule.name) for rule in rules))
    return materialize_table(calibration_df.withColumn("cutoffs", cutoffs))


def apply_rules(
    signals_df: DataFrame,
    calibration_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``kept`` and the ``failed_rules`` array. Only the base rules apply to unknown strata."""
    joined_df = lookup_join(
        signals_df, calibration_df.select("stratum", "step"), ["stratum"], "left"
    )
    rule_checks = [
        when(rule.first_failing_step() <= col("step"), rule.name) for rule in rules
    ]
    failed_rules = array_compact(array(*rule_checks))
    passes_all_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return joined_df.select(
        *signals_df.columns,
        passes_all_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most ``events`` in ``trials``, for ``0 < rate < 1``."""
    counts = np.arange(min(events, trials))
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.concatenate([[0], log_ratios.cumsum()])
    return min(1.0, math.exp(np.logaddexp.reduce(log_pmf)))


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper confidence bound on the event rate."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        is_below_bound = binomial_cdf(events, trials, mid) > alpha
        low, high = (mid, high) if is_below_bound else (low, mid)
    return high


def _compute_signal_batch(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocab_bytes, vocab_offsets = utf8_bytes(words.vocabulary)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_counts, distinct_line_counts = _count_lines(texts)
    signals = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.totals(
            segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_capital_words": words.totals(np.asarray(pc.utf8_is_upper(words.vocabulary))),
        "n_letterless_words": words.totals(~has_letter),
        "n_exclamations": words.totals(
            segment_sums(vocab_bytes == ord("!"), vocab_offsets)
        ),
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = np.asarray(
        pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    )
    text_ids = segment_ids(lines.offsets.to_numpy())[is_non_blank]
    line_codes = lines.values.dictionary_encode().indices.to_numpy()[is_non_blank]
    first_indices = np.unique(
        text_ids * len(lines.values) + line_codes, return_index=True
    )[1]
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_ids = segment_ids(words.offsets)
    word_hashes = mix_hash64((text_ids << 32 | words.codes).astype(np.uint64) + 1)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WINDOW <= words.offsets[text_ids + 1]
    )
    ngram_hashes = window_hashes(word_hashes, words.offsets, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[np.asarray(pc.is_in(ngram_hashes, duplicate_hashes))]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.offsets)
