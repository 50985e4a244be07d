"""Test quality signals against a Python reference, and the calibration risk bound."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import quality
from tests.llm.corpus import WORD_PATTERN, prose
from tests.support import collect_dicts, collect_tuples

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_signals(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_python_reference(corpus):
    rng = random.Random(0)
    fragments = ["a ", "a ", "A ", "é# ", "\n", "\n", "\r\n", "\x0b", "<😀>", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        " ".join(prose(rng, 500_000)),
    ]
    docs = corpus(enumerate(texts)).withColumn("n_words", lit(-1))
    actual = collect_tuples(
        quality.compute_quality_signals(docs), "doc_id", *BASE_SIGNAL_COLUMNS
    )
    assert actual == [(i, *compute_base_signals(text)) for i, text in enumerate(texts)]


def test_binomial_cdf_and_upper_bound_match_closed_forms():
    expected = sum(math.comb(60, k) * 0.05**k * 0.95 ** (60 - k) for k in range(4))
    assert quality.binomial_cdf(3, 60, 0.05) == pytest.approx(expected)
    assert quality.binomial_cdf(0, 0, 0.05) == 1
    assert quality.binomial_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )


def test_calibrated_thresholds_respect_risk_bound_per_stratum(corpus, table):
    def make_text(n_symbols: int) -> str:
        return " ".join(f"w{i}" + "#" * (i < n_symbols) for i in range(100))

    good_symbol_counts = {
        "prose": [0] * 300,
        "code": [0] * 240 + [62] * 60,
        "scarce": [0] * 20,
        None: [0] * 300,
    }
    rows = [
        (make_text(n), lang, 1)
        for lang, counts in good_symbol_counts.items()
        for n in counts
    ]
    rows += [
        (make_text(n), lang, 0) for lang in good_symbol_counts for n in [42, 92] * 100
    ]
    rows += [(make_text(92), "unlabelled", None), ("short", "prose", 1)]
    docs = corpus([(i, text, lang, "web") for i, (text, lang, _) in enumerate(rows)])
    labels = table(
        [(i, row[2]) for i, row in enumerate(rows)] * 2, "doc_id long, quality int"
    )
    signals = quality.compute_quality_signals(docs)
    thresholds = quality.calibrate_thresholds(signals, labels)

    by_stratum = {row["stratum"]: row for row in collect_dicts(thresholds)}
    assert all(
        row["risk_bound"] <= 0.05 and row["good_rejected"] == 0
        for row in by_stratum.values()
    )
    assert by_stratum["prose"]["n_good"] == 300
    assert by_stratum["code"]["cutoffs"]["symbols"] == pytest.approx(0.9)
    rejected_rows = collect_dicts(
        quality.apply_rules(signals, thresholds).filter("not kept")
    )
    assert Counter((row["stratum"], *row["failed_rules"]) for row in rejected_rows) == {
        ("prose", "symbols"): 200,
        (None, "symbols"): 200,
        ("code", "symbols"): 100,
        ("prose",): 1,
    }
