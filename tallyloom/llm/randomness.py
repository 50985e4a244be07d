"""Statistical tests for whether a string was drawn uniformly at random from its alphabet.

Passing a randomness test is not evidence by itself, since a short word passes almost any test. The
null hypothesis is therefore reversed: the string is as patterned as words and identifiers are. The
p-value is small only for strings that fit the uniform distribution well and are long enough for
that fit to be significant.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    exp,
    greatest,
    instr,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tallyloom.llm.spans import let

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
# Per-symbol counts are too sparse to test short strings alone, so symbols are also grouped into
# classes: digits, uppercase letters, lowercase vowels, lowercase consonants and punctuation.
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]", "[+/_-]")
# Minimum contribution of each character of a patterned string to the combined test statistic.
PATTERN_EFFECT_SIZE = 0.8


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the token's characters.

    The result is null if no alphabet matches, or if the token is a plain word or number.
    """
    encoding = when(
        token.rlike("^(?:[0-9+/_-]*+$|[A-Z+/_-]*+$|[A-Z]?[a-z+/_-]*+$)"), None
    )
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(token.rlike(f"^[{re.escape(alphabet)}]*+$"), name)
    return encoding


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Compute the randomness test statistics for a token of two or more characters.

    ``uniformity`` is Pearson's chi-squared over the character classes, with ``freedom`` degrees of
    freedom. The others are z-scores: ``repeats`` for chi-squared over individual symbols, ``runs``
    for transitions between the alphabet's lower and upper half, and ``serial`` for the lag-1
    serial correlation.
    """
    alphabet = _lookup_by_encoding(encoding, ALPHABETS)
    class_sizes = {
        name: [len(re.findall(c, a)) for c in CHARACTER_CLASSES]
        for name, a in ALPHABETS.items()
    }
    symbols = split(token, "")
    sample = struct(
        F.length(token).cast("double").alias("n"),
        F.length(alphabet).cast("double").alias("k"),
        let(alphabet, lambda a: transform(symbols, lambda s: instr(a, s) - 1)).alias(
            "codes"
        ),
        transform(
            array_distinct(symbols), lambda s: _count_occurrences(token, s)
        ).alias("by_symbol"),
        array(*(regexp_count(token, lit(c)) for c in CHARACTER_CLASSES)).alias(
            "by_class"
        ),
        _lookup_by_encoding(encoding, class_sizes).alias("class_sizes"),
    )
    return let(sample, _compute_test_statistics)


def pattern_p_value(statistics: Column, length: Column) -> Column:
    """Return the probability that a patterned string of this length looks at least as random.

    Under that null hypothesis the sum of squares follows a non-central chi-squared distribution,
    whose square root is approximately normal (Sankaran, 1963).
    """

    def compute_p_value(stats: Column) -> Column:
        z_scores = greatest(stats["repeats"], lit(0.0)), stats["runs"], stats["serial"]
        combined_chi2 = stats["uniformity"] + sum(z**2 for z in z_scores)
        shift = (stats["freedom"] + 2) / 2
        observed = sqrt(greatest(combined_chi2 - shift, lit(0.0)))
        return let(observed - sqrt(PATTERN_EFFECT_SIZE * length + shift), _normal_cdf)

    return let(statistics, compute_p_value)


def _compute_test_statistics(sample: Column) -> Column:
    n = sample["n"]
    k = sample["k"]
    codes = sample["codes"]

    def chi2_term(count: Column, class_size: Column) -> Column:
        return zeroifnull(
            try_divide((count - n * class_size / k) ** 2, n * class_size / k)
        )

    def sum_adjacent_pairs(pair_fn) -> Column:
        num_pairs = size(codes) - 1
        return _total(
            zip_with(
                F.slice(codes, 1, num_pairs), F.slice(codes, 2, num_pairs), pair_fn
            )
        )

    symbol_chi2 = (
        k / n * _total(transform(sample["by_symbol"], lambda count: count**2)) - n
    )
    transitions = sum_adjacent_pairs(
        lambda a, b: ((a < k / 2) != (b < k / 2)).cast("int")
    )
    lag_product_sum = sum_adjacent_pairs(
        lambda a, b: (a - (k - 1) / 2) * (b - (k - 1) / 2)
    )
    return struct(
        _total(zip_with(sample["by_class"], sample["class_sizes"], chi2_term)).alias(
            "uniformity"
        ),
        (size(array_remove(sample["class_sizes"], 0)) - 1).alias("freedom"),
        ((symbol_chi2 - (k - 1)) / sqrt(2 * (k - 1) * (1 - 1 / n))).alias("repeats"),
        ((2 * transitions - (n - 1)) / sqrt(n - 1)).alias("runs"),
        (lag_product_sum / ((k * k - 1) / 12 * sqrt(n - 1))).alias("serial"),
    )


def _lookup_by_encoding(encoding: Column, mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[encoding]


def _count_occurrences(token: Column, symbol: Column) -> Column:
    return octet_length(token) - octet_length(replace(token, symbol))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 with Page's logistic formula (1977)."""
    return 1 / (1 + exp(-1.5976 * z * (1 + 0.04417 * z * z)))
