"""The Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping" (1980)."""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

STEM_CACHE_SIZE = 500_000

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the paper.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: str) -> str:
    """Return the stem of a lower-case English word. Words of one or two letters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_verb_suffix(_replace_suffix(word, _STEP_1A, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _STEP_2, min_measure=1)
    word = _replace_suffix(word, _STEP_3, min_measure=1)
    if not re.search("(?<![st])ion$", word):
        word = _replace_suffix(word, _STEP_4, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


@arrow_udf(ArrayType(StringType()))
def stem_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem an array column. Python handles each distinct word once per batch, not once per token."""
    cached_stem = lru_cache(STEM_CACHE_SIZE)(stem)
    for batch in batches:
        words = batch.flatten().dictionary_encode()
        stems = pa.array(
            [cached_stem(word) for word in words.dictionary.to_pylist()], pa.string()
        )
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        yield pa.ListArray.from_arrays(offsets, stems.take(words.indices))


def _consonant_vowel_pattern(word: str) -> str:
    """Encode the word as consonants (c) and vowels (v); y is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem meets ``min_measure``; try no shorter one."""
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None or _measure(word.removesuffix(suffix)) < min_measure:
        return word
    return word.removesuffix(suffix) + rules[suffix]


def _strip_verb_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    root = re.sub("(ed|ing)$", "", word)
    if root == word or "v" not in _consonant_vowel_pattern(root):
        return word
    if root.endswith(("at", "bl", "iz")):
        return root + "e"
    if root.endswith(root[-1] * 2) and _consonant_vowel_pattern(root).endswith("c"):
        return root if root[-1] in "lsz" else root[:-1]
    return root + "e" if _is_short(root) else root
