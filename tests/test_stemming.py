"""Test the full Porter stemming algorithm against the examples in the 1980 paper."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.functions.stemming import stem, stem_words
from tests.support import collect_values

EXAMPLES = {
    "plurals": "caresses>caress ponies>poni ties>ti caress>caress cats>cat is>is",
    "verb endings": """feed>feed agreed>agre plastered>plaster bled>bled motoring>motor sing>sing
        conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall
        hissing>hiss fizzed>fizz failing>fail filing>file happy>happi sky>sky""",
    "double suffixes": """relational>relat conditional>condit rational>ration valenci>valenc
        digitizer>digit conformabli>conform radicalli>radic differentli>differ vileli>vile
        analogousli>analog vietnamization>vietnam predication>predic operator>oper feudalism>feudal
        decisiveness>decis hopefulness>hope callousness>callous formaliti>formal sensitiviti>sensit
        sensibiliti>sensibl triplicate>triplic formative>form formalize>formal electrical>electr
        goodness>good generalizations>gener oscillators>oscil""",
    "single suffixes": """revival>reviv allowance>allow inference>infer airliner>airlin
        gyroscopic>gyroscop adjustable>adjust defensible>defens irritant>irrit replacement>replac
        adjustment>adjust dependent>depend adoption>adopt opinion>opinion communism>commun
        activate>activ angulariti>angular homologous>homolog effective>effect bowdlerize>bowdler
        agreement>agreement probate>probat rate>rate cease>ceas controll>control roll>roll""",
    "later changes are not applied": "possibly>possibli apology>apologi dying>dy skies>ski",
}


@pytest.mark.parametrize("group", EXAMPLES)
def test_stem_matches_published_examples(group):
    expected = dict(pair.split(">") for pair in EXAMPLES[group].split())
    assert {word: stem(word) for word in expected} == expected


@settings(database=None, deadline=None)
@given(st.text(string.ascii_lowercase, min_size=1, max_size=12))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(stem(word)) <= len(word)


def test_stem_words_preserves_order_across_arrow_batches(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = table(
        zip([[], [], ["cats", "falling", "cats"], [], ["ponies"]]), "w array<string>"
    ).coalesce(1)
    assert collect_values(df, stem_words("w")) == [
        [],
        [],
        ["cat", "fall", "cat"],
        [],
        ["poni"],
    ]
