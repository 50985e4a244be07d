"""Where regular expressions match, and text with spans replaced, from built-in functions only.

A span counts code points from 0, and its ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Appending copies an array and slicing scans a text, so long lists are handled in blocks.
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def match_spans(
    text: Column, pattern: str, tail_group: int = 0, whole: bool = False
) -> Column:
    """``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, none being empty.

    With ``tail_group``, they describe that group, which has to end where the match does. With
    ``whole`` as well, only ``value`` does, and the span stays that of the match.
    """

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _running_sums(
            zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        values = (
            regexp_extract_all(text, lit(pattern), tail_group)
            if tail_group
            else matches
        )
        starts = zip_with(
            ends, matches if whole else values, lambda end, s: end - length(s)
        )
        spans = zip_with(starts, ends, describe)
        spans = zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    def describe(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def running_max_end(spans: Column) -> Column:
    """The greatest ``end`` among the first 0, 1, ... and all of the spans."""
    return array_prepend(_prefix_scan(spans["end"], lambda a, b: greatest(a, b)), 0)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Put ``replacement`` in place of each stretch that spans, sorted by start, cover."""

    def gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def cut(source: Column, start: Column, end: Column) -> Column:
        return substring(source, start + 1, end - start)

    def cut_block(gaps: Column) -> Column:
        origin = gaps[0]["start"]
        return let(
            cut(text, origin, element_at(gaps, -1)["end"]),
            lambda part: transform(
                gaps, lambda g: cut(part, g["start"] - origin, g["end"] - origin)
            ),
        )

    def rewrite(found: Column) -> Column:
        gaps = zip_with(
            running_max_end(found), array_append(found["start"], length(text)), gap
        )
        uncovered = F.filter(gaps, lambda g: g["start"] <= g["end"])
        parts = flatten(transform(let(uncovered, _split_into_blocks), cut_block))
        return when(size(found) > 0, array_join(parts, replacement)).otherwise(text)

    return let(spans, rewrite)


def _split_into_blocks(values: Column) -> Column:
    starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE))
    return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))


def _running_sums(values: Column) -> Column:
    return _prefix_scan(values, lambda a, b: a + b)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running result of ``combine`` over an array of integers, starting from 0."""

    def extend(results: Column, value: Column) -> Column:
        return array_append(results, combine(element_at(results, -1), value))

    def add_block(done: Column, block: Column) -> Column:
        carried = F.slice(element_at(done, -1), -1, 1)
        return array_append(done, aggregate(block, carried, extend))

    blocks = aggregate(let(values, _split_into_blocks), lit([[0]]), add_block)
    return flatten(transform(blocks, lambda block: F.slice(block, 2, _BLOCK_SIZE)))
