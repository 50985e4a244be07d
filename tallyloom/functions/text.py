"""Tokenisers and text cleaners. Null is treated as an empty string unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from tallyloom.functions.columns import ColumnOrName, column

_SPACE = r"\p{IsWhite_Space}"
_TOKEN_EDGE = rf"[^{_SPACE}\p{{Punct}}]"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(column(text), lit(""))


def blank_to_null(text: ColumnOrName, width: int | None = None) -> Column:
    """Trim spaces, truncate to ``width`` if given and trim again. Null and blank return null."""
    trimmed = trim(column(text))
    if width is not None:
        trimmed = rtrim(trimmed.substr(1, width))
    return when(trimmed != "", trimmed)


def strip_special(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII letters, ASCII digits and whitespace."""
    return regexp_replace(null_to_empty(text), f"[^a-zA-Z0-9{_SPACE}]+", "")


def terms(text: ColumnOrName) -> Column:
    """Extract lower-cased tokens of two or more Unicode letters, numbers or underscores."""
    return _extract_matches(lower(null_to_empty(text)), r"[\p{L}\p{N}_]{2,}")


def lowered_words(text: ColumnOrName) -> Column:
    """Lower-case the text and extract the runs of a-z."""
    return _extract_matches(lower(null_to_empty(text)), "[a-z]+")


def ascii_words(text: ColumnOrName) -> Column:
    """Extract the runs of ASCII letters and lower-case them.

    Unlike in :func:`lowered_words`, a non-ASCII letter that lower-cases to ASCII is a delimiter.
    """
    return lowered_words(regexp_replace(column(text), r"\P{ASCII}+", " "))


def spaced_tokens(text: ColumnOrName) -> Column:
    """Split on whitespace, strip outer ASCII punctuation and keep tokens of 2+ characters."""
    return _extract_matches(
        null_to_empty(text), f"{_TOKEN_EDGE}[^{_SPACE}]*{_TOKEN_EDGE}"
    )


def is_upper_case(token: Column) -> Column:
    """Return true if the token has an upper-case letter and no lower-case letters."""
    return ~token.rlike(r"\p{Ll}") & token.rlike(r"\p{Lu}")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
