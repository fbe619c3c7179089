"""String predicates and trimming helpers. Positions and lengths are in Unicode code points."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def contains_any(text: Column, tokens: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal tokens."""
    return any_of(text.contains(token) for token in tokens)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the literal prefixes."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def contains_ignore_case(text: Column, keyword: str) -> Column:
    """Return whether the text contains the keyword, ignoring case for ASCII letters only.

    A pre-check for the first two letters needs no decoding and skips the regex for most values.
    """
    may_contain = all_of(
        contains_any(text, (letter, letter.swapcase())) for letter in keyword[:2]
    )
    return may_contain & text.rlike(rf"(?i)\Q{keyword}\E")


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def without_last_character(text: Column) -> Column:
    """Drop the last code point, returning null for an empty string."""
    return F.when(text != "", F.left(text, F.length(text) - 1))
