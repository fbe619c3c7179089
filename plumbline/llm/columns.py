"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def single_spaced(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def id_nulls_last(column: str = "doc_id") -> Column:
    """Return the id as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def carried(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except ``exclude_cols`` into a struct to avoid clashes with temporary columns.

    Select ``carried.*`` to unpack them.
    """
    excluded = {name.lower() for name in exclude_cols}
    passthrough_cols = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return F.struct(*(F.col(f"`{name}`") for name in passthrough_cols)).alias("carried")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]
