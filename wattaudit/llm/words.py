"""Native text measures that several operators share. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular-expression classes.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def matches(text: Column, pattern: str) -> Column:
    """Number of matches of ``pattern`` in the text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null or blank text."""
    return matches(text, f"{NOT_SPACE}+")


def chars_in(text: Column, char_class: str) -> Column:
    """How many of the text's characters are in a class such as ``[0-9]``; 0 for a null text."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", "")), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
