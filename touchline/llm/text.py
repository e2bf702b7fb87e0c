"""Column expressions that cut texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = r"[\x20\x09-\x0D]+"
#: Everything that is neither an ASCII letter or digit nor a character beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; letters beyond ASCII stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced_words(text: Column) -> Column:
    """The words of ``text`` between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def plain_words(text: Column) -> Column:
    """The lower-cased words of ``text`` without ASCII punctuation; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def count_plain_words(text: Column) -> Column:
    """The number of ``plain_words``, without making them."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")).cast("bigint")
