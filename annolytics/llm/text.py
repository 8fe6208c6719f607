"""Column expressions for words, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
NON_BLANKS = r"[^\x20\x09-\x0D]+"

#: Everything in ASCII that is neither a digit nor a lower-case letter.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def blank_separated(text: Column) -> Column:
    """Array of the runs of characters between ASCII blanks."""
    return F.array_remove(F.split(text, BLANKS), "")


def plain_words(text: Column) -> Column:
    """Array of lower-cased words: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), PUNCTUATION), "")


def word_count(text: Column) -> Column:
    """Number of runs of characters between ASCII blanks, as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_BLANKS)), F.lit(0)).cast("long")
