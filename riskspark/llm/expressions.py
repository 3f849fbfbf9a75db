"""Column expression helpers for text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(null_as_empty(text), F.lit(WORD_PATTERN)).cast("long")


def has_words(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def split_lines(text: Column | str) -> Column:
    """Split ``text`` into lines, keeping blank ones so that joining them restores the original."""
    return F.split(text, "\n")
