"""Letter signatures: a string's characters, lower-cased and sorted by code point.

A signature is kept as that sorted string (an equi-join key) and, where
arithmetic is needed, as a ``map<string,int>`` of character counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import code_points, col_of


def folded(text, drop_spaces: bool = False) -> Column:
    """Unicode lower case, optionally with U+0020 removed."""
    low = F.lower(col_of(text))
    return F.regexp_replace(low, " ", "") if drop_spaces else low


def signature(text, drop_spaces: bool = False) -> Column:
    """Sorted lower-cased characters joined without separator; non-letters are kept."""
    return F.array_join(F.array_sort(code_points(folded(text, drop_spaces))), "")


def char_counts(text) -> Column:
    """``map<string,int>`` of each character of ``text`` (used on signatures or folded text)."""
    chars = code_points(col_of(text))
    return F.map_from_entries(F.transform(F.array_distinct(chars), lambda c: F.struct(
        c.alias("key"), F.size(F.filter(chars, lambda x: x == c)).alias("value"))))


def subtract_counts(x, y) -> Column:
    """Multiset difference of two count maps, keeping counts above zero."""
    diff = F.map_zip_with(col_of(x), col_of(y),
                          lambda k, a, b: (F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))).cast("int"))
    return F.map_filter(diff, lambda k, v: v > 0)


def counts_signature(counts) -> Column:
    """The sorted signature string of a count map."""
    return F.array_join(F.array_sort(F.flatten(F.transform(
        F.map_entries(col_of(counts)), lambda e: F.array_repeat(e["key"], e["value"])))), "")
