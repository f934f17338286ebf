"""Column expressions over text: tokens, code points and bracket depth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text) -> Column:
    """Tokens of ``text`` split at U+0020 only; tabs and no-break spaces stay inside tokens."""
    return F.split(col_of(text), " ")


def code_points(text) -> Column:
    """The characters of ``text`` as one-code-point strings; empty text gives an empty array."""
    return F.regexp_extract_all(col_of(text), F.lit("(?s)."), 0)


def bracket_fold(text, open_char: str = "(", close_char: str = ")") -> Column:
    """Struct ``(depth, low)``: final depth and lowest running depth of the round brackets.

    Other characters are removed first, so the fold only visits brackets.
    """
    pattern = "[^" + "\\" + open_char + "\\" + close_char + "]"
    brackets = F.split(F.regexp_replace(col_of(text), pattern, ""), "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low"))

    def step(acc, ch):
        delta = F.when(ch == open_char, 1).when(ch == close_char, -1).otherwise(0)
        depth = acc["depth"] + delta
        return F.struct(depth.alias("depth"), F.least(acc["low"], depth).alias("low"))

    return F.aggregate(brackets, start, step)


def is_balanced(text) -> Column:
    """True when the round-bracket depth never drops below 0 and ends at 0."""
    fold = bracket_fold(text)
    return (fold["depth"] == 0) & (fold["low"] >= 0)
