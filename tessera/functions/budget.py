"""Remaining characters under a length limit, and its colour band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

LIMIT = 140


def remaining_chars(text, limit: int = LIMIT) -> Column:
    """``limit`` minus the length in code points (an emoji outside the BMP counts once)."""
    return (F.lit(limit) - F.length(col_of(text))).cast("int")


def budget_colour(remaining) -> Column:
    """``green`` at 15 or more, ``orange`` at 0 to 14, ``red`` below 0."""
    r = col_of(remaining)
    return F.when(r >= 15, "green").when(r >= 0, "orange").otherwise("red")
