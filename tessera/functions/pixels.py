"""Packed 32-bit pixels: red in the high byte, alpha in the low byte, stored signed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def channel(rgba, shift: int) -> Column:
    """The byte at ``shift`` bits of the unsigned pixel value."""
    return F.shiftrightunsigned(col_of(rgba), shift).bitwiseAND(F.lit(255))


def unpack(rgba) -> list[Column]:
    """``r, g, b, a`` columns (0..255) of a packed pixel."""
    return [channel(rgba, s).alias(n) for n, s in (("r", 24), ("g", 16), ("b", 8), ("a", 0))]


def pack(r, g, b, a) -> Column:
    """Packed signed 32-bit pixel of four 0..255 channels."""
    parts = [F.shiftleft(col_of(c).cast("int"), s) for c, s in ((r, 24), (g, 16), (b, 8), (a, 0))]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])


def unit(byte) -> Column:
    """A channel byte as a unit value, divided by 256 so it stays below 1."""
    return col_of(byte) / F.lit(256.0)


def unit_to_byte(v) -> Column:
    """``clamp(trunc(v * 256), 0, 255)``."""
    return F.least(F.greatest((col_of(v) * 256).cast("int"), F.lit(0)), F.lit(255))
