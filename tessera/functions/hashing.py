"""Reproducible pseudo-random draws from the MD5 of ``"seed:key"``.

They depend only on the seed and the key, never on partitioning or row order,
and DuckDB computes the same digests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def seeded_hex(seed, key) -> Column:
    """MD5 hex of ``seed:key`` where ``seed`` is a literal and ``key`` a column."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def seeded_u32(seed, key) -> Column:
    """The first 8 hex digits of ``seeded_hex`` as an unsigned 32-bit integer."""
    return F.conv(F.substring(seeded_hex(seed, key), 1, 8), 16, 10).cast("long")
