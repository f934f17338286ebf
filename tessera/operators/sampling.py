"""Reproducible sampling decided by the MD5 of ``seed:key``.

A Bernoulli sample keeps a key when its 32-bit hash falls below the fraction;
fixed-size samples take the smallest hashes.  The per-group form is a
``row_number() <= n`` filter, which Spark plans as a partial group limit before
the shuffle, so even a group holding most rows ships only n rows per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hex, seeded_u32


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "id",
                    distinct: bool = True) -> DataFrame:
    """Rows whose key hash is below ``fraction`` of 2^32; identical rows collapse first."""
    threshold = math.ceil(fraction * 2 ** 32)
    kept = df.filter(seeded_u32(seed, key) < F.lit(threshold))
    return kept.distinct() if distinct else kept


def sample_exact(df: DataFrame, k: int, seed: int = 42, key: str = "question_id",
                 pick_col: str = "pick") -> DataFrame:
    """Exactly ``k`` rows, the smallest by ``(hash, key)``, numbered 0..k-1 in that order.

    Fails when fewer than ``k`` rows exist.
    """
    order = [seeded_hex(seed, key), F.col(key)]
    chosen = df.orderBy(*order).limit(k)
    n = chosen.count()
    if n < k:
        raise ValueError(f"sample_exact needs {k} rows, found {n}")
    numbered = chosen.withColumn(pick_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select(pick_col, *[c for c in df.columns])


def sample_per_group(df: DataFrame, group: str, n: int, seed: int = 42, key: str = "question_id",
                     place_col: str = "place") -> DataFrame:
    """The ``n`` rows of each group with the smallest ``(hash, key)``, numbered 0..n-1."""
    w = Window.partitionBy(group).orderBy(seeded_hex(seed, key), F.col(key))
    return (df.withColumn(place_col, F.row_number().over(w)).filter(F.col(place_col) <= n)
            .withColumn(place_col, (F.col(place_col) - 1).cast("int")))
