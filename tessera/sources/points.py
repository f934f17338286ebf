"""Benchmark points on a shifted lattice with reproducible noise.

Point i has coordinates ``((i + c) mod k) / k + u(s, i)`` for (c, s) = (1, 1),
(5, 3), (7, 5), where ``u(s, i)`` is half of the first 13 hex digits of
MD5(``s:i``) read as a fraction of 16^13, so 0 <= u < 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (lattice shift, noise seed) of the x, y and z coordinates.
AXES = ((1, 1), (5, 3), (7, 5))


def noise(seed: int, i: Column) -> Column:
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), i.cast("string"))), 1, 13)
    return F.lit(0.5) * F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(float(16 ** 13))


def generate_points(spark: SparkSession, n: int, k: int = 32) -> DataFrame:
    """``(id, features)`` for i in 0..n-1, spread over the session's default parallelism."""
    i = F.col("id")
    coords = [((i + shift) % k).cast("double") / F.lit(float(k)) + noise(seed, i) for shift, seed in AXES]
    return spark.range(n).select("id", F.array(*coords).alias("features"))
