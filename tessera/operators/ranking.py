"""Ranking rows under a total order.

``rank_rows`` numbers rows 1..n by a sort that must end in a unique key.  Large
inputs are range-partitioned and sorted by Spark, written to a reliable
checkpoint, and numbered by adding each partition's row offset to the row's
place inside its partition, so no single task ever sees all rows.  Inputs whose
size is bounded by a parameter list or an alphabet can use a plain window.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import checkpoint_base

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in its low 33 bits


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank",
              bounded: bool = False, rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows that come before the row in ``order``.

    ``order`` must be a total order (its last key unique).  With ``bounded=True``
    the input is known to be small (for example one row per listed term) and a
    single window is used.  ``rank_type`` is the type of the numbers; tables of
    more than 2**31 rows need ``long``.
    """
    if bounded:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    checkpoint_base(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = dict(tagged.groupBy("_part").count().collect())
    if not sizes:
        return ordered.withColumn(rank_col, F.lit(None).cast(rank_type))
    starts = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes)))]
    offset = F.get(F.lit(starts).cast("array<long>"), F.col("_part"))
    return tagged.withColumn(rank_col, (offset + F.col("_local") + 1).cast(rank_type)).drop("_part", "_local")
