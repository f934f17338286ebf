"""Ordered scans over keyed series ``(series_id, pos, value)``.

A window keyed by ``series_id`` alone would put a whole series in one task, so
prefix scans use a block form: positions are cut into blocks, each block is
scanned by its own window, block summaries are prefix-combined per series (one
row per block), and the carry is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import rank_rows

BLOCK = 1 << 14


def slope_term():
    """0 at position 0, value / pos elsewhere; a null value has no term."""
    return (F.when(F.col("value").isNull(), None).when(F.col("pos") == 0, F.lit(0.0))
            .otherwise(F.col("value") / F.col("pos")))


def running_max_slope(series: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(series_id, pos, out)``: running maximum of the slope term, 0 before any term."""
    rows = series.select("series_id", "pos", slope_term().alias("t"),
                         F.expr(f"pos div {int(block)}").alias("blk"))
    within = Window.partitionBy("series_id", "blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    scanned = rows.withColumn("run", F.max("t").over(within))
    before = Window.partitionBy("series_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy("series_id", "blk").agg(F.max("t").alias("bmax"))
             .withColumn("carry", F.max("bmax").over(before)).select("series_id", "blk", "carry"))
    joined = scanned.join(carry, ["series_id", "blk"])
    out = F.greatest(F.coalesce("run", F.lit(0.0)), F.coalesce("carry", F.lit(0.0)))
    return joined.select("series_id", "pos", out.alias("out"))


def smallest_k(series: DataFrame, k: int = 3) -> DataFrame:
    """``(series_id, rank, pos, value)``: each series' k smallest values, ties by position.

    Planned as a partial group limit before the shuffle, so a long series ships
    at most k rows per task.
    """
    w = Window.partitionBy("series_id").orderBy("value", "pos")
    return (series.filter(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k).select("series_id", F.col("rank").cast("int"), "pos", "value"))


def medians(series: DataFrame) -> DataFrame:
    """``(series_id, n, median)`` of the values that aren't null; NaN is larger than any number.

    All values are sorted by series and size in one distributed sort, which cuts a
    long series across tasks; then the middle ones are looked up by their place.
    """
    ranked = rank_rows(series.filter(F.col("value").isNotNull()).select("series_id", "value", "pos"),
                       [F.col("series_id"), F.col("value"), F.col("pos")], rank_type="long")
    sizes = ranked.groupBy("series_id").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
    middle = sizes.select("series_id", F.explode(F.array_distinct(F.array(F.expr("first + (n - 1) div 2"), F.expr("first + n div 2")))).alias("rank"))
    found = middle.join(ranked.select("rank", "value"), "rank").groupBy("series_id").agg(F.avg("value").alias("median"))
    return series.select("series_id").distinct().join(sizes, "series_id", "left").join(found, "series_id", "left").select(
        "series_id", F.coalesce("n", F.lit(0)).alias("n"), "median")


def smallest_k_merged(tables: list[DataFrame], k: int, order: list[str], group: str | None = None) -> DataFrame:
    """The k smallest rows of several tables merged, duplicates kept, overall or per group."""
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.unionByName(t)
    if group is None:
        return merged.orderBy(*order).limit(k)
    w = Window.partitionBy(group).orderBy(*order)
    return merged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
