"""Sets as one-column distinct DataFrames, and quantifiers over tables.

A set is a DataFrame with a single ``member`` column whose values are distinct
and never null.  Union, intersection and difference are Spark's distinct set
operations, planned as shuffles with partial de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_set(df: DataFrame, col: str | Column, name: str = "member") -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.select(c.alias(name)).filter(F.col(name).isNotNull()).distinct()


def singleton(spark, value, type_name: str = "long") -> DataFrame:
    return spark.createDataFrame([(value,)], f"member {type_name}")


def set_union(s: DataFrame, t: DataFrame) -> DataFrame:
    return s.union(t).distinct()


def set_intersect(s: DataFrame, t: DataFrame) -> DataFrame:
    return s.intersect(t)


def set_difference(s: DataFrame, t: DataFrame) -> DataFrame:
    return s.subtract(t)


def set_map(s: DataFrame, f) -> DataFrame:
    """The image of ``s`` under ``f`` (a function from Column to Column), each value once."""
    return s.select(f(F.col("member")).alias("member")).distinct()


def set_contains(s: DataFrame, probes: DataFrame, on: str = "member") -> DataFrame:
    """Probe rows whose ``on`` value is a member of ``s``."""
    return probes.join(s.withColumnRenamed("member", on), on, "left_semi")


def all_match(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``result``: every row satisfies ``predicate`` (true on an empty table)."""
    return df.agg(F.coalesce(F.bool_and(predicate), F.lit(True)).alias("result"))


def any_match(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``result``: some row satisfies ``predicate`` (false on an empty table)."""
    return df.agg(F.coalesce(F.bool_or(predicate), F.lit(False)).alias("result"))
