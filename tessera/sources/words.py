"""Word lists: one word per line, UTF-8, split at line feeds only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """``word`` per line, case and surrounding characters kept, empty lines included."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))
