"""Postings as headerless comma-separated text, without quoting.

Fields: posting_type, id, accepted_answer, parent_id, score and, for questions,
tags.  Empty accepted_answer or parent_id fields are null; a line of five
fields has no tags.  Numbers that are not integers, and lines with fewer than
five fields, fail the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

POSTING_SCHEMA = StructType([
    StructField("posting_type", IntegerType()), StructField("id", LongType()),
    StructField("accepted_answer", LongType()), StructField("parent_id", LongType()),
    StructField("score", IntegerType()), StructField("tags", StringType())])


def _integer(field: Column, kind: str) -> Column:
    """The integer that a field holds; anything else fails the read, whether or not Spark's ANSI mode is on."""
    number = F.when(field.rlike("^[+-]?[0-9]+$"), field.try_cast(kind))
    wrong = F.raise_error(F.concat(F.lit("not an integer in a posting line: "), field))
    return F.when(field.isNull() | number.isNotNull(), number).otherwise(wrong.cast(kind))


def parse_posting_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    fields = F.split(F.col(column), ",", -1)
    checked = lines.select(fields.alias("f")).filter(
        F.when(F.size("f") >= 5, F.lit(True)).otherwise(F.raise_error(F.lit("posting line with fewer than 5 fields"))))
    f = F.col("f")
    return checked.select(
        _integer(f[0], "int").alias("posting_type"), _integer(f[1], "long").alias("id"),
        _integer(F.nullif(f[2], F.lit("")), "long").alias("accepted_answer"),
        _integer(F.nullif(f[3], F.lit("")), "long").alias("parent_id"),
        _integer(f[4], "int").alias("score"), F.try_element_at(f, F.lit(6)).alias("tags")).to(POSTING_SCHEMA)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Typed postings from text files, one record per line."""
    return parse_posting_lines(spark.read.option("lineSep", "\n").text(path))
