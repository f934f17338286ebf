"""Wide CSV survey files: a header row, a string id column, then numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def header_schema(columns: list[str]) -> StructType:
    """First column string, every other column double, from the header's names."""
    return StructType([StructField(columns[0], StringType())] +
                      [StructField(c, DoubleType()) for c in columns[1:]])


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header into a typed table; malformed numbers fail the read.

    The columns of all files must come in the order of the first one's header; a file
    with another order fails the read.  Blank cells read as null (CSV sources are always nullable), so callers set
    such rows aside with ``operators.survey.blank_rows``.
    """
    columns = spark.read.option("header", True).csv(path).columns
    return (spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
            .schema(header_schema(columns)).csv(path))
