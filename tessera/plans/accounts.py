"""Account balances of customers and suppliers in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from ..tables import read_table

LOWEST = 100


def smallest_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest balances of both tables, each table cut to as many before they are merged."""
    order = [F.col("balance"), F.col("source"), F.col("id")]
    parts = []
    for source, key, balance in (("customer", "c_custkey", "c_acctbal"), ("supplier", "s_suppkey", "s_acctbal")):
        rows = read_table(spark, tables_dir, source).select(
            F.lit(source).alias("source"), F.col(key).cast("long").alias("id"), F.col(balance).cast("double").alias("balance"))
        parts.append(rows.where(F.col("balance").isNotNull() & ~F.isnan("balance")).orderBy(*order).limit(LOWEST))
    lowest = parts[0].unionByName(parts[1]).orderBy(*order).limit(LOWEST)
    return rank_rows(lowest, order, bounded=True).select("rank", "source", "id", "balance")


SMALLEST_MERGED_SQL = """SELECT CAST(row_number() OVER (ORDER BY balance, source, id) AS INTEGER) AS rank, source, id, balance
FROM (SELECT 'customer' AS source, CAST(c_custkey AS BIGINT) AS id, CAST(c_acctbal AS DOUBLE) AS balance FROM customer
      UNION ALL SELECT 'supplier', s_suppkey, s_acctbal FROM supplier)
WHERE balance IS NOT NULL AND NOT isnan(balance) ORDER BY balance, source, id LIMIT 100"""
