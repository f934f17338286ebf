"""Stored tables with one row for each key, kept up to date in place.

The rows lie in folders by the hash of their key, and each folder belongs to one
bucket of the key.  New rows are joined only with the folders that their keys fall
into, and only these are written anew.  As Spark knows the buckets, it moves the new
rows to the stored ones and never shuffles what is stored.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARTS = 32      #: folders; more of them let a small change rewrite less
BUCKETS = 8     #: tasks that join new rows with stored ones; must divide PARTS


class KeyedTable:
    """A set of rows stored in the folder ``path``, which is created or opened.

    ``schema`` is a DDL string that includes ``key``.  ``parts`` and ``buckets``
    must stay the same each time that a folder is opened.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, parts: int = PARTS, buckets: int = BUCKETS):
        if parts % buckets:
            raise ValueError(f"{parts} parts can't be dealt to {buckets} buckets")
        self.spark, self.key, self.parts = spark, key, parts
        self.name = f"keyed_{uuid.uuid4().hex}"
        # writing no rows creates the folder, but leaves one with rows as it is
        spark.createDataFrame([], f"{schema}, _part INT").write.mode("append").partitionBy("_part").parquet(path)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} ({schema}, _part INT) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                  f"PARTITIONED BY (_part) CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.columns = [c for c in spark.table(self.name).columns if c != "_part"]
        spark.catalog.recoverPartitions(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def upsert(self, rows: DataFrame, order: str | None = None) -> tuple[int, int]:
        """Store ``rows``, at most one for each key; returns how many keys were new and how many already there.

        A row replaces the stored one of its key, but with ``order`` only if that
        column isn't lower.  Rows without a key are left out.  Storing the same rows
        again changes nothing, so a job that was cut off may be repeated.
        """
        part = F.pmod(F.hash(self.key), F.lit(self.parts))
        rows = rows.select(*self.columns).where(F.col(self.key).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in rows.select(part).distinct().collect()]
            return self._store(rows, touched, part, order) if touched else (0, 0)
        finally:
            rows.unpersist()

    def _store(self, rows: DataFrame, touched: list[int], part: Column, order: str | None) -> tuple[int, int]:
        stored = self.spark.table(self.name).where(F.col("_part").isin(touched)).select(F.struct(*self.columns).alias("old"))
        both = stored.join(rows.select(F.struct(*self.columns).alias("new")), F.col(f"old.{self.key}") == F.col(f"new.{self.key}"), "full")
        newer = F.col("old").isNull() | (F.lit(True) if order is None else F.col(f"new.{order}") >= F.col(f"old.{order}"))
        counts = Observation()
        both = both.observe(counts, F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("known"))
        kept = both.select(F.when(F.col("new").isNotNull() & newer, F.col("new")).otherwise(F.col("old")).alias("kept")).select("kept.*")
        kept.withColumn("_part", part).write.mode("overwrite").insertInto(self.name)
        return counts.get["added"], counts.get["known"]
