"""Latest draft per key, with its remaining characters under a limit, as edits arrive.

Edits ``(key, seq, text, edited_at)`` arrive as files.  The stream keeps one
state row per key, the maximum ``(seq, text)`` struct, so an edit that arrives
after a higher ``seq`` of its key, or a repeated row, changes nothing.  Each
micro-batch emits the keys it touched (update mode), which replace their rows in a
keyed table.  A repeated batch stores the same rows again, and reading the table
takes as long as there are drafts, however many edits they had.  The state store
keeps one row per key for as long as the query runs: drafts never expire here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.budget import LIMIT, budget_colour, remaining_chars
from ..keyed_table import KeyedTable

STATUS_SCHEMA = "key long, seq long, text string"
EDITS_SCHEMA = "key long, seq long, text string, edited_at timestamp"


def _latest(edits: DataFrame) -> DataFrame:
    return edits.groupBy("key").agg(F.max(F.struct("seq", "text")).alias("cur"))


def _status(latest: DataFrame, limit: int) -> DataFrame:
    rem = remaining_chars("cur.text", limit)
    return latest.select("key", F.col("cur.seq").alias("seq"), F.col("cur.text").alias("text"),
                         rem.alias("remaining"), budget_colour(rem).alias("colour"))


def latest_length_status(edits: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Batch form: ``(key, seq, text, remaining, colour)`` of each key's highest-seq edit."""
    return _status(_latest(edits), limit)


def run_latest_length_status(spark: SparkSession, source: str, checkpoint: str, output: str,
                             files_per_batch: int | None = None) -> None:
    """Stream every edit file under ``source`` available now into ``output``.

    Progress and per-key state live under ``checkpoint``; running again with the
    same checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(EDITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    latest = _latest(reader.parquet(source)).select("key", "cur.seq", "cur.text")
    table = KeyedTable(spark, output, STATUS_SCHEMA, "key")

    def emit(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, order="seq")

    query = (latest.writeStream.outputMode("update").foreachBatch(emit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_length_status(spark: SparkSession, output: str, limit: int = LIMIT) -> DataFrame:
    """The current status of every key, as stored by ``run_latest_length_status``."""
    return _status(KeyedTable(spark, output, STATUS_SCHEMA, "key").rows().select("key", F.struct("seq", "text").alias("cur")), limit)
