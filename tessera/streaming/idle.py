"""Close drafts that have gone without an edit for some time, while edits keep arriving.

Edits ``(key, seq, text, edited_at)`` arrive as files, at most ``late`` behind later
ones.  A draft's edits form a session as long as none comes more than ``idle`` after
the one before.  Once the stream's time has passed the end of a session, its draft is
closed: one row goes to the output and the draft is forgotten, so the state holds open
drafts only.  It lies in RocksDB on the executors' disks, with its changes in the
checkpoint folder, and so may be larger than their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .drafts import EDITS_SCHEMA

IDLE = "7 days"
LATE = "2 days"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def draft_sessions(edits: DataFrame, idle: str = IDLE, late: str = LATE) -> DataFrame:
    """``(key, first_at, last_at, edits, seq, text)``: each draft's edits without a gap of more than ``idle``.

    ``seq`` and ``text`` are those of its highest ``seq``; repeated rows count once.
    Works on tables, where ``late`` means nothing, and on streams alike.
    """
    if edits.isStreaming:
        edits = edits.withWatermark("edited_at", late).dropDuplicatesWithinWatermark(["key", "seq"])
    else:
        edits = edits.dropDuplicates(["key", "seq"])
    sessions = edits.groupBy("key", F.session_window("edited_at", idle)).agg(
        F.min("edited_at").alias("first_at"), F.max("edited_at").alias("last_at"), F.count("*").alias("edits"), F.max(F.struct("seq", "text")).alias("last"))
    return sessions.where("key is not null").select("key", "first_at", "last_at", "edits", "last.seq", "last.text")


def run_close_idle_drafts(spark: SparkSession, source: str, checkpoint: str, output: str, idle: str = IDLE,
                          late: str = LATE, files_per_batch: int | None = None) -> StreamingQuery:
    """Read every edit file under ``source`` available now and append the drafts that it closes to ``output``.

    Running again with the same ``checkpoint`` goes on after the last batch, and
    each closing is in ``output`` once.  Returns the ended query.
    """
    reader = spark.readStream.schema(EDITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKS_DB)     # a query keeps the settings that it starts with
    try:
        query = (draft_sessions(reader.parquet(source), idle, late).writeStream.outputMode("append").format("parquet")
                 .option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()
    return query


def end_edits(spark: SparkSession, source: str, idle: str = IDLE, late: str = LATE) -> None:
    """Add a last row to ``source``, an edit of no draft that comes so late that the next run closes all drafts."""
    end = F.max("edited_at") + F.expr(f"interval {idle}") + F.expr(f"interval {late}") + F.expr("interval 1 day")
    last = spark.read.schema(EDITS_SCHEMA).parquet(source).agg(end.alias("edited_at")).where("edited_at is not null")
    last.selectExpr("cast(null as long) key", "cast(null as long) seq", "cast(null as string) text", "edited_at").coalesce(1).write.mode("append").parquet(source)
