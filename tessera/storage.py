"""Shared storage locations: the checkpoint folder and fresh scratch folders under it.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that write
tables put them in a fresh folder under the cluster's checkpoint directory, so
that lost executors never take intermediate results with them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir``.

    Only when neither the context nor the configuration names one (a local
    session, as in tests) is a temporary folder created and registered.  A
    cluster without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_base(spark)}/{label}-{uuid.uuid4().hex}"


def stored(table: DataFrame, label: str = "table") -> DataFrame:
    """Write ``table`` to a fresh scratch folder and read it from there.

    Like a checkpoint this cuts the lineage, but Spark also learns how large the
    table really is.  After a checkpoint it goes on multiplying the estimates of
    all joins before, which in a loop soon takes longer than the work itself.
    """
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
