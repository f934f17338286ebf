"""Shards along a Hilbert curve through several metadata columns.

Every column is cut into ranges, which makes each row a cell of a grid.  The
Hilbert curve visits the cells so that neighbours on the curve are neighbours
in the grid, and each shard is a run of rows along the curve.  A shard then
covers a narrow range of every column, so readers that filter on any of them
skip most shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from ..storage import checkpoint_base

BITS = 6             #: each column is cut into 2 ** BITS ranges at most


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid cells, given as one row of numbers below 2 ** bits for each dimension."""
    axes = cells.astype(np.int64).copy()
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            high = (axis & level) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(high, level - 1, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(axes[-1] & level, level - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turned) >> bit & 1
    return index


def range_cuts(rows: DataFrame, columns: list[str], bits: int) -> list[list]:
    """For each column the values that begin a new range, from how often every value occurs.

    Up to 2 ** bits different values have a range each; more are cut into ranges of
    about as many rows.
    """
    checkpoint_base(rows.sparkSession)
    most, cuts = 1 << bits, []
    for name in columns:
        counts = rows.select(F.col(name).alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
        # the running number of rows, from the values' order within parts and the sizes of the parts before
        counts = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
        begins = [r.value for r in counts.select("value").orderBy("value").limit(most + 1).collect()]
        if len(begins) > most:
            sizes = dict(counts.groupBy("part").agg(F.sum("n")).collect())
            starts = np.cumsum([0, *(sizes.get(p, 0) for p in range(max(sizes) + 1))]).tolist()
            earlier = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            before = F.array(*[F.lit(s).cast("long") for s in starts])[F.col("part")] + earlier
            place = F.call_function("div", before * most, F.lit(starts[-1]).cast("long"))
            begins = sorted(r.value for r in counts.select("value", place.alias("place")).groupBy("place").agg(F.min("value").alias("value")).collect())
        cuts.append(begins[1:])
    return cuts


def curve_shards(rows: DataFrame, key: str, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Put every row into one of ``shards`` runs along the curve through ``columns``, with sizes at most one apart.

    Adds ``curve`` (place of the row's cell), ``shard`` and ``slot`` (the row's
    place in its shard, from 0).  Rows of one cell are ordered by ``key``, then
    by all columns, so ties and repeated rows have places of their own.  Nulls
    lie in a column's first range.  An empty table stays empty.  Columns of
    the added names are an error.
    """
    if taken := {"curve", "shard", "slot"} & set(rows.columns):
        raise ValueError(f"the rows already have columns named {', '.join(sorted(taken))}")
    cuts = range_cuts(rows, columns, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for name, edges in zip(columns, cuts):
                coded = batch.column(name).dictionary_encode()
                ranges = np.array([0 if v is None else bisect_right(edges, v) for v in coded.dictionary.to_pylist()] + [0])
                cells.append(ranges[coded.indices.fill_null(len(ranges) - 1).to_numpy(zero_copy_only=False)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(np.stack(cells), bits))], names=[*batch.schema.names, "curve"])

    placed = rows.mapInArrow(run, rows.select("*", F.lit(0).cast("long").alias("curve")).schema)
    order: list[Column] = [F.col(c) for c in dict.fromkeys(["curve", key, *rows.columns])]
    ranked = rank_rows(placed, order, "slot", rank_type="long")
    total = F.lit(max(ranked.count(), 1)).cast("long")
    whole = lambda over, under: F.call_function("div", over, under)
    numbered = ranked.withColumn("shard", whole((F.col("slot") - 1) * shards, total).cast("int"))
    return numbered.withColumn("slot", F.col("slot") - 1 - whole(F.col("shard") * total + (shards - 1), F.lit(shards)))
