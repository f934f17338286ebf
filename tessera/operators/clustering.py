"""k-means building blocks: seeding, assignment, centroid update, shift, SNR, profiles.

Points carry coordinate columns (``x, y, z`` for doubles, ``x, y`` for the
integer Q&A vectors).  Centroid tables have k rows, so they are collected and
written into the assignment expression as literals: assignment never shuffles,
and an update is one partial aggregate keyed by cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import nearest_sql, quote, squared_distance

XYZ = ("x", "y", "z")


def xyz_points(points: DataFrame) -> DataFrame:
    """``(id, x, y, z)`` from ``(id, features array<double>)``."""
    f = F.col("features")
    return points.select("id", f[0].alias("x"), f[1].alias("y"), f[2].alias("z"))


def centroid_list(centroids: DataFrame, coords: Sequence[str] = XYZ) -> list[tuple[int, list]]:
    """Collect a k-row centroid table ``(cluster, coords…)`` to ``[(cluster, [coords])]``."""
    return sorted((int(r["cluster"]), [r[c] for c in coords]) for r in centroids.collect())


def centroid_frame(spark, cents: Sequence[tuple[int, Sequence]], coords: Sequence[str] = XYZ,
                   coord_type: str = "double") -> DataFrame:
    schema = "cluster int, " + ", ".join(f"{c} {coord_type}" for c in coords)
    return spark.createDataFrame([(cid, *pt) for cid, pt in cents], schema)


def _smallest_hashes(points: Iterator[pa.RecordBatch], k: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The points that may win a draw: for each draw those with the smallest hash so far, with ``cluster`` and ``h`` added."""
    prefixes = [f"{seed}:{j}:".encode() for j in range(k)]
    least: list[bytes | None] = [None] * k
    for batch in points:
        keys = [None if key is None else key.encode() for key in batch.column("key").to_pylist()]
        for j, prefix in enumerate(prefixes if keys else ()):
            hashes = [b"" if key is None else md5(prefix + key).digest() for key in keys]
            first = min(hashes)
            if least[j] is None or first <= least[j]:
                least[j] = first
                found = batch.take(pa.array([i for i, h in enumerate(hashes) if h == first]))
                yield pa.RecordBatch.from_arrays([pa.array([j] * len(found), pa.int32()), pa.array([first] * len(found), pa.binary()), *found.columns[1:]],
                                                 names=["cluster", "h", *found.schema.names[1:]])


def seed_centroids(points: DataFrame, k: int = 32, seed: int = 7, coords: Sequence[str] = XYZ) -> DataFrame:
    """k independent draws with replacement: draw j takes the point with the smallest
    MD5 of ``seed:j:id`` (ties by id).  Each point is hashed once per draw, and only
    those with the smallest hash that their task has met are compared by Spark, which
    would sort a copy of every point for each draw otherwise."""
    keyed = points.select(F.col("id").cast("string").alias("key"), "id", *coords)
    schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("h", T.BinaryType()), *keyed.schema.fields[1:]])
    candidates = keyed.mapInArrow(lambda batches: _smallest_hashes(batches, k, seed), schema)
    drawn = candidates.groupBy("cluster").agg(F.min(F.struct("h", "id", *coords)).alias("p"))
    return drawn.select("cluster", "p.id", *[F.col("p")[c].alias(c) for c in coords])


def assign_nearest(points: DataFrame, cents: Sequence[tuple[int, Sequence]], coords: Sequence[str] = XYZ,
                   exact: bool = False) -> DataFrame:
    """Points with ``cluster`` and ``dist2`` of their nearest centroid added."""
    keep = [c for c in points.columns if c not in ("cluster", "dist2")]
    return points.sparkSession.sql(nearest_sql("{points}", list(coords), cents, exact), points=points.select(*keep))


def cluster_sums(assigned: DataFrame, coords: Sequence[str] = XYZ, weight: str | None = None) -> DataFrame:
    """``(cluster, n, s_<coord>…)`` sums per cluster, optionally weighted."""
    w = F.col(weight) if weight else F.lit(1)
    return assigned.groupBy("cluster").agg(
        F.sum(w).cast("long").alias("n"),
        *[F.sum(F.col(c) * w).alias(f"s_{c}") for c in coords])


def update_centroids(points: DataFrame, cents: Sequence[tuple[int, Sequence]],
                     coords: Sequence[str] = XYZ) -> DataFrame:
    """``(cluster, coords…, size)``: mean of each cluster's points; an empty cluster stays."""
    spark = points.sparkSession
    sums = cluster_sums(assign_nearest(points, cents, coords), coords)
    old = centroid_frame(spark, cents, coords)
    joined = old.join(F.broadcast(sums), "cluster", "left")
    return joined.select(
        "cluster",
        *[F.when(F.col("n") > 0, F.col(f"s_{c}") / F.col("n")).otherwise(F.col(c)).alias(c) for c in coords],
        F.coalesce("n", F.lit(0)).cast("long").alias("size"))


def centroid_shift(old: DataFrame, new: DataFrame, eta: float = 0.01, coords: Sequence[str] = XYZ) -> DataFrame:
    """One row ``(total, largest, still)`` of squared centroid moves matched by cluster."""
    o = old.select("cluster", *[F.col(c).alias(f"o_{c}") for c in coords])
    shift = squared_distance([F.col(c) for c in coords], [F.col(f"o_{c}") for c in coords])
    moved = o.join(new.select("cluster", *coords), "cluster").select(shift.alias("d"))
    return moved.agg(F.sum("d").alias("total"), F.max("d").alias("largest"),
                     F.coalesce(F.bool_and(F.col("d") <= eta), F.lit(True)).alias("still"))


def cluster_snr(points: DataFrame, cents: Sequence[tuple[int, Sequence]], coords: Sequence[str] = XYZ) -> DataFrame:
    """One row ``snr``: summed point norms over summed distances to the nearest centroid."""
    assigned = assign_nearest(points, cents, coords)
    norm = F.sqrt(squared_distance([F.col(c) for c in coords], [0.0] * len(coords)))
    sums = assigned.agg(F.sum(norm).alias("sound"), F.sum(F.sqrt("dist2")).alias("noise"))
    return sums.select(F.when(F.col("noise") != 0, F.col("sound") / F.col("noise")).alias("snr"))


def cluster_sizes(points: DataFrame, cents: Sequence[tuple[int, Sequence]], coords: Sequence[str] = XYZ) -> DataFrame:
    """``(cluster, coords…, size)`` for every centroid, 0 for empty clusters."""
    spark = points.sparkSession
    counts = assign_nearest(points, cents, coords).groupBy("cluster").agg(F.count("*").alias("size"))
    return centroid_frame(spark, cents, coords).join(F.broadcast(counts), "cluster", "left").select(
        "cluster", *coords, F.coalesce("size", F.lit(0)).cast("long").alias("size"))


def cluster_profile(vectors: DataFrame, cents: Sequence[tuple[int, Sequence]], categories: Sequence[str],
                    spread: int, weight: str | None = None) -> DataFrame:
    """``(cluster, label, percent, size, median)`` per non-empty cluster of integer vectors.

    ``label`` is the category (x div spread) with most vectors, ties to the lower
    index; ``median`` is the exact median of y (middle pair averaged), truncated
    toward zero.  With ``weight`` each row stands for that many equal vectors.
    """
    w = F.col(weight) if weight else F.lit(1)
    assigned = assign_nearest(vectors.withColumn("_w", w.cast("long")), cents, ("x", "y"), exact=True)
    assigned = assigned.withColumn("_cat", F.expr(f"x div {int(spread)}").cast("int"))
    per_cat = assigned.groupBy("cluster", "_cat").agg(F.sum("_w").alias("_n"))
    dominant = per_cat.groupBy("cluster").agg(
        F.max(F.struct(F.col("_n"), (-F.col("_cat")).alias("_neg"))).alias("_top"),
        F.sum("_n").alias("size"))
    medians = assigned.groupBy("cluster").agg(F.percentile(F.col("y"), F.lit(0.5), F.col("_w")).alias("_med"))
    labels = F.array(*[F.lit(c) for c in categories])
    return dominant.join(medians, "cluster").select(
        F.col("cluster").cast("int"),
        F.element_at(labels, -F.col("_top._neg") + 1).alias("label"),
        (F.lit(100.0) * F.col("_top._n") / F.col("size")).alias("percent"),
        F.col("size").cast("long"),
        F.col("_med").cast("int").alias("median"))


def weighted_places(points: DataFrame, coords: Sequence[str] = XYZ) -> DataFrame:
    """``(coords…, weight)``: points of equal coordinates as one place; 0.0 and -0.0 are equal."""
    return points.groupBy(*coords).agg(F.count("*").alias("weight"))


def place_sizes(places: DataFrame, cents: Sequence[tuple[int, Sequence]], coords: Sequence[str] = XYZ) -> DataFrame:
    """``(cluster, coords…, size, places)``: each centroid with its summed weight and number of places."""
    counts = assign_nearest(places, cents, coords).groupBy("cluster").agg(
        F.sum("weight").alias("size"), F.count("*").alias("places"))
    return centroid_frame(places.sparkSession, cents, coords).join(F.broadcast(counts), "cluster", "left").select(
        "cluster", *coords, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("size", "places")])
