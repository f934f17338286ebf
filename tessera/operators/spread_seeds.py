"""Start centroids that lie far apart and cover all clusters.

A few rounds of oversampling choose candidates: a point is the likelier to be taken
the farther it lies from those already there.  The candidates, some hundred points
with the number of points nearest to each, are then reduced to ``k`` on the driver.
At last every seed moves to the point nearest to the mean of its cluster.

All draws rest on hashes of ids and all sums are exact, so the seeds don't depend on
the order or the partitions of the points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clustering import XYZ, assign_nearest, centroid_frame

ROUNDS = 4          #: oversampling rounds, each a scan of the points
PER_SEED = 2        #: candidates that a round adds for each seed
MOVES = 2           #: moves of the seeds towards the means, each two scans
STEPS = 2.0 ** 40   #: parts that each coordinate's range is cut into for exact sums


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all others, one coordinate at a time."""
    return sum((points[:, None, i] - others[None, :, i]) ** 2 for i in range(points.shape[1]))


def _draw(points: DataFrame, chosen: list[tuple], n: int, turn: int, coords: Sequence[str]) -> list[tuple]:
    """``n`` more places ``(id, coords…)`` drawn by squared distance from ``chosen``.

    Each row gets an exponential waiting time with its squared distance as rate, and the
    shortest ones win.  The first of several equal points waits as long as one point with
    their joint weight would, so copies need not be brought together before.
    """
    taken, columns = np.array([c[1:] for c in chosen], dtype=float), ["wait", "id", *coords]

    def shortest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame(columns=columns)
        for batch in batches:
            if len(taken):
                far = _distances(batch[list(coords)].to_numpy(float), taken).min(axis=1)
                batch = batch[far > 0].assign(wait=lambda b: b["wait"] / far[far > 0])
            best = batch if best.empty else pd.concat([best, batch])
            best = best.sort_values(["wait", "id"]).drop_duplicates(list(coords)).head(n)
        if len(best):
            yield best[columns]

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(turn), "id"), 11) + 0.5) / F.lit(2.0 ** 53)
    rows = points.select((-F.log(uniform)).alias("wait"), "id", *coords)
    drawn = rows.mapInPandas(shortest, rows.schema).groupBy(*coords).agg(F.min(F.struct("wait", "id")).alias("w"))
    return [(r["w"]["id"], *[r[c] for c in coords]) for r in drawn.orderBy("w").limit(n).collect()]


def _weights(points: DataFrame, candidates: np.ndarray, coords: Sequence[str]) -> np.ndarray:
    """The number of points nearest to each candidate."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(candidates), dtype=np.int64)
        for batch in batches:
            n += np.bincount(_distances(batch.to_numpy(float), candidates).argmin(axis=1), minlength=len(n))
        yield pd.DataFrame({"candidate": np.arange(len(n)), "n": n})

    counts = points.select(*coords).mapInPandas(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
    weights = np.zeros(len(candidates))
    for row in counts.collect():
        weights[row["candidate"]] = row["n"]
    return weights


def _reduce(candidates: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """``k`` candidates of low weighted error: add the best one ``k`` times, then swap while that helps."""
    cost = _distances(candidates, candidates) * weights
    seeds: list[int] = []
    nearest = np.full(len(candidates), np.inf)
    for _ in range(k):
        errors = np.minimum(cost, nearest).sum(axis=1)
        errors[seeds] = np.inf
        seeds.append(int(errors.argmin()))
        nearest = np.minimum(nearest, cost[seeds[-1]])
    swapped = True
    while swapped:
        swapped = False
        for place in range(k):
            rest = cost[seeds[:place] + seeds[place + 1:]].min(axis=0, initial=np.inf)
            errors = np.minimum(cost, rest).sum(axis=1)
            if errors.min() < errors[seeds[place]] * (1 - 1e-9):
                seeds[place], swapped = int(errors.argmin()), True
    return seeds


def _move(points: DataFrame, seeds: list[tuple], lows: list[float], widths: list[float], coords: Sequence[str]) -> list[tuple]:
    """For each cluster its point nearest to its mean, the lowest id of equally near ones."""
    assigned = assign_nearest(points, [(i, s[1:]) for i, s in enumerate(seeds)], coords)
    steps = [F.round((F.col(c) - low) / width * STEPS).cast("decimal(20,0)") for c, low, width in zip(coords, lows, widths)]
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(s).alias(c) for s, c in zip(steps, coords)]).collect()
    means = {r["cluster"]: [low + float(r[c]) / r["n"] / STEPS * width for c, low, width in zip(coords, lows, widths)] for r in sums}
    near = assigned.join(F.broadcast(centroid_frame(points.sparkSession, sorted(means.items()), [f"mean_{c}" for c in coords])), "cluster")
    off = sum((F.col(c) - F.col(f"mean_{c}")) * (F.col(c) - F.col(f"mean_{c}")) for c in coords)
    best = near.groupBy("cluster").agg(F.min(F.struct(off.alias("off"), "id", *coords)).alias("p")).orderBy("cluster").collect()
    return [(r["p"]["id"], *[r["p"][c] for c in coords]) for r in best]


def seeds_apart(points: DataFrame, k: int = 32, coords: Sequence[str] = XYZ) -> DataFrame:
    """``(cluster, id, coords…)``: ``k`` points of different coordinates whose summed squared error is low.

    With ``k`` different places or fewer, each is a seed.  Points with a null or
    non-finite coordinate are never seeds and count for nothing.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in coords]
    points = points.select("id", *[(F.col(c) + 0.0).alias(c) for c in coords]).filter(F.forall(F.array(*finite), lambda ok: ok))
    chosen = _draw(points, [], 1, 0, coords)
    for turn in range(1, ROUNDS + 1):
        chosen += _draw(points, chosen, PER_SEED * k, turn, coords) if chosen else []
    if len(chosen) > k:
        candidates = np.array([c[1:] for c in chosen], dtype=float)
        chosen = [chosen[i] for i in _reduce(candidates, _weights(points, candidates, coords), k)]
        ends = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in coords for f in (F.min, F.max)]).first()
        lows = [ends[f"min_{c}"] for c in coords]
        widths = [(ends[f"max_{c}"] - ends[f"min_{c}"]) or 1.0 for c in coords]
        for _ in range(MOVES):
            chosen = _move(points, chosen, lows, widths, coords)
    schema = "cluster int, id long, " + ", ".join(f"{c} double" for c in coords)
    return points.sparkSession.createDataFrame([(i, *seed) for i, seed in enumerate(sorted(chosen))], schema)
