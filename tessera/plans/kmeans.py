"""Lloyd's k-means loops.

The driver keeps only the k centroids and the round counter.  Each round is one
Spark job: the nearest-centroid expression (centroids as literals) feeds one
partial aggregate per cluster, whose k rows come back to the driver.  The point
table is cached for the loop and released afterwards; small inputs that are
costly to rebuild are checkpointed first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..functions.geometry import nearest_sql, quote
from ..operators.clustering import XYZ
from ..storage import checkpoint_base

Centroids = list[tuple[int, list]]


@dataclass
class LloydRun:
    centroids: Centroids
    rounds: int
    last_shift: float
    still: bool


def _trunc_div(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


def loop_input(df: DataFrame) -> DataFrame:
    """Write the loop's input to a reliable checkpoint and cache it for the rounds.

    The checkpoint cuts the lineage, so a lost cached block is re-read from the
    shared checkpoint folder rather than recomputed from the sources.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def round_sums(data: DataFrame, cents: Centroids, coords: Sequence[str], weight: str | None,
               exact: bool) -> dict[int, tuple]:
    """One assignment-and-sum pass: ``{cluster: (n, sum_coord…)}`` for non-empty clusters."""
    w = quote(weight) if weight else "1"
    cast = "CAST({} AS BIGINT)" if exact else "{}"
    sums = ", ".join(f"sum({cast.format(quote(c))} * {w}) AS s{i}" for i, c in enumerate(coords))
    sql = (f"SELECT cluster, sum({w}) AS n, {sums} FROM ({nearest_sql('{data}', coords, cents, exact)}) "
           f"GROUP BY cluster")
    rows = data.sparkSession.sql(sql, data=data).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def lloyd_integer(vectors: DataFrame, seeds: Centroids, max_rounds: int = 120, eta: float = 20,
                  weight: str | None = None) -> LloydRun:
    """Integer Lloyd rounds over ``(x, y[, weight])``: means truncate toward zero.

    Stops after the first round whose summed squared shift is below ``eta``, or
    after ``max_rounds``.  Equal vectors should arrive collapsed into a weight.
    """
    coords = ("x", "y")
    data = loop_input(vectors.select(*coords, *([weight] if weight else [])))
    cents = [(c, [int(v) for v in p]) for c, p in seeds]
    try:
        rounds = 0
        while True:
            rounds += 1
            sums = round_sums(data, cents, coords, weight, exact=True)
            new = []
            for cid, pt in cents:
                r = sums.get(cid)
                new.append((cid, [_trunc_div(int(s), int(r[0])) for s in r[1:]] if r else pt))
            shift = sum((a - b) ** 2 for (_, p), (_, q) in zip(cents, new) for a, b in zip(p, q))
            cents = new
            if shift < eta or rounds >= max_rounds:
                return LloydRun(cents, rounds, shift, shift < eta)
    finally:
        data.unpersist()


def lloyd(points: DataFrame, seeds: Centroids, eta: float = 0.01, max_rounds: int = 50,
          coords: Sequence[str] = XYZ, weight: str | None = None) -> LloydRun:
    """Lloyd rounds on doubles: stop when every centroid's squared shift is at most
    ``eta``, or after ``max_rounds``; a centroid without points stays put."""
    data = points.select(*coords, *([weight] if weight else [])).persist(StorageLevel.MEMORY_AND_DISK)
    cents = [(c, [float(v) for v in p]) for c, p in seeds]
    try:
        rounds = 0
        while True:
            rounds += 1
            sums = round_sums(data, cents, coords, weight, exact=False)
            new = []
            for cid, pt in cents:
                r = sums.get(cid)
                new.append((cid, [s / r[0] for s in r[1:]] if r and r[0] else pt))
            shifts = [sum((a - b) ** 2 for a, b in zip(p, q)) for (_, p), (_, q) in zip(cents, new)]
            cents = new
            largest = max(shifts) if shifts else 0.0
            if largest <= eta or rounds >= max_rounds:
                return LloydRun(cents, rounds, largest, largest <= eta)
    finally:
        data.unpersist()
