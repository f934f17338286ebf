"""Distances and nearest-centroid choice as native expressions.

Centroids are few (k of them), so they are written into the expression as
literals: every task evaluates all k distances in generated code and the first
centroid at the smallest distance wins, which sends ties to the lowest number.
Wide expressions are assembled as SQL text and parsed once on the JVM, which
keeps building them cheap however large k is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def sql_double(v: float) -> str:
    """A SQL double literal that round-trips ``v`` exactly."""
    return f"({float(v)!r}D)"


def sql_long(v: int) -> str:
    return f"({int(v)}L)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def squared_distance_sql(coords: Sequence[str], ref: Sequence, exact: bool = False) -> str:
    """SQL for the squared distance of coordinate columns from a literal point."""
    parts = []
    for c, r in zip(coords, ref):
        if exact:
            d = f"(CAST({quote(c)} AS BIGINT) - {sql_long(r)})"
        else:
            d = f"({quote(c)} - {sql_double(r)})"
        parts.append(f"{d} * {d}")
    return " + ".join(parts)


def squared_distance(coords: Sequence, ref: Sequence) -> Column:
    """Sum of squared differences between coordinate columns and a point (no square root)."""
    if all(isinstance(c, str) for c in coords) and not any(isinstance(r, Column) for r in ref):
        return F.expr(squared_distance_sql(coords, ref))
    total = None
    for c, r in zip(coords, ref):
        d = col_of(c) - (r if isinstance(r, Column) else F.lit(r))
        total = d * d if total is None else total + d * d
    return total


def nearest_sql(source: str, coords: Sequence[str], centroids: Sequence[tuple[int, Sequence]],
                exact: bool = False) -> str:
    """SQL selecting ``source``'s columns plus ``cluster`` and ``dist2`` of the nearest centroid.

    Each distance is its own column and the minimum is ``least`` of them.  The
    cluster is found with ``array_position`` of that minimum in the array of
    distances, so ties go to the lowest number.  Small separate expressions,
    with no k-way branching, keep the generated code compact whatever k is.
    """
    ordered = sorted(centroids, key=lambda c: c[0])
    dists = ", ".join(f"{squared_distance_sql(coords, pt, exact)} AS _d{i}" for i, (_, pt) in enumerate(ordered))
    names = ", ".join(f"_d{i}" for i in range(len(ordered)))
    best = f"least({names})" if len(ordered) > 1 else "_d0"
    ids = ", ".join(str(int(cid)) for cid, _ in ordered)
    cluster = f"element_at(array({ids}), CAST(array_position(array({names}), _best) AS INT))"
    return (f"SELECT * EXCEPT ({names}, _best), {cluster} AS cluster, _best AS dist2 FROM "
            f"(SELECT *, {best} AS _best FROM (SELECT *, {dists} FROM {source}))")
