"""One time step of point masses ``(id, mass, x, y, vx, vy)`` under mutual gravity.

Summing the pull of every body on every other takes all pairs, so distant bodies
pull as groups.  Space is cut into square cells, each level halving the side of
the one above.  A cell feels the cells of its own level that lie at least
``RING`` + 1 away and whose parents do not, each as one mass at its centre of
mass: a number of cells per level that does not depend on the number of bodies.
At the finest level, where a side is ``reach`` to twice ``reach`` long, the cells nearer
than that pull as clumps, 16 to a side.  Bodies at one place are accelerated
alike, so the pull is found once for each place.

Cells are as many as bodies, or more, so both sides of each join are sorted: Spark
would judge them by their compressed size and gather them on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import sql_double
from .spatial import GRID, bounding_box

RING = 2
CLUMPS = 16
MAX_LEVELS = 40


def escaping(box, total, gravity: float):
    """Whether a body leaves for good: in a border cell, far from the centre of mass, and too fast to return."""
    side = sql_double(box["size"] / GRID)
    cells = [f"least(greatest(floor(({c} - {sql_double(box['min_' + c])}) / {side}), 0), {GRID - 1})" for c in "xy"]
    dx, dy = f"(x - {sql_double(total['cx'])})", f"(y - {sql_double(total['cy'])})"
    d = f"sqrt({dx} * {dx} + {dy} * {dy})"
    return F.expr(f"({cells[0]} IN (0, {GRID - 1}) OR {cells[1]} IN (0, {GRID - 1})) AND {d} > {sql_double(box['size'] / 2)} "
                  f"AND ({dx} * vx + {dy} * vy) / {d} > 2 * sqrt({sql_double(2 * gravity * total['mass'])} / {d})")


def _merged(cells: DataFrame, *keys: str) -> DataFrame:
    """Cells of equal keys as one mass at their centre of mass (their mean place if they weigh nothing)."""
    sums = cells.groupBy(*keys).agg(F.sum("mass").alias("mass"), F.avg("x").alias("ax"), F.avg("y").alias("ay"),
                                    *[F.sum(F.col("mass") * F.col(c)).alias(f"m{c}") for c in "xy"])
    return sums.select(*keys, "mass", *[F.when(F.col("mass") != 0, F.col(f"m{c}") / F.col("mass")).otherwise(F.col(f"a{c}"))
                                        .alias(c) for c in "xy"])


def _around(cells: DataFrame, ring: int) -> DataFrame:
    """Each cell paired with the numbers ``(nx, ny)`` of the cells up to ``ring`` away."""
    steps = F.sequence(F.lit(-ring), F.lit(ring))
    return (cells.withColumn("nx", F.explode(steps)).withColumn("ny", F.explode(steps))
            .withColumn("nx", F.col("nx") + F.col("cx")).withColumn("ny", F.col("ny") + F.col("cy")))


def accelerations(bodies: DataFrame, gravity: float = 100.0, reach: float = 1.0) -> DataFrame:
    """``(x, y, ax, ay)`` for each place with a body: the pull of all bodies more than ``reach`` away."""
    box = bounding_box(bodies).first()
    if box is None:
        return bodies.sparkSession.createDataFrame([], "x double, y double, ax double, ay double")
    depth = min(max(int(math.log2(max(box["size"] / reach, 1.0))), 0), MAX_LEVELS)
    side = (box["size"] or reach) / (1 << depth)

    def cell(c: str, width: float, last: int):
        return F.expr(f"CAST(least(greatest(floor(({c} - {sql_double(box['min_' + c])}) / {sql_double(width)}), 0), {last}) AS BIGINT)")

    last = (1 << depth) - 1
    places = bodies.groupBy("x", "y").agg(F.sum("mass").alias("mass")).select(
        "x", "y", "mass", cell("x", side, last).alias("cx"), cell("y", side, last).alias("cy"),
        *[cell(c, side / CLUMPS, CLUMPS * (last + 1) - 1).alias(f"k{c}") for c in "xy"])
    leaves = _merged(places, "cx", "cy")

    # what each level's cells feel of that level
    levels = leaves.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))).select(
        "level", *[F.expr(f"shiftright({c}, {depth} - level)").alias(c) for c in ("cx", "cy")], "mass", "x", "y")
    levels = _merged(levels, "level", "cx", "cy")
    apart = F.greatest(F.abs(F.col("nx") - F.col("cx")), F.abs(F.col("ny") - F.col("cy"))) > RING
    parents_near = F.greatest(*[F.abs(F.shiftright(f"n{c}", 1) - F.shiftright(f"c{c}", 1)) for c in "xy"]) <= RING
    felt = _around(levels.select("level", "cx", "cy"), 2 * RING + 1).filter(apart & parents_near).join(
        levels.withColumnsRenamed({"cx": "nx", "cy": "ny"}).hint("merge"), ["level", "nx", "ny"])
    near = _around(leaves.select("cx", "cy"), RING).join(
        _merged(places, "cx", "cy", "kx", "ky").drop("kx", "ky").withColumnsRenamed({"cx": "nx", "cy": "ny"}).hint("merge"),
        ["nx", "ny"]).select(F.lit(depth + 1).alias("level"), "cx", "cy", "mass", "x", "y")

    # every place takes part in the cells around it at each level; those that pull as clumps come last
    sources = felt.select("level", "cx", "cy", "mass", "x", "y").unionByName(near).withColumnsRenamed({"x": "sx", "y": "sy"})
    parts = places.select("x", "y", "cx", "cy", F.explode(F.sequence(F.lit(0), F.lit(depth + 1))).alias("level")).select(
        "x", "y", "level", *[F.expr(f"shiftright({c}, greatest({depth} - level, 0))").alias(c) for c in ("cx", "cy")])
    pulls = parts.join(sources.hint("merge"), ["level", "cx", "cy"]).withColumn(
        "d2", F.expr("(sx - x) * (sx - x) + (sy - y) * (sy - y)"))
    strength = F.when(F.col("d2") > reach * reach, gravity * F.col("mass") / (F.col("d2") * F.sqrt("d2"))).otherwise(0.0)
    return pulls.groupBy("x", "y").agg(F.sum(strength * (F.col("sx") - F.col("x"))).alias("ax"),
                                       F.sum(strength * (F.col("sy") - F.col("y"))).alias("ay"))


def advance(bodies: DataFrame, step: float = 0.01, gravity: float = 100.0) -> DataFrame:
    """``(id, mass, x, y, vx, vy)`` one ``step`` later, without the bodies that escape.

    Places move by the old speed.  Escaping bodies still pull on the others.
    """
    box = bounding_box(bodies).first()
    columns = ["id", "mass", "x", "y", "vx", "vy"]
    if box is None:
        return bodies.select(*columns)
    total = bodies.agg(F.sum("mass").alias("mass"), (F.sum(F.expr("mass * x")) / F.sum("mass")).alias("cx"),
                       (F.sum(F.expr("mass * y")) / F.sum("mass")).alias("cy")).first()
    staying = bodies.select(*columns)
    if box["size"] > 0:
        staying = staying.filter(~escaping(box, total, gravity))
    return staying.join(accelerations(bodies, gravity).hint("merge"), ["x", "y"]).select(
        "id", "mass", *[(F.col(c) + step * F.col(f"v{c}")).alias(c) for c in "xy"],
        *[(F.col(f"v{c}") + step * F.col(f"a{c}")).alias(f"v{c}") for c in "xy"])
