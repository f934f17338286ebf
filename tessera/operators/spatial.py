"""Spatial summaries of weighted points ``(id, mass, x, y)``: box, grid, quadtree.

The box is one aggregate row; its few numbers are collected and written into
the binning expression.  Grid and quadtree statistics are partial aggregates:
level 3 is an 8 x 8 grid and each coarser level merges 2 x 2 cells of the
level below, computed from the (at most 64) level-3 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import sql_double
from ..storage import stored

GRID = 8
LEVELS = 3
LEAST_SIDE = 0.00001    #: cells of this side are never split
LEVELS_AT_ONCE = 6


def bounding_box(bodies: DataFrame) -> DataFrame:
    """One row of extremes, width, height, ``size = max(width, height)`` and centre; none when empty."""
    box = bodies.agg(F.count("*").alias("_n"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                     F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    box = box.filter(F.col("_n") > 0).withColumn("width", F.col("max_x") - F.col("min_x")).withColumn(
        "height", F.col("max_y") - F.col("min_y"))
    return box.select("min_x", "max_x", "min_y", "max_y", "width", "height",
                      F.greatest("width", "height").alias("size"),
                      (F.col("min_x") + F.col("width") / 2).alias("centre_x"),
                      (F.col("min_y") + F.col("height") / 2).alias("centre_y"))


def _cells(bodies: DataFrame, box, grid: int) -> DataFrame:
    if box["size"] == 0:
        cx = cy = F.lit(0)
    else:
        side = sql_double(box["size"] / grid)
        cx = F.expr(f"least(greatest(CAST(floor((x - {sql_double(box['min_x'])}) / {side}) AS INT), 0), {grid - 1})")
        cy = F.expr(f"least(greatest(CAST(floor((y - {sql_double(box['min_y'])}) / {side}) AS INT), 0), {grid - 1})")
    return bodies.select(cx.alias("cx"), cy.alias("cy"), "mass", "x", "y")


def grid_cells(bodies: DataFrame, grid: int = GRID) -> DataFrame:
    """``(cx, cy, n, mass)`` per occupied cell of a grid x grid binning over the box."""
    box = bounding_box(bodies).first()
    if box is None:
        return bodies.sparkSession.createDataFrame([], "cx int, cy int, n long, mass double")
    return _cells(bodies, box, grid).groupBy("cx", "cy").agg(F.count("*").alias("n"), F.sum("mass").alias("mass"))


def mass_pyramid(bodies: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``(level, cx, cy, n, mass, mass_x, mass_y)`` for every occupied cell of every level.

    Level ``levels`` is the 2^levels grid; a cell of zero mass reports its middle.
    """
    grid = 1 << levels
    box = bounding_box(bodies).first()
    schema = "level int, cx int, cy int, n long, mass double, mass_x double, mass_y double"
    if box is None:
        return bodies.sparkSession.createDataFrame([], schema)
    finest = (_cells(bodies, box, grid).groupBy("cx", "cy")
              .agg(F.count("*").alias("n"), F.sum("mass").alias("mass"),
                   F.sum(F.col("mass") * F.col("x")).alias("mx"), F.sum(F.col("mass") * F.col("y")).alias("my")))
    out = None
    for level in range(levels + 1):
        shift = levels - level
        side = box["size"] / (1 << level)
        cells = finest.groupBy(F.shiftright("cx", shift).alias("cx"), F.shiftright("cy", shift).alias("cy")).agg(
            F.sum("n").alias("n"), F.sum("mass").alias("mass"), F.sum("mx").alias("mx"), F.sum("my").alias("my"))
        mid_x = F.lit(box["min_x"]) + (F.col("cx") + 0.5) * F.lit(side)
        mid_y = F.lit(box["min_y"]) + (F.col("cy") + 0.5) * F.lit(side)
        level_rows = cells.select(
            F.lit(level).alias("level"), F.col("cx").cast("int"), F.col("cy").cast("int"), F.col("n").cast("long"),
            "mass",
            F.when(F.col("mass") != 0, F.col("mx") / F.col("mass")).otherwise(mid_x).alias("mass_x"),
            F.when(F.col("mass") != 0, F.col("my") / F.col("mass")).otherwise(mid_y).alias("mass_y"))
        out = level_rows if out is None else out.unionByName(level_rows)
    return out


def adaptive_quadtree(bodies: DataFrame, most: int = 1, least_side: float = LEAST_SIDE) -> DataFrame:
    """``(level, cx, cy, split, n, mass, mass_x, mass_y)`` of all cells of a quadtree that is fine where bodies are dense.

    A cell with more than ``most`` bodies is split into four unless its side is
    ``least_side`` or less.  Several levels are counted at a time, and only bodies
    in cells that are still too full go on to the next ones.  A cell of zero mass
    reports its middle.
    """
    schema = "level int, cx long, cy long, split boolean, n long, mass double, mass_x double, mass_y double"
    out, box = bodies.sparkSession.createDataFrame([], schema), bounding_box(bodies).first()
    if box is None:
        return out
    min_x, min_y, size = box["min_x"], box["min_y"], box["size"]
    deepest = 0
    while size / 2**deepest > least_side:
        deepest += 1
    totals = [F.sum(c).alias(c) for c in ("n", "mass", "mx", "my")]
    waiting = bodies.groupBy("x", "y").agg(F.count("*").alias("n"), F.sum("mass").alias("mass"))   # one row for each place
    first = 0
    while True:
        last = min(first + LEVELS_AT_ONCE - 1, deepest)
        cell = lambda at, low: F.least(F.floor((F.col(at) - F.lit(low)) / F.lit(size or 1.0) * F.lit(float(2**last))), F.lit(2**last - 1)).cast("long")
        waiting = waiting.withColumns({"cx": cell("x", min_x), "cy": cell("y", min_y)})
        finest = waiting.groupBy("cx", "cy").agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"), F.sum(F.col("mass") * F.col("x")).alias("mx"), F.sum(F.col("mass") * F.col("y")).alias("my"))
        every = finest.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
        up = lambda c: F.expr(f"shiftright({c}, {last} - level)").alias(c)
        cells = stored(every.select("level", up("cx"), up("cy"), "n", "mass", "mx", "my").groupBy("level", "cx", "cy").agg(*totals))
        full = cells.filter((F.col("n") > most) & (F.col("level") < deepest)).select((F.col("level") + 1).alias("level"), F.col("cx").alias("px"), F.col("cy").alias("py"))
        inside = (F.shiftright(cells.cx, 1) == full.px) & (F.shiftright(cells.cy, 1) == full.py) & (cells.level == full.level)
        found = cells.filter(F.col("level") == first).unionByName(cells.join(full, inside, "left_semi"))
        side = F.lit(size) / F.pow(F.lit(2.0), "level")
        centre = lambda c, m, low: F.when(F.col("mass") != 0, F.col(m) / F.col("mass")).otherwise(F.lit(low) + (F.col(c) + 0.5) * side)
        out = out.unionByName(found.select("level", "cx", "cy", ((F.col("n") > most) & (F.col("level") < deepest)).alias("split"), "n", "mass",
                                           centre("cx", "mx", min_x).alias("mass_x"), centre("cy", "my", min_y).alias("mass_y")))
        crowded = full.filter(F.col("level") == last + 1).select(F.col("px").alias("cx"), F.col("py").alias("cy"))
        if last == deepest or crowded.isEmpty():
            return out
        waiting, first = stored(waiting.join(crowded, ["cx", "cy"], "left_semi")), last + 1
