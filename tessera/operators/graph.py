"""Breadth-first search over an edge table ``(src, dst, label)``.

Each state that a round reaches keeps the state it came from, the label of that move
and a number that orders its path among those of its level; its row has the same size
at any depth.  A path's number is its predecessor's times the number of labels, plus
the place of its own label, so the smallest number is the smallest path.  Before these
numbers grow too large, those of one level are replaced by their ranks.

In the end the paths are put together by pointer doubling: every state knows the moves
from a state before it, and joining states with those states doubles the moves known.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpoint_base, stored
from .ranking import rank_rows

CHECKPOINT_EVERY = 8
LARGEST_NUMBER = 1 << 62

LEVEL = "state long, dist int, came_from long, label string, number long"


def _paths(states: DataFrame, depth: int) -> DataFrame:
    """``(state, dist, path)`` from the state before each state and the label between them."""
    known = states.select("state", "dist", "came_from", F.when(F.col("label").isNull(), F.array().cast("array<string>")).otherwise(F.array("label")).alias("path"))
    for _ in range(max(depth - 1, 0).bit_length()):
        before = known.select(F.col("state").alias("came_from"), F.col("came_from").alias("earlier"), F.col("path").alias("start"))
        # sorted on both sides: paths take little room in files but far more in memory, where a broadcast would gather them
        joined = known.join(before.hint("merge"), "came_from", "left")
        known = stored(joined.select("state", "dist", F.col("earlier").alias("came_from"), F.concat(F.coalesce("start", F.array().cast("array<string>")), "path").alias("path")))
    return known.select("state", "dist", "path")


def shortest_paths(edges: DataFrame, start: int = 0, goal: int | None = None, max_depth: int | None = None,
                   checkpoint_every: int = CHECKPOINT_EVERY, largest_number: int = LARGEST_NUMBER) -> DataFrame:
    """``(state, dist, path)`` for every state reachable from ``start`` (``start`` included
    with distance 0 and an empty path); with ``goal`` only that state's row, if reachable,
    and the search ends once it is reached.  Of a state's shortest paths it is the smallest,
    compared label by label.  Labels are few: the driver holds a list of them."""
    spark = edges.sparkSession
    checkpoint_base(spark)
    labels = [r.label for r in edges.select("label").distinct().orderBy("label").collect()]
    place = F.array_position(F.lit(labels).cast("array<string>"), F.col("label")) - 1
    moves = edges.select("src", "dst", "label").distinct().withColumn("place", place).repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    frontier = spark.createDataFrame([(start, 0, None, None, 0)], LEVEL)
    reached = frontier.select("state")
    merged, levels = [], [frontier]
    depth, numbers = 0, 1    # numbers of the last level are below this
    try:
        while depth != max_depth and start != goal:
            depth += 1
            if numbers * max(len(labels), 1) > largest_number:
                ranks = rank_rows(frontier.select("number").distinct(), [F.col("number")], rank_type="long")
                numbers = ranks.count() + 1
                frontier = frontier.join(ranks, "number").withColumn("number", F.col("rank"))
            numbers *= len(labels)
            step = F.struct((F.col("number") * len(labels) + F.col("place")).alias("number"), F.col("src"), moves.label)
            steps = frontier.select("state", "number").join(moves, F.col("state") == F.col("src")).groupBy(F.col("dst").alias("state")).agg(F.min(step).alias("by"))
            frontier = steps.join(reached, "state", "left_anti").select(
                "state", F.lit(depth).alias("dist"), F.col("by.src").alias("came_from"), "by.label", "by.number").checkpoint()
            if frontier.isEmpty():
                break
            levels.append(frontier)
            reached = reached.unionByName(frontier.select("state"))
            if goal is not None and not frontier.filter(F.col("state") == goal).isEmpty():
                break
            if depth % checkpoint_every == 0:
                merged.append(reduce(DataFrame.unionByName, levels).checkpoint())
                reached, levels = reached.checkpoint(), []
    finally:
        moves.unpersist()
    paths = _paths(reduce(DataFrame.unionByName, merged + levels), depth)
    return paths.filter(F.col("state") == goal) if goal is not None else paths
