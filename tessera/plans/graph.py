"""Breadth-first search of the puzzle's state graph in the ``moves`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..tables import read_table

START_STATE = 0


def shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.shortest_paths(read_table(spark, tables_dir, "moves"), START_STATE)


def shortest_path_to_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(goal, dist, path)``: the way to the highest state of the graph, no row if there is none."""
    moves = read_table(spark, tables_dir, "moves")
    goal = moves.agg(F.max(F.greatest("src", "dst"))).first()[0]
    # without moves there is no goal: no state has this number
    found = graph.shortest_paths(moves, START_STATE, goal=-1 if goal is None else goal)
    return found.withColumnRenamed("state", "goal")


SHORTEST_PATHS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT src, dst, label FROM moves),
bfs(state, dist, path) AS (
  SELECT CAST(0 AS BIGINT), 0, CAST([] AS VARCHAR[])
  UNION ALL
  SELECT state, dist, path FROM (
    SELECT e.dst AS state, b.dist + 1 AS dist, min(list_append(b.path, e.label)) AS path
    FROM bfs b JOIN e ON e.src = b.state
    GROUP BY e.dst, b.dist + 1)
  WHERE dist <= 200),
best AS (SELECT state, min(dist) AS dist FROM bfs GROUP BY state)
SELECT b.state, CAST(b.dist AS INTEGER) AS dist, min(f.path) AS path
FROM best b JOIN bfs f ON f.state = b.state AND f.dist = b.dist GROUP BY b.state, b.dist"""

SHORTEST_PATH_TO_GOAL_SQL = f"""SELECT state AS goal, dist, path FROM ({SHORTEST_PATHS_SQL})
WHERE state = (SELECT max(greatest(src, dst)) FROM moves)"""
