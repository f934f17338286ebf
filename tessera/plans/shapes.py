"""Series scans over the ``series`` table and spatial summaries over ``bodies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gravity, series, spatial
from ..tables import read_table


def running_max_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.running_max_slope(read_table(spark, tables_dir, "series"))


def smallest_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.smallest_k(read_table(spark, tables_dir, "series"), 3)


def bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.bounding_box(read_table(spark, tables_dir, "bodies"))


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.grid_cells(read_table(spark, tables_dir, "bodies"))


def adaptive_quadtree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.adaptive_quadtree(read_table(spark, tables_dir, "bodies"))


def series_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.medians(read_table(spark, tables_dir, "series"))


def mass_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.mass_pyramid(read_table(spark, tables_dir, "bodies"))


def advance_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gravity.advance(read_table(spark, tables_dir, "bodies"))


RUNNING_MAX_SLOPE_SQL = """SELECT series_id, pos,
       coalesce(max(CASE WHEN value IS NULL THEN NULL WHEN pos = 0 THEN 0.0 ELSE value / pos END)
                OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS out
FROM series"""
SMALLEST_K_SQL = """SELECT series_id, CAST(rank AS INTEGER) AS rank, pos, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY value, pos) AS rank FROM series WHERE value IS NOT NULL)
WHERE rank <= 3"""
_BOX = """box AS (SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
                max(x) - min(x) AS width, max(y) - min(y) AS height,
                greatest(max(x) - min(x), max(y) - min(y)) AS size FROM bodies HAVING count(*) > 0)"""
_CELLS = f"""{_BOX},
cells AS (SELECT CASE WHEN size = 0 THEN 0 ELSE least(greatest(CAST(floor((x - min_x) / (size / 8)) AS INTEGER), 0), 7) END AS cx,
                 CASE WHEN size = 0 THEN 0 ELSE least(greatest(CAST(floor((y - min_y) / (size / 8)) AS INTEGER), 0), 7) END AS cy,
                 mass, x, y FROM bodies, box)"""
BOUNDING_BOX_SQL = f"""WITH {_BOX} SELECT min_x, max_x, min_y, max_y, width, height, size,
       min_x + width / 2 AS centre_x, min_y + height / 2 AS centre_y FROM box"""
GRID_CELLS_SQL = f"WITH {_CELLS} SELECT cx, cy, count(*) AS n, sum(mass) AS mass FROM cells GROUP BY cx, cy"
MASS_PYRAMID_SQL = f"""WITH {_CELLS},
levels AS (SELECT * FROM range(4) t(level))
SELECT CAST(level AS INTEGER) AS level, CAST(cx // (1 << (3 - level)) AS INTEGER) AS cx,
       CAST(cy // (1 << (3 - level)) AS INTEGER) AS cy, count(*) AS n, sum(mass) AS mass,
       sum(mass * x) / sum(mass) AS mass_x, sum(mass * y) / sum(mass) AS mass_y
FROM cells, levels GROUP BY level, cx // (1 << (3 - level)), cy // (1 << (3 - level))"""
SERIES_MEDIANS_SQL = "SELECT series_id, count(value) AS n, median(value) AS median FROM series GROUP BY series_id"
ADAPTIVE_QUADTREE_SQL = f"""WITH RECURSIVE {_BOX},
tree AS (
  SELECT 0 AS level, CAST(0 AS BIGINT) AS cx, CAST(0 AS BIGINT) AS cy, id, mass, x, y,
         count(*) OVER () > 1 AND size > 0.00001 AS split FROM bodies, box
  UNION ALL
  SELECT level, cx, cy, id, mass, x, y, count(*) OVER (PARTITION BY cx, cy) > 1 AND size / power(2, level) > 0.00001 AS split
  FROM (SELECT t.level + 1 AS level, id, mass, x, y, size,
               CAST(least(floor((x - min_x) / size * power(2, t.level + 1)), power(2, t.level + 1) - 1) AS BIGINT) AS cx,
               CAST(least(floor((y - min_y) / size * power(2, t.level + 1)), power(2, t.level + 1) - 1) AS BIGINT) AS cy
        FROM tree t, box WHERE split))
SELECT CAST(level AS INTEGER) AS level, cx, cy, bool_or(split) AS split, count(*) AS n, sum(mass) AS mass,
       sum(mass * x) / sum(mass) AS mass_x, sum(mass * y) / sum(mass) AS mass_y FROM tree GROUP BY level, cx, cy"""
