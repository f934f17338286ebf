"""k-means jobs over the ``points`` table and over generated benchmark points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import squared_distance as sq_dist
from ..operators import clustering as ops
from ..operators.spread_seeds import seeds_apart
from ..report import JobResult
from ..sources.points import generate_points as generate
from ..tables import read_table
from .kmeans import lloyd

K = 32
SEED = 7
ETA = 0.01
MAX_ROUNDS = 50


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.xyz_points(read_table(spark, tables_dir, "points"))


def _seeds(points: DataFrame):
    return ops.centroid_list(ops.seed_centroids(points, K, SEED))


def kmeans_job(points: DataFrame, k: int = K, seed: int = SEED, eta: float = ETA,
               max_rounds: int = MAX_ROUNDS) -> JobResult:
    """Seed k centroids, run Lloyd rounds to stillness, and size the final clusters."""
    seeds = ops.centroid_list(ops.seed_centroids(points, k, seed))
    run = lloyd(points, seeds, eta=eta, max_rounds=max_rounds)
    sizes = ops.cluster_sizes(points, run.centroids)
    return JobResult(sizes, {"rounds": run.rounds, "largest_shift": run.last_shift,
                             "still": run.still}).log("kmeans")


def kmeans_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_job(_points(spark, tables_dir)).result


def kmeans_places_job(points: DataFrame, k: int = K, seed: int = SEED, eta: float = ETA,
                      max_rounds: int = MAX_ROUNDS) -> JobResult:
    """The k-means job on distinct places with weights; seeds are drawn from the single points."""
    seeds = ops.centroid_list(ops.seed_centroids(points, k, seed))
    places = ops.weighted_places(points)
    run = lloyd(places, seeds, eta=eta, max_rounds=max_rounds, weight="weight")
    return JobResult(ops.place_sizes(places, run.centroids), {"rounds": run.rounds}).log("kmeans_points_weighted")


def kmeans_points_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_places_job(_points(spark, tables_dir)).result


def generate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate(spark, read_table(spark, tables_dir, "points").count(), K)


def kmeans_generated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_job(ops.xyz_points(generate_points(spark, tables_dir))).result


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    run = lloyd(pts, _seeds(pts), eta=ETA, max_rounds=MAX_ROUNDS)
    return ops.centroid_frame(spark, run.centroids)


def seed_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seed_centroids(_points(spark, tables_dir), K, SEED)


def seed_centroids_apart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds_apart(_points(spark, tables_dir), K)


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    return ops.assign_nearest(pts, _seeds(pts)).select("id", "cluster", "dist2")


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    return ops.update_centroids(pts, _seeds(pts))


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    seeds = _seeds(pts)
    return ops.centroid_shift(ops.centroid_frame(spark, seeds), ops.update_centroids(pts, seeds), ETA)


def cluster_snr(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    return ops.cluster_snr(pts, _seeds(pts))


def squared_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).select("id", sq_dist(list(ops.XYZ), (0.5, 0.5, 0.5)).alias("d2"))


_XYZ = "features[1] AS x, features[2] AS y, features[3] AS z"
_SEEDS = f"""seeds AS (SELECT j AS cluster, arg_min(id, (md5('7:' || j || ':' || id), id)) AS id
                       FROM points, range(32) r(j) GROUP BY j),
seed_xyz AS (SELECT s.cluster, s.id, p.features[1] AS x, p.features[2] AS y, p.features[3] AS z
             FROM seeds s JOIN points p USING (id))"""
_ASSIGNED = f"""{_SEEDS},
pts AS (SELECT id, {_XYZ} FROM points),
dists AS (SELECT p.id, s.cluster, (p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y) + (p.z - s.z) * (p.z - s.z) AS d
          FROM pts p, seed_xyz s),
assigned AS (SELECT id, arg_min(cluster, (d, cluster)) AS cluster, min(d) AS dist2 FROM dists GROUP BY id)"""

SEED_CENTROIDS_SQL = f"WITH {_SEEDS} SELECT CAST(cluster AS INTEGER) AS cluster, id, x, y, z FROM seed_xyz"
ASSIGN_NEAREST_SQL = f"WITH {_ASSIGNED} SELECT id, CAST(cluster AS INTEGER) AS cluster, dist2 FROM assigned"
UPDATE_CENTROIDS_SQL = f"""WITH {_ASSIGNED},
means AS (SELECT a.cluster, avg(p.x) AS x, avg(p.y) AS y, avg(p.z) AS z, count(*) AS n
          FROM assigned a JOIN pts p USING (id) GROUP BY a.cluster)
SELECT CAST(s.cluster AS INTEGER) AS cluster, coalesce(m.x, s.x) AS x, coalesce(m.y, s.y) AS y,
       coalesce(m.z, s.z) AS z, coalesce(m.n, 0) AS size
FROM seed_xyz s LEFT JOIN means m USING (cluster)"""
CENTROID_SHIFT_SQL = f"""WITH {_ASSIGNED},
means AS (SELECT a.cluster, avg(p.x) AS x, avg(p.y) AS y, avg(p.z) AS z FROM assigned a JOIN pts p USING (id)
          GROUP BY a.cluster),
shift AS (SELECT (coalesce(m.x, s.x) - s.x) ** 2 + (coalesce(m.y, s.y) - s.y) ** 2 + (coalesce(m.z, s.z) - s.z) ** 2 AS d
          FROM seed_xyz s LEFT JOIN means m USING (cluster))
SELECT sum(d) AS total, max(d) AS largest, bool_and(d <= 0.01) AS still FROM shift"""
CLUSTER_SNR_SQL = f"""WITH {_ASSIGNED}
SELECT CASE WHEN sum(sqrt(a.dist2)) <> 0 THEN sum(sqrt(p.x * p.x + p.y * p.y + p.z * p.z)) / sum(sqrt(a.dist2)) END AS snr
FROM assigned a JOIN pts p USING (id)"""
SQUARED_DISTANCE_SQL = """SELECT id, (features[1] - 0.5) * (features[1] - 0.5) + (features[2] - 0.5) * (features[2] - 0.5)
       + (features[3] - 0.5) * (features[3] - 0.5) AS d2 FROM points"""
GENERATE_POINTS_SQL = """SELECT i AS id, [((i + 1) % 32) / 32 + 0.5 * CAST(('0x' || substr(md5('1:' || i), 1, 13)) AS BIGINT) / 4503599627370496.0,
             ((i + 5) % 32) / 32 + 0.5 * CAST(('0x' || substr(md5('3:' || i), 1, 13)) AS BIGINT) / 4503599627370496.0,
             ((i + 7) % 32) / 32 + 0.5 * CAST(('0x' || substr(md5('5:' || i), 1, 13)) AS BIGINT) / 4503599627370496.0] AS features
FROM range((SELECT count(*) FROM points)) t(i)"""
