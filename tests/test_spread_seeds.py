import numpy as np

from tessera.operators.spread_seeds import seeds_apart
from tessera.plans import points as jobs

from .helpers import tables_dir

POINTS = "id long, x double, y double, z double"


def _error(points, seeds):
    return ((points[:, None] - seeds[None]) ** 2).sum(axis=2).min(axis=1).sum()


def test_few_places_are_all_seeds(spark):
    rows = [(i, float(i % 5), 0.0, -0.0 if i % 2 else 0.0) for i in range(2000)] + [(9999, float("nan"), 0.0, 0.0), (9998, None, 0.0, 0.0)]
    got = seeds_apart(spark.createDataFrame(rows, POINTS), 5).collect()
    assert [r.cluster for r in got] == list(range(5)) and sorted(r.x for r in got) == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert len(seeds_apart(spark.createDataFrame(rows, POINTS), 8).collect()) == 5
    assert seeds_apart(spark.createDataFrame([], POINTS), 8).collect() == []


def test_uneven_clusters_are_all_covered(spark):
    rng = np.random.default_rng(3)
    centres = rng.uniform(-1000, 1000, (12, 3))
    sizes = [5000] + [20] * 11      # one cluster holds nearly all points
    cloud = np.concatenate([c + rng.normal(0, 0.5, (n, 3)) for c, n in zip(centres, sizes)])
    rows = [(i, *map(float, p)) for i, p in enumerate(cloud)]
    first = seeds_apart(spark.createDataFrame(rows, POINTS), 12).collect()
    assert {int(((centres - r[2:]) ** 2).sum(axis=1).argmin()) for r in first} == set(range(12))
    shuffled = [rows[i] for i in rng.permutation(len(rows))]
    assert seeds_apart(spark.createDataFrame(shuffled, POINTS).repartition(5), 12).collect() == first


def test_seeds_of_table_beat_random_ones_and_start_near_the_final_error(spark):
    folder = tables_dir("sf0.01")
    table = {r.id: tuple(r.features) for r in spark.read.parquet(f"{folder}/points.parquet").collect()}
    points = np.array(list(table.values()))
    got = jobs.seed_centroids_apart(spark, folder).collect()
    assert len({r[2:] for r in got}) == 32 and all(table[r.id] == r[2:] for r in got)
    error = _error(points, np.array([r[2:] for r in got]))
    assert error <= _error(points, np.array([r[2:] for r in jobs.seed_centroids(spark, folder).collect()]))
    centres = np.array([r[2:] for r in got])
    for _ in range(30):     # plain rounds of k-means
        nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) for i in range(32)])
    assert error <= 1.3 * _error(points, centres)
