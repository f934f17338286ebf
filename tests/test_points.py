from hashlib import md5

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import clustering as ops
from tessera.plans import points as jobs
from tessera.plans.kmeans import lloyd

from .helpers import assert_same_rows, duck_rows, tables_dir


def test_assign_golden(spark):
    pts = spark.createDataFrame([(0, 1.0, 1.0, 0.0), (1, 1.0, -1.0, 0.0), (2, -1.0, 1.0, 0.0), (3, -1.0, -1.0, 0.0)],
                                "id long, x double, y double, z double")
    got = {r.id: r.cluster for r in ops.assign_nearest(pts, [(0, [1.0, 0.0, 0.0]), (1, [-1.0, 0.0, 0.0])]).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1}


def test_equal_centroids_tie_to_lower(spark):
    pts = spark.createDataFrame([(0, 0.0, 0.0, 0.0)], "id long, x double, y double, z double")
    got = ops.assign_nearest(pts, [(1, [1.0, 0.0, 0.0]), (0, [1.0, 0.0, 0.0])]).first()
    assert got.cluster == 0


def test_empty_cluster_keeps_centroid(spark):
    pts = spark.createDataFrame([], "id long, x double, y double, z double")
    got = ops.update_centroids(pts, [(0, [1.0, 2.0, 3.0])]).collect()
    assert [tuple(r) for r in got] == [(0, 1.0, 2.0, 3.0, 0)]


def test_snr_null_when_no_noise(spark):
    pts = spark.createDataFrame([(0, 1.0, 2.0, 3.0)], "id long, x double, y double, z double")
    assert ops.cluster_snr(pts, [(0, [1.0, 2.0, 3.0])]).first().snr is None


def _lloyd_numpy(p, cents, eta=0.01, max_rounds=50):
    c = np.array(cents, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            m = a == j
            if m.any():
                new[j] = p[m].mean(axis=0)
        shift = ((new - c) ** 2).sum(axis=1).max()
        c = new
        if shift <= eta or rounds >= max_rounds:
            return c, rounds


def test_kmeans_matches_numpy(spark):
    folder = tables_dir("sf0.01")
    pts = ops.xyz_points(spark.read.parquet(f"{folder}/points.parquet"))
    p = np.array([[r.x, r.y, r.z] for r in pts.collect()])
    seeds = ops.centroid_list(ops.seed_centroids(pts, 32, 7))
    want, rounds = _lloyd_numpy(p, [s for _, s in seeds])
    run = lloyd(pts, seeds)
    assert run.rounds == rounds
    assert np.allclose(np.array([c for _, c in run.centroids]), want, atol=1e-9)
    sizes = {r.cluster: r.size for r in jobs.kmeans_points(spark, folder).collect()}
    a = ((p[:, None, :] - want[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert sizes == {j: int((a == j).sum()) for j in range(32)}


@pytest.mark.parametrize("name", ["seed_centroids", "assign_nearest", "update_centroids", "centroid_shift",
                                  "cluster_snr", "squared_distance", "generate_points"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder), digits=9)


def test_draws_hand_few_points_to_spark():
    ids = np.random.default_rng(1).permutation(20_000)
    table = pa.table({"key": [str(i) for i in ids], "id": ids, "x": ids / 7})
    found = pa.Table.from_batches(ops._smallest_hashes(table.to_batches(1000), 4, 7)).to_pylist()
    assert len(found) < 100
    for j in range(4):
        want = min(ids.tolist(), key=lambda i: md5(f"7:{j}:{i}".encode()).digest())
        assert min((r["h"], r["id"], r["x"]) for r in found if r["cluster"] == j)[1:] == (want, want / 7)


def test_draws_among_points_of_one_id_take_the_smallest(spark):
    pts = spark.createDataFrame([(5, 2.0, 0.0, 0.0), (5, 1.0, 3.0, 0.0), (5, 1.0, 2.0, 0.0)], "id long, x double, y double, z double")
    assert sorted(map(tuple, ops.seed_centroids(pts, 2, 7).collect())) == [(0, 5, 1.0, 2.0, 0.0), (1, 5, 1.0, 2.0, 0.0)]
    assert ops.seed_centroids(pts.limit(0), 2, 7).collect() == []


def test_generated_kmeans_runs(spark):
    folder = tables_dir("sf0.001")
    rows = jobs.kmeans_generated(spark, folder).collect()
    assert len(rows) == 32
    assert sum(r.size for r in rows) == spark.read.parquet(f"{folder}/points.parquet").count()


def test_weighted_places_give_the_same_clusters(spark):
    folder = tables_dir("sf0.01")
    single = {r.cluster: r for r in jobs.kmeans_points(spark, folder).collect()}
    places = jobs.kmeans_points_weighted(spark, folder).collect()
    assert len(places) == len(single)
    for r in places:
        want = single[r.cluster]
        assert (r.x, r.y, r.z) == pytest.approx((want.x, want.y, want.z), abs=1e-9)
        assert r.size == want.size and 0 <= r.places <= r.size
    distinct = spark.read.parquet(f"{folder}/points.parquet").select("features").distinct().count()
    assert sum(r.places for r in places) == distinct


def test_signed_zeros_are_one_place(spark):
    pts = spark.createDataFrame([(0, 0.0, 1.0, 2.0), (1, -0.0, 1.0, 2.0)], "id long, x double, y double, z double")
    assert [r.weight for r in ops.weighted_places(pts).collect()] == [2]
