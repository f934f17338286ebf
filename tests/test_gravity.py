import numpy as np
import pytest

from tessera.operators import gravity
from tessera.plans import shapes as jobs

from .helpers import tables_dir

SCHEMA = "id long, mass double, x double, y double, vx double, vy double"


def _pulls(b):
    """Every pair of bodies: accelerations, and the sum of the pulls' magnitudes."""
    d = b[None, :, 2:4] - b[:, None, 2:4]
    r = np.sqrt((d ** 2).sum(axis=2))
    size = np.where(r > 1, 100 * b[None, :, 1] / np.maximum(r, 1) ** 2, 0)
    return (d * (size / np.maximum(r, 1))[:, :, None]).sum(axis=1), size.sum(axis=1)


def _escapes(b):
    low = b[:, 2:4].min(axis=0)
    size = (b[:, 2:4].max(axis=0) - low).max()
    cell = np.clip(np.floor((b[:, 2:4] - low) / (size / 8)), 0, 7)
    off = b[:, 2:4] - (b[:, 2:4] * b[:, 1:2]).sum(axis=0) / b[:, 1].sum()
    d = np.sqrt((off ** 2).sum(axis=1))
    radial = (off * b[:, 4:6]).sum(axis=1) / d
    return ((cell == 0) | (cell == 7)).any(axis=1) & (d > size / 2) & (radial > 2 * np.sqrt(200 * b[:, 1].sum() / d))


def _check(b, rows):
    got = {r.id: tuple(r) for r in rows}
    pull, magnitude = _pulls(b)
    gone = _escapes(b)
    assert set(got) == {int(i) for i in b[~gone, 0]}
    errors = []
    for body, a, m, leaves in zip(b, pull, magnitude, gone):
        if leaves:
            continue
        _, mass, x, y, vx, vy = got[int(body[0])]
        assert (mass, x, y) == pytest.approx((body[1], body[2] + 0.01 * body[4], body[3] + 0.01 * body[5]))
        errors.append(np.hypot((vx - body[4]) / 0.01 - a[0], (vy - body[5]) / 0.01 - a[1]) / max(m, 1e-12))
    assert max(errors) < 0.2 and np.mean(errors) < 0.01
    return gone.sum()


def test_step_on_table_matches_all_pairs(spark):
    folder = tables_dir("sf0.01")
    b = np.array([tuple(r) for r in spark.read.parquet(f"{folder}/bodies.parquet").select("id", "mass", "x", "y", "vx", "vy").collect()])
    _check(b, jobs.advance_bodies(spark, folder).collect())


def test_dense_cluster_copies_and_runaways(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.uniform(1, 9)), float(x), float(y), 0.0, 0.0) for i, (x, y) in enumerate(rng.normal(0, 2, (300, 2)))]
    rows += [(300 + i, 2.0, 0.5, 0.5, 1.0, 0.0) for i in range(50)]
    rows += [(400, 1.0, 90.0, 0.0, 5000.0, 0.0), (401, 1.0, -90.0, 0.0, 5000.0, 0.0)]
    got = gravity.advance(spark.createDataFrame(rows, SCHEMA)).collect()
    assert _check(np.array(rows), got) == 1


def test_few_bodies(spark):
    assert gravity.advance(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = gravity.advance(spark.createDataFrame([(1, 2.0, 3.0, 4.0, 100.0, 0.0)], SCHEMA)).collect()
    assert [tuple(r) for r in alone] == [(1, 2.0, 4.0, 4.0, 100.0, 0.0)]


def test_nothing_as_large_as_the_bodies_is_broadcast(spark):
    rng = np.random.default_rng(7)
    rows = [(i, 1.0, float(x), float(y), 0.0, 0.0) for i, (x, y) in enumerate(rng.uniform(0, 500, (200, 2)))]
    step = gravity.advance(spark.createDataFrame(rows, SCHEMA))
    assert len(step.collect()) == 200
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
