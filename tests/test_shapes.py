import pytest

from tessera.operators import series, spatial
from tessera.plans import shapes as jobs

from .helpers import assert_same_rows, duck_rows, tables_dir


def test_running_max_slope_of_a_short_series(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([6.0, 5.0, None, 30.0, 4.0])], "series_id long, pos long, value double")
    got = [r.out for r in series.running_max_slope(df).orderBy("pos").collect()]
    assert got == [0.0, 5.0, 5.0, 10.0, 10.0]


def test_block_form_equals_single_window(spark):
    rows = [(1, p, float((p * 37) % 101) if p % 13 else None) for p in range(0, 400, 3)] + [(2, 0, 5.0), (2, 5, 1.0)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    a = sorted(tuple(r) for r in series.running_max_slope(df, block=8).collect())
    b = sorted(tuple(r) for r in series.running_max_slope(df, block=1 << 20).collect())
    assert a == b


def test_smallest_k_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 0, 2.0), (1, 1, 1.0), (1, 2, 1.0), (1, 3, 0.5), (2, 0, None)],
                               "series_id long, pos long, value double")
    got = [tuple(r) for r in series.smallest_k(df, 3).orderBy("rank").collect()]
    assert got == [(1, 1, 3, 0.5), (1, 2, 1, 1.0), (1, 3, 2, 1.0)]


def test_grid_cells_of_corners_and_edges(spark):
    df = spark.createDataFrame([(1, 1.0, -4.0, 0.0), (2, 1.0, 4.0, 8.0), (3, 2.0, -1.0, 7.5), (4, 2.0, -0.5, 7.0)],
                               "id long, mass double, x double, y double")
    cells = {(r.cx, r.cy): (r.n, r.mass) for r in spatial.grid_cells(df).collect()}
    assert cells == {(0, 0): (1, 1.0), (7, 7): (1, 1.0), (3, 7): (2, 4.0)}


def test_pyramid_single_body(spark):
    df = spark.createDataFrame([(8, 7.5, -3.0, 40.0)], "id long, mass double, x double, y double")
    got = spatial.mass_pyramid(df).collect()
    assert len(got) == 4
    assert all((r.n, r.mass, r.mass_x, r.mass_y) == (1, 7.5, -3.0, 40.0) for r in got)
    assert [tuple(r) for r in spatial.adaptive_quadtree(df).collect()] == [(0, 0, 0, False, 1, 7.5, -3.0, 40.0)]


def test_quadtree_splits_crowded_cells_only(spark):
    places = [(0.0, 0.0), (8.0, 8.0), (1.0, 1.0), (1.0, 1.0), (1.000001, 1.0)]
    df = spark.createDataFrame([(i, 0.0 if i == 1 else 1.0, x, y) for i, (x, y) in enumerate(places)], "id long, mass double, x double, y double")
    cells = spatial.adaptive_quadtree(df).collect()
    leaves = [r for r in cells if not r.split]
    assert sum(r.n for r in leaves) == 5 and max(r.level for r in leaves) == 20     # 8 / 2**20 is below the least side
    assert [(r.level, r.mass_x) for r in leaves if r.mass == 0] == [(1, 6.0)]
    held = {(r.level, r.cx, r.cy): r.n for r in cells}
    for r in cells:
        parts = sum(n for (level, cx, cy), n in held.items() if (level, cx // 2, cy // 2) == (r.level + 1, r.cx, r.cy))
        assert parts == (r.n if r.split else 0)
    assert spatial.adaptive_quadtree(df.limit(0)).collect() == []


def test_medians_of_odd_series(spark):
    nan = float("nan")
    values = {1: [3.0, None, 1.0, 2.0], 2: [None], 3: [5.0, 5.0, 5.0, -1.0], 4: [nan, 1.0, 2.0], 5: [7.0], 6: [nan, 1.0], 7: [float(k * 37 % 101) for k in range(101)]}
    df = spark.createDataFrame([(s, p, v) for s, vs in values.items() for p, v in enumerate(vs)], "series_id long, pos long, value double")
    got = {r.series_id: (r.n, str(r["median"])) for r in series.medians(df).collect()}
    assert got == {1: (3, "2.0"), 2: (0, "None"), 3: (4, "5.0"), 4: (3, "2.0"), 5: (1, "7.0"), 6: (2, "nan"), 7: (101, "50.0")}


def test_empty_box(spark):
    df = spark.createDataFrame([], "id long, mass double, x double, y double")
    assert spatial.bounding_box(df).count() == 0


@pytest.mark.parametrize("name", ["running_max_slope", "smallest_k", "bounding_box", "grid_cells", "mass_pyramid",
                                  "series_medians", "adaptive_quadtree"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder))
