import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.pixels import pack
from tessera.operators import imaging as ops
from tessera.plans import imaging as jobs
from tessera.plans import palettes as loops
from tessera.plans.palettes import nearest_in_palette, palette_rows

from .helpers import assert_same_rows, duck_rows, tables_dir


def _grey(spark, rows):
    """One-channel test image: the value goes to red, other channels 0."""
    data = [(1, x, y, v) for y, row in enumerate(rows) for x, v in enumerate(row)]
    df = spark.createDataFrame(data, "image_id long, x int, y int, v int")
    return df.select("image_id", "x", "y", pack("v", F.lit(0), F.lit(0), F.lit(0)).alias("rgba"))


def _red(df):
    return {(r.x, r.y): (r.rgba >> 24) & 255 for r in df.collect()}


def test_blur_golden_pixel(spark):
    img = _grey(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8], [50, 11, 16]])
    assert _red(ops.box_blur(img, 1))[(1, 2)] == 12


def test_blur_golden_radius2(spark):
    img = _grey(spark, [[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]])
    got = _red(ops.box_blur(img, 2))
    assert [[got[(x, y)] for x in range(4)] for y in range(3)] == [[4, 5, 5, 6]] * 3


def test_blur_radius0_identity_and_uniform(spark):
    img = _grey(spark, [[7, 7], [7, 7], [7, 7]])
    assert _red(ops.box_blur(img, 0)) == _red(img)
    assert set(_red(ops.box_blur(img, 1)).values()) == {7}


def test_pack_round_trip(spark):
    folder = tables_dir("sf0.01")
    ch = jobs.pixel_channels(spark, folder)
    back = ch.select(pack("r", "g", "b", "a").alias("p")).groupBy().agg(F.sum(F.col("p").cast("long"))).first()[0]
    orig = spark.read.parquet(f"{folder}/pixels.parquet").agg(F.sum(F.col("rgba").cast("long"))).first()[0]
    assert back == orig


@pytest.mark.parametrize("name", ["pixel_channels", "box_blur", "blur_images", "seed_centroids_stride",
                                  "seed_centroids_density"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder))


def test_density_seeds_small_blocks(spark):
    folder = tables_dir("sf0.01")
    px = spark.read.parquet(f"{folder}/pixels.parquet")
    a = sorted(tuple(r) for r in ops.seed_centroids_density(px, 32, block=7).collect())
    b = sorted(tuple(r) for r in ops.seed_centroids_density(px, 32, block=1 << 20).collect())
    assert a == b


def _fit_numpy(points, weights, seeds, eta=0.001, max_rounds=50):
    c = np.array(seeds, dtype=float)
    for _ in range(max_rounds):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            m = a == j
            if m.any():
                new[j] = (points[m] * weights[m, None]).sum(axis=0) / weights[m].sum()
        shift = ((new - c) ** 2).sum(axis=1).max()
        c = new
        if shift <= eta:
            break
    return c


def test_quantize_matches_numpy(spark):
    folder = tables_dir("sf0.001")
    px = spark.read.parquet(f"{folder}/pixels.parquet")
    pal = jobs.fit_palettes(px)
    seeds = {}
    for r in ops.seed_centroids_density(px).collect():
        seeds.setdefault(r.image_id, {})[r.cluster] = (r.r, r.g, r.b)
    ch = ops.pixel_channels(px).collect()
    got = {}
    for r in palette_rows(pal).collect():
        got.setdefault(r.image_id, {})[r.cluster] = (r.r, r.g, r.b)
    for img, s in seeds.items():
        pts = [(r.ur, r.ug, r.ub) for r in ch if r.image_id == img]
        uniq = {}
        for p in pts:
            uniq[p] = uniq.get(p, 0) + 1
        keys = list(uniq)
        want = _fit_numpy(np.array(keys), np.array([uniq[k] for k in keys], dtype=float), [s[i] for i in sorted(s)])
        have = np.array([got[img][i] for i in sorted(got[img])])
        assert np.allclose(have, want, atol=1e-9)
    out = jobs.quantize(px, pal).collect()
    assert len(out) == px.count()
    assert all(r.rgba & 255 == 255 for r in out)


def test_images_of_scattered_colours_keep_all_pixels(spark):
    rng = np.random.default_rng(3)
    colours = rng.integers(0, 256, (24 * 24, 3))
    rows = [(1, i // 24, i % 24, int(np.int32(np.uint32(int(r) << 24 | int(g) << 16 | int(b) << 8 | 255)))) for i, (r, g, b) in enumerate(colours)]
    px = spark.createDataFrame(rows, "image_id long, x int, y int, rgba int")
    assert ops.seed_centroids_density(px, 32).count() == 0
    palettes = jobs.fit_palettes(px)
    palette = np.array([(r.r, r.g, r.b) for r in palette_rows(palettes).orderBy("cluster").collect()])
    out = {(r.x, r.y): r.rgba & 0xFFFFFFFF for r in jobs.quantize(px, palettes).collect()}
    assert len(out) == len(rows)
    for (_, x, y, _), colour in zip(rows, colours / 256):
        best = palette[((palette - colour) ** 2).sum(axis=1).argmin()]
        got = np.array([out[x, y] >> s & 255 for s in (24, 16, 8)])
        assert np.abs(got - best * 256).max() <= 1.01


def test_lattice_seeds_differ():
    for k in (1, 8, 9, 32, 100):
        assert len(set(ops.lattice_colours(k))) == k


def _clear_numpy(points, c, target=20.0, max_rounds=50):
    """Lloyd rounds until summed norms are ``target`` times the summed distances."""
    def distances():
        return ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)

    for rounds in range(1, max_rounds + 1):
        nearest = distances().argmin(axis=1)
        c = np.array([points[nearest == j].mean(axis=0) if (nearest == j).any() else c[j] for j in range(len(c))])
        noise = np.sqrt(distances().min(axis=1)).sum()
        if noise == 0 or np.sqrt((points ** 2).sum(axis=1)).sum() / noise >= target:
            break
    return c, np.bincount(distances().argmin(axis=1), minlength=len(c)), rounds


def test_clear_palettes_match_numpy(spark, tmp_path):
    px = spark.read.parquet(f"{tables_dir('sf0.001')}/pixels.parquet")
    got, points = {}, {}
    folder = str(tmp_path / "ratios")
    for r in jobs.clear_palettes_job(px, folder).result.collect():
        got.setdefault(r.image_id, {})[r.cluster] = ((r.r, r.g, r.b), r.size)
    rounds = {r.image_id: r.rounds for r in spark.read.parquet(folder).collect()}
    for r in ops.pixel_channels(px).collect():
        points.setdefault(r.image_id, []).append((r.ur, r.ug, r.ub))
    assert set(got) == set(points) == set(rounds)
    for image, pts in points.items():
        colours, sizes, n = _clear_numpy(np.array(pts), np.array(ops.lattice_colours(32)))
        assert rounds[image] == n
        assert [got[image][j][1] for j in range(32)] == list(sizes)
        assert np.allclose([got[image][j][0] for j in range(32)], colours, atol=1e-9)


def test_one_colour_image_stops_after_one_round(spark, tmp_path):
    folder = str(tmp_path / "ratios")
    rows = jobs.clear_palettes_job(_grey(spark, [[7, 7], [7, 7]]), folder).result.collect()
    assert len(rows) == 32 and sum(r.size for r in rows) == 4
    assert spark.read.parquet(folder).first().rounds == 1


def test_palettes_match_alike_with_and_without_broadcast(spark):
    px = spark.read.parquet(f"{tables_dir('sf0.001')}/pixels.parquet")
    palettes = ops.palette_arrays(ops.seed_centroids_lattice(px), 32)
    points = ops.pixel_channels(px)
    near = [sorted(tuple(r) for r in nearest_in_palette(points, palettes, 32, n).select("image_id", "x", "y", "cluster").collect())
            for n in (0, 20_000)]
    assert near[0] == near[1]


def test_wide_blur_matches_duckdb(spark):
    folder = tables_dir("sf0.001")
    assert_same_rows(jobs.blur_images_widely(spark, folder).collect(), duck_rows(jobs.BLUR_IMAGES_WIDELY_SQL, folder))


@pytest.mark.parametrize("broadcast_images", [0, 10])
def test_a_round_reads_colours_in_blocks_of_one_image(spark, broadcast_images):
    colours = [(image, i / 256, i % 7 / 256, 0.5, i % 3 + 1) for image in (5, 6) for i in range(image * 40)]
    table = spark.createDataFrame(colours, "image_id long, ur double, ug double, ub double, w long").orderBy("ur").coalesce(1)
    blocks = loops.colour_blocks(table)
    assert sorted((r.image_id, len(r.w)) for r in blocks.collect()) == [(5, 200), (6, 240)]
    palettes = {5: [(0.0, 0.0, 0.5), (0.5, 0.0, 0.5), (0.5, 0.0, 0.5)], 6: [(0.9, 0.9, 0.9), (0.2, 0.0, 0.5), (0.4, 0.0, 0.5)]}
    state = spark.createDataFrame([(k, *map(list, zip(*p))) for k, p in palettes.items()], "image_id long, pal_r array<double>, pal_g array<double>, pal_b array<double>")
    for row in loops._round(blocks, state, broadcast_images).collect():
        sizes, reds = [0] * 3, [0.0] * 3
        for image, *u, w in colours:
            if image == row.image_id:
                j = min(range(3), key=lambda j: sum((a - b) ** 2 for a, b in zip(u, palettes[image][j])))
                sizes[j], reds[j] = sizes[j] + w, reds[j] + u[0] * w
        assert row.found_sizes == sizes
        assert row.next_r == pytest.approx([r / n if n else p[0] for r, n, p in zip(reds, sizes, palettes[row.image_id])])
