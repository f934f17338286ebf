"""Imaging jobs over the ``pixels`` table: channels, blur, seeds and quantisation.

Colour quantisation fits one palette per image (see ``palettes``); the driver
holds only the round counter and whether any image is still unsettled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pixels import pack, unit_to_byte
from ..operators import imaging as ops
from ..report import JobResult
from ..sources.images import read_image_pixels
from ..storage import scratch_path
from ..tables import read_table
from . import palettes as loops

PALETTE = 32
ETA = 0.001
MAX_ROUNDS = 50
BLUR_RADIUS = 3
WIDE_BLUR_RADIUS = 16
CLEAR_RATIO = 20.0


def _pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixels")


def seed_palettes(pixels: DataFrame, k: int = PALETTE) -> DataFrame:
    """Density seeds, and stride seeds for images whose colours are too scattered to have any."""
    dense = ops.seed_centroids_density(pixels, k)
    rest = pixels.join(dense.select("image_id").distinct(), "image_id", "left_anti")
    return dense.unionByName(ops.seed_centroids_stride(rest, k))


def fit_palettes(pixels: DataFrame, k: int = PALETTE, eta: float = ETA, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Per-image k-means from density seeds: ``(image_id, pal_r, pal_g, pal_b, rounds)``.

    An image settles after the first round in which no colour moves more than
    ``eta`` (squared); its palette is then frozen while others continue.
    """
    return loops.until_still(pixels, seed_palettes(pixels, k), k, eta, max_rounds)


def quantize(pixels: DataFrame, palettes: DataFrame, k: int = PALETTE) -> DataFrame:
    """Each pixel replaced by its image's nearest palette colour, alpha forced opaque."""
    ch = ops.pixel_channels(pixels).select("image_id", "x", "y", "ur", "ug", "ub")
    return loops.nearest_in_palette(ch, palettes, k).select("image_id", "x", "y", pack(
        unit_to_byte("pr"), unit_to_byte("pg"), unit_to_byte("pb"), F.lit(255)).alias("rgba"))


def _rounds_report(palettes: DataFrame) -> dict:
    """How many images took how many rounds."""
    return {"images_by_rounds": {r["rounds"]: r["count"] for r in palettes.groupBy("rounds").count().collect()}}


def quantize_colors_job(pixels: DataFrame, folder: str, k: int = PALETTE) -> JobResult:
    """Fit palettes, quantise every pixel and write the table to ``folder``.

    The rounds of each image are written beside it, to ``folder``-rounds.
    """
    palettes = fit_palettes(pixels, k)
    palettes.select("image_id", "rounds").write.parquet(f"{folder}-rounds")
    quantize(pixels, palettes, k).write.parquet(folder)
    return JobResult(pixels.sparkSession.read.parquet(folder), _rounds_report(palettes)).log("quantize_colors")


def clear_palettes_job(pixels: DataFrame, folder: str, k: int = PALETTE, target: float = CLEAR_RATIO,
                       max_rounds: int = MAX_ROUNDS) -> JobResult:
    """Fit a palette to each image from lattice colours until its signal-to-noise ratio
    reaches ``target``: ``(image_id, cluster, r, g, b, size)``, unused colours included.

    Each image's rounds and last ratio are written to ``folder``.
    """
    palettes = loops.until_clear(pixels, ops.seed_centroids_lattice(pixels, k), k, target, max_rounds)
    palettes.select("image_id", "rounds", "ratio").write.parquet(folder)
    rows = loops.palette_rows(palettes, "sizes").select(
        "image_id", "cluster", "r", "g", "b", F.col("sizes")[F.col("cluster")].alias("size"))
    return JobResult(rows, {**_rounds_report(palettes), "image_ratios": folder}).log("fit_palettes")


def read_images_job(spark: SparkSession, folder: str) -> JobResult:
    """Read a folder of image files into one pixel table and count the files that cannot be decoded."""
    read = read_image_pixels(spark, folder)
    return JobResult(read.pixels, {"undecoded_files": read.undecoded.count()}).log("read_image_pixels")


def blur_images_job(pixels: DataFrame, folder: str, radius: int = BLUR_RADIUS) -> DataFrame:
    """Box-blur every image and write the blurred table to ``folder``; returns it read back."""
    ops.box_blur(pixels, radius).write.parquet(folder)
    return pixels.sparkSession.read.parquet(folder)


def quantize_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize_colors_job(_pixels(spark, tables_dir), scratch_path(spark, "quantised")).result


def blur_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blur_images_job(_pixels(spark, tables_dir), scratch_path(spark, "blurred"))


def blur_images_widely(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blur_images_job(_pixels(spark, tables_dir), scratch_path(spark, "blurred"), WIDE_BLUR_RADIUS)


def clear_palettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clear_palettes_job(_pixels(spark, tables_dir), scratch_path(spark, "palette-ratios")).result


def box_blur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.box_blur(_pixels(spark, tables_dir), 1)


def pixel_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pixel_channels(_pixels(spark, tables_dir))


def seed_centroids_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seed_centroids_density(_pixels(spark, tables_dir), PALETTE)


def seed_centroids_stride(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seed_centroids_stride(_pixels(spark, tables_dir), PALETTE)


def seed_centroids_lattice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seed_centroids_lattice(_pixels(spark, tables_dir), PALETTE)


SEED_CENTROIDS_LATTICE_SQL = """WITH steps AS (SELECT unnest([0, 64, 128, 192]) AS v),
lattice AS (SELECT r.v AS r, g.v AS g, b.v AS b, row_number() OVER (ORDER BY r.v, g.v, b.v) - 1 AS pos FROM steps r, steps g, steps b)
SELECT image_id, CAST(pos // 2 AS INTEGER) AS cluster, r / 256 AS r, g / 256 AS g, b / 256 AS b
FROM (SELECT DISTINCT image_id FROM pixels), lattice WHERE pos % 2 = 0"""
_CH = """SELECT image_id, x, y, (rgba >> 24) & 255 AS r, (rgba >> 16) & 255 AS g, (rgba >> 8) & 255 AS b, rgba & 255 AS a
FROM (SELECT image_id, x, y, CAST(rgba AS BIGINT) & 4294967295 AS rgba FROM pixels)"""
PIXEL_CHANNELS_SQL = f"""SELECT image_id, x, y, CAST(r AS INTEGER) AS r, CAST(g AS INTEGER) AS g, CAST(b AS INTEGER) AS b,
       CAST(a AS INTEGER) AS a, r / 256 AS ur, g / 256 AS ug, b / 256 AS ub FROM ({_CH})"""


def _blur_sql(radius: int) -> str:
    return f"""WITH ch AS ({_CH}),
box AS (SELECT p.image_id, p.x, p.y, sum(q.r) AS sr, sum(q.g) AS sg, sum(q.b) AS sb, sum(q.a) AS sa, count(*) AS n
        FROM ch p JOIN ch q ON p.image_id = q.image_id AND q.x BETWEEN p.x - {radius} AND p.x + {radius}
                            AND q.y BETWEEN p.y - {radius} AND p.y + {radius}
        GROUP BY p.image_id, p.x, p.y)
SELECT image_id, x, y, CAST(CASE WHEN packed >= 2147483648 THEN packed - 4294967296 ELSE packed END AS INTEGER) AS rgba
FROM (SELECT image_id, x, y, ((sr // n) << 24) | ((sg // n) << 16) | ((sb // n) << 8) | (sa // n) AS packed FROM box)"""


BOX_BLUR_SQL = _blur_sql(1)
BLUR_IMAGES_SQL = _blur_sql(BLUR_RADIUS)
BLUR_IMAGES_WIDELY_SQL = _blur_sql(WIDE_BLUR_RADIUS)
SEED_CENTROIDS_STRIDE_SQL = f"""WITH ch AS ({PIXEL_CHANNELS_SQL}),
shape AS (SELECT image_id, count(*) AS n, max(y) + 1 AS h FROM pixels GROUP BY image_id),
t AS (SELECT image_id, c AS cluster, (n // 32) * c AS idx, h FROM shape, range(32) r(c))
SELECT t.image_id, CAST(t.cluster AS INTEGER) AS cluster, ch.ur AS r, ch.ug AS g, ch.ub AS b
FROM t JOIN ch ON ch.image_id = t.image_id AND ch.x = t.idx // t.h AND ch.y = t.idx % t.h"""
SEED_CENTROIDS_DENSITY_SQL = f"""WITH ch AS ({PIXEL_CHANNELS_SQL}),
shape AS (SELECT image_id, count(*) AS n, max(y) + 1 AS h FROM pixels GROUP BY image_id),
pts AS (SELECT ch.image_id, ch.x * shape.h + ch.y AS idx,
               (least((255 * r) // 8192, 7) * 8 + least((255 * g) // 8192, 7)) * 8 + least((255 * b) // 8192, 7) AS cell,
               ur, ug, ub, shape.n FROM ch JOIN shape USING (image_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY image_id, cell ORDER BY idx) - 1 AS j,
                  count(*) OVER (PARTITION BY image_id, cell) AS m FROM pts),
cells AS (SELECT image_id, cell, any_value(m) AS m, any_value(n) AS n FROM ranked GROUP BY image_id, cell),
cand AS (SELECT image_id, cell, (m * 96) // n AS c, m // ((m * 96) // n) AS stride FROM cells WHERE (m * 96) // n > 0),
cand_i AS (SELECT cand.image_id, cand.cell, i, i * stride AS j FROM cand, range(97) r(i) WHERE i < c),
ordered AS (SELECT image_id, cell, j, row_number() OVER (PARTITION BY image_id ORDER BY cell, i) - 1 AS pos,
                   count(*) OVER (PARTITION BY image_id) AS s FROM cand_i),
picks AS (SELECT o.image_id, t AS cluster, o.cell, o.j FROM ordered o, range(32) r(t) WHERE o.pos = (t * o.s) // 32)
SELECT p.image_id, CAST(p.cluster AS INTEGER) AS cluster, r.ur AS r, r.ug AS g, r.ub AS b
FROM picks p JOIN ranked r ON r.image_id = p.image_id AND r.cell = p.cell AND r.j = p.j"""
