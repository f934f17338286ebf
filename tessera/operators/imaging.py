"""Pixel tables ``(image_id, x, y, rgba)``: channels, box blur, palette seeds.

Images are full rectangles, so a pixel's place in column-major order (x outer,
y inner) is ``x * height + y`` and is computed, not ranked.  Blur sums run along
rows and then along columns, each as the difference of two running sums, and
divide once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.pixels import pack, unit, unpack

CHANNELS = ("r", "g", "b", "a")


def pixel_channels(pixels: DataFrame) -> DataFrame:
    """``(image_id, x, y, r, g, b, a, ur, ug, ub)``: bytes and unit values (byte / 256)."""
    ch = pixels.select("image_id", "x", "y", *unpack("rgba"))
    return ch.select("*", *[unit(c).alias(f"u{c}") for c in ("r", "g", "b")])


def _sum_near(value: Column, line: WindowSpec, radius: int) -> Column:
    """Sum over the places within ``radius``: that of all up to the last one less that of all before the first.

    Both sums grow along the line by one value at a time, so their cost doesn't depend on the radius.
    """
    before = F.sum(value).over(line.rangeBetween(Window.unboundedPreceding, -radius - 1))
    return F.sum(value).over(line.rangeBetween(Window.unboundedPreceding, radius)) - F.coalesce(before, F.lit(0))


def box_blur(pixels: DataFrame, radius: int) -> DataFrame:
    """Each channel averaged over the (2r+1)^2 box clipped to the image, by integer division."""
    if radius == 0:
        return pixels.select("image_id", "x", "y", "rgba")
    ch = pixels.select("image_id", "x", "y", *unpack("rgba"))
    along_row = Window.partitionBy("image_id", "y").orderBy("x")
    rows = ch.select("image_id", "x", "y", *[_sum_near(F.col(c), along_row, radius).alias(f"h{c}") for c in CHANNELS],
                     _sum_near(F.lit(1), along_row, radius).alias("hn"))
    along_col = Window.partitionBy("image_id", "x").orderBy("y")
    boxes = rows.select("image_id", "x", "y", *[_sum_near(F.col(f"h{c}"), along_col, radius).alias(f"s{c}") for c in CHANNELS],
                        _sum_near(F.col("hn"), along_col, radius).alias("n"))
    means = [F.expr(f"s{c} div n") for c in CHANNELS]
    return boxes.select("image_id", "x", "y", pack(*means).alias("rgba"))


def image_shapes(pixels: DataFrame) -> DataFrame:
    """``(image_id, n, height)`` per image."""
    return pixels.groupBy("image_id").agg(F.count("*").alias("n"), (F.max("y") + 1).alias("height"))


def seed_centroids_stride(pixels: DataFrame, k: int = 32) -> DataFrame:
    """``(image_id, cluster, r, g, b)``: seed i is the point at column-major place (n div k) * i."""
    shapes = image_shapes(pixels)
    targets = shapes.select("image_id", "height", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"),
                            (F.col("n") / F.lit(k)).cast("long").alias("d"))
    targets = targets.select("image_id", "cluster", (F.col("d") * F.col("cluster")).alias("idx"), "height").select(
        "image_id", "cluster", F.expr("CAST(idx div height AS INT)").alias("x"),
        F.expr("CAST(idx % height AS INT)").alias("y"))
    ch = pixel_channels(pixels)
    return targets.join(ch, ["image_id", "x", "y"]).select(
        "image_id", F.col("cluster").cast("int"), F.col("ur").alias("r"), F.col("ug").alias("g"),
        F.col("ub").alias("b"))


def lattice_colours(k: int) -> list[tuple[float, float, float]]:
    """``k`` unit colours spread over an even lattice of bytes, red outermost."""
    side = next(n for n in range(1, k + 1) if n ** 3 >= k)
    steps = range(0, 256, max(256 // side, 1))
    lattice = [(r / 256, g / 256, b / 256) for r in steps for g in steps for b in steps]
    return [lattice[i * len(lattice) // k] for i in range(k)]


def seed_centroids_lattice(pixels: DataFrame, k: int = 32) -> DataFrame:
    """``(image_id, cluster, r, g, b)``: the same ``k`` lattice colours for every image."""
    seeds = F.array(*[F.struct(F.lit(i).alias("cluster"), *[F.lit(v).alias(c) for c, v in zip("rgb", colour)])
                      for i, colour in enumerate(lattice_colours(k))])
    return pixels.select("image_id").distinct().select("image_id", F.inline(seeds))


def seed_centroids_density(pixels: DataFrame, k: int = 32, block: int = 4096) -> DataFrame:
    """``(image_id, cluster, r, g, b)``: seeds drawn from 8 x 8 x 8 colour cells in
    proportion to their share of the image's pixels.

    A cell with m of the image's n points gives c = m * 3k div n candidates, its
    points at places i * (m div c) in column-major order; all candidates, cells
    visited r outermost, are thinned to k by taking index trunc(i * s / k).
    Channel values are bytes / 256, which never sit on a boundary shared by two
    cells (that needs 255 * byte to be a multiple of 8192), so each point lies in
    exactly one cell.  Places within a cell are found by counting points per
    block of ``block`` column-major places, so no task ranks a whole cell.
    """
    shapes = image_shapes(pixels)
    cell_of = "least((255 * {}) div 8192, 7)"
    ch = pixel_channels(pixels)
    pts = ch.join(shapes, "image_id").select(
        "image_id", (F.col("x").cast("long") * F.col("height") + F.col("y")).alias("idx"),
        F.expr(f"({cell_of.format('r')} * 8 + {cell_of.format('g')}) * 8 + {cell_of.format('b')}").alias("cell"),
        "ur", "ug", "ub", "n")
    pts = pts.withColumn("blk", F.expr(f"idx div {int(block)}"))
    in_cell = Window.partitionBy("image_id", "cell").orderBy("blk")
    blocks = (pts.groupBy("image_id", "cell", "blk").agg(F.count("*").alias("cnt"), F.first("n").alias("n"))
              .withColumn("start", F.coalesce(F.sum("cnt").over(in_cell.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)))
              .withColumn("m", F.sum("cnt").over(Window.partitionBy("image_id", "cell"))))
    cells = (blocks.groupBy("image_id", "cell").agg(F.first("m").alias("m"), F.first("n").alias("n"))
             .withColumn("c", F.expr(f"(m * {3 * k}L) div n")).filter(F.col("c") > 0)
             .withColumn("stride", F.expr("m div c")))
    in_image = Window.partitionBy("image_id").orderBy("cell")
    cells = (cells.withColumn("offset", F.coalesce(F.sum("c").over(in_image.rowsBetween(Window.unboundedPreceding, -1)),
                                                   F.lit(0)))
             .withColumn("s", F.sum("c").over(Window.partitionBy("image_id"))))
    picks = (cells.select("image_id", "s").distinct()
             .select("image_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"), "s")
             .withColumn("q", F.expr(f"CAST(cluster AS BIGINT) * s div {k}")).drop("s"))
    picks = (picks.join(cells, "image_id").filter((F.col("q") >= F.col("offset")) & (F.col("q") < F.col("offset") + F.col("c")))
             .select("image_id", "cluster", "cell", ((F.col("q") - F.col("offset")) * F.col("stride")).alias("j")))
    located = (picks.join(blocks.select("image_id", "cell", "blk", "start", "cnt"), ["image_id", "cell"])
               .filter((F.col("j") >= F.col("start")) & (F.col("j") < F.col("start") + F.col("cnt")))
               .select("image_id", "cluster", "cell", "blk", (F.col("j") - F.col("start") + 1).alias("place")))
    wanted = located.select("image_id", "cell", "blk").distinct()
    ranked = (pts.join(wanted, ["image_id", "cell", "blk"], "left_semi")
              .withColumn("place", F.row_number().over(Window.partitionBy("image_id", "cell", "blk").orderBy("idx"))))
    return located.join(ranked, ["image_id", "cell", "blk", "place"]).select(
        "image_id", F.col("cluster").cast("int"), F.col("ur").alias("r"), F.col("ug").alias("g"),
        F.col("ub").alias("b"))


def palette_arrays(cents: DataFrame, k: int) -> DataFrame:
    """One row per image, ``(image_id, pal_r, pal_g, pal_b)``: arrays of its k palette
    channels indexed by cluster 0..k-1; a missing cluster leaves a null entry."""
    return cents.groupBy("image_id").agg(*[
        F.array(*[F.max(F.when(F.col("cluster") == j, F.col(c))) for j in range(k)]).alias(f"pal_{c}")
        for c in ("r", "g", "b")])


def nearest_colour(points: DataFrame, k: int, coords=("ur", "ug", "ub")) -> DataFrame:
    """Points carrying palette arrays ``pal_r, pal_g, pal_b`` get ``cluster`` and its colour
    ``(pr, pg, pb)`` in place of them; ties go to the lower cluster.

    Each squared distance is its own column, the minimum is ``least`` of them and
    its first place in the array of distances is the cluster, so the step stays
    in generated code instead of evaluating a lambda per palette entry.
    """
    fields = ("r", "g", "b")
    dists = [sum(((F.col(c) - F.col(f"pal_{f}")[j]) * (F.col(c) - F.col(f"pal_{f}")[j])
                  for c, f in zip(coords, fields)), F.lit(0.0)).alias(f"_d{j}") for j in range(k)]
    keep = [c for c in points.columns if not c.startswith("pal_")]
    names = [F.col(f"_d{j}") for j in range(k)]
    with_d = points.select("*", *dists)
    best = with_d.select("*", (F.least(*names) if k > 1 else names[0]).alias("_best"))
    placed = best.select("*", F.array_position(F.array(*names), F.col("_best")).cast("int").alias("_pos"))
    return placed.select(*keep, (F.col("_pos") - 1).alias("cluster"),
                         *[F.element_at(F.col(f"pal_{f}"), F.col("_pos")).alias(f"p{f}") for f in fields])
