"""Per-image k-means over colours.

The loop's state has one row per image, its palette held in three arrays, so a
round is two small aggregates behind the pass over the colours.  Palettes of up
to ``BROADCAST_IMAGES`` images (about 1 KB each) are broadcast, so the colour
table is matched where it lies; with more images the join shuffles on
``image_id`` and adaptive execution splits the partitions of hot images.

A round reads the colours in blocks of one image each, so that an image's palette
is joined once for thousands of colours and NumPy compares them all at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import imaging as ops
from ..storage import checkpoint_base

BROADCAST_IMAGES = 20_000
PALETTE_COLUMNS = ("pal_r", "pal_g", "pal_b")
COLOUR_COLUMNS = ("ur", "ug", "ub", "w")
SUMS = ("n", "s0", "s1", "s2", "sound", "noise")


def _with_palettes(table: DataFrame, palettes: DataFrame, broadcast_images: int) -> DataFrame:
    small = palettes.limit(broadcast_images + 1).count() <= broadcast_images
    pal = palettes.select("image_id", *PALETTE_COLUMNS)
    return table.join(F.broadcast(pal) if small else pal, "image_id")


def nearest_in_palette(points: DataFrame, palettes: DataFrame, k: int, broadcast_images: int = BROADCAST_IMAGES) -> DataFrame:
    """``points`` with the ``cluster`` and colour ``(pr, pg, pb)`` of their image's nearest
    palette entry.  ``palettes`` has one row per image and is broadcast only when
    it has at most ``broadcast_images`` of them."""
    return ops.nearest_colour(_with_palettes(points, palettes, broadcast_images), k)


def spread_colours(pixels: DataFrame) -> DataFrame:
    """``(image_id, ur, ug, ub, w)``: each image's distinct colours with their pixel counts.

    They are spread over the shuffle partitions by colour, with an explicit count
    so that a small table is not coalesced into one task: the distance step is
    CPU-bound however few bytes the colours take.
    """
    partitions = int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ops.pixel_channels(pixels).groupBy("image_id", "ur", "ug", "ub").agg(F.count("*").alias("w"))
            .repartition(partitions, "image_id", "ur", "ug", "ub"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The colours of each batch as one row of lists for each of its images."""
    for batch in batches:
        if not len(batch):
            continue
        batch = batch.sort_by("image_id")
        images = batch.column("image_id").to_numpy()
        starts = np.flatnonzero(np.append(True, images[1:] != images[:-1]))
        ends = pa.array(np.append(starts, len(images)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("image_id").take(pa.array(starts)), *[pa.ListArray.from_arrays(ends, batch.column(c)) for c in COLOUR_COLUMNS]],
                                         names=["image_id", *COLOUR_COLUMNS])


def colour_blocks(colours: DataFrame) -> DataFrame:
    """``colours`` as rows of one image, its colours and their pixel counts in the lists ``ur, ug, ub, w``."""
    image = colours.schema["image_id"].dataType.simpleString()
    return colours.where("image_id is not null").select("image_id", *COLOUR_COLUMNS).mapInArrow(
        _blocks, f"image_id {image}, ur array<double>, ug array<double>, ub array<double>, w array<bigint>")


def _block_sums(colours: list[np.ndarray], palette: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The palette entries that are nearest to any of the colours, and their SUMS; ties go to the lower entry."""
    *u, w = colours
    least, nearest = np.full(len(w), np.inf), np.zeros(len(w), np.int64)
    for j, (r, g, b) in enumerate(zip(*palette)):
        distance = (u[0] - r) ** 2 + (u[1] - g) ** 2 + (u[2] - b) ** 2
        nearest[distance < least] = j
        np.fmin(least, distance, out=least)    # a missing entry is no number and never nearest
    norms = np.sqrt(u[0] ** 2 + u[1] ** 2 + u[2] ** 2)
    sums = np.array([np.bincount(nearest, v * w, len(palette[0])) for v in (1, *u, norms, np.sqrt(least))])
    used = np.flatnonzero(sums[0])
    return used, sums[:, used]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``image_id, cluster`` and SUMS for the palette entries that each block of colours uses."""
    for batch in batches:
        for k in range(len(batch)):
            colours, palette = ([batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in names] for names in (COLOUR_COLUMNS, PALETTE_COLUMNS))
            used, sums = _block_sums(colours, palette)
            yield pa.RecordBatch.from_arrays([batch.column("image_id").take(pa.array([k] * len(used), pa.int32())), pa.array(used, pa.int32()), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                             names=["image_id", "cluster", *SUMS])


def _round(blocks: DataFrame, state: DataFrame, broadcast_images: int = BROADCAST_IMAGES) -> DataFrame:
    """``state`` with what one assignment pass finds per image: the pixels per colour
    (``sizes``), the means (``next_r``, ``next_g``, ``next_b``; a colour without pixels
    keeps its place) and the ``ratio`` of summed norms to summed distances."""
    image = blocks.schema["image_id"].dataType.simpleString()
    hits = _with_palettes(blocks, state, broadcast_images).select("image_id", *COLOUR_COLUMNS, *PALETTE_COLUMNS).mapInArrow(
        _sums, f"image_id {image}, cluster int, n long, s0 double, s1 double, s2 double, sound double, noise double")
    hits = hits.groupBy("image_id", "cluster").agg(*[F.sum(c).alias(c) for c in SUMS])
    found = hits.groupBy("image_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", F.struct("n", "s0", "s1", "s2")))).alias("found"),
        F.sum("sound").alias("sound"), F.sum("noise").alias("noise"))

    def mean(palette: str, total: str) -> Column:
        return F.transform(palette, lambda v, j: F.coalesce(F.col("found")[j][total] / F.col("found")[j]["n"], v))

    return state.join(found, "image_id").select(
        *state.columns, *[mean(p, f"s{i}").alias(f"next_{c}") for i, (p, c) in enumerate(zip(PALETTE_COLUMNS, "rgb"))],
        F.transform("pal_r", lambda v, j: F.coalesce(F.col("found")[j]["n"], F.lit(0))).alias("found_sizes"),
        F.when(F.col("noise") > 0, F.col("sound") / F.col("noise")).otherwise(F.lit(float("inf"))).alias("found_ratio"))


def _start(seeds: DataFrame, k: int) -> DataFrame:
    return ops.palette_arrays(seeds, k).select(
        "image_id", *PALETTE_COLUMNS, F.lit(0).alias("rounds"), F.lit(False).alias("settled"),
        F.lit(None).cast("array<bigint>").alias("sizes"), F.lit(None).cast("double").alias("ratio"))


def _loop(pixels: DataFrame, seeds: DataFrame, k: int, passes: int, decide) -> DataFrame:
    """Run ``decide`` on each pass's findings until every image is settled."""
    checkpoint_base(pixels.sparkSession)
    blocks = colour_blocks(spread_colours(pixels)).persist(StorageLevel.MEMORY_AND_DISK)
    state = _start(seeds, k).checkpoint()
    try:
        for _ in range(passes):
            open_images = state.filter(~F.col("settled"))
            if open_images.isEmpty():
                break
            state = decide(_round(blocks, open_images)).unionByName(state.filter("settled")).checkpoint()
    finally:
        blocks.unpersist()
    return state


def until_still(pixels: DataFrame, seeds: DataFrame, k: int, eta: float, max_rounds: int) -> DataFrame:
    """Palettes moved until no colour of the image moves by more than ``eta`` (squared) in a round.

    One row per image: ``image_id``, the arrays ``pal_r, pal_g, pal_b`` and ``rounds``.
    """
    def decide(found: DataFrame) -> DataFrame:
        moves = F.expr("array_max(transform(sequence(0, size(pal_r) - 1), j -> pow(next_r[j] - pal_r[j], 2) "
                       "+ pow(next_g[j] - pal_g[j], 2) + pow(next_b[j] - pal_b[j], 2)))")
        return found.select("image_id", *[F.col(f"next_{c}").alias(f"pal_{c}") for c in "rgb"],
                            (F.col("rounds") + 1).alias("rounds"), (moves <= eta).alias("settled"), "sizes", "ratio")

    return _loop(pixels, seeds, k, max_rounds, decide).select("image_id", *PALETTE_COLUMNS, "rounds")


def until_clear(pixels: DataFrame, seeds: DataFrame, k: int, target: float, max_rounds: int) -> DataFrame:
    """Palettes moved until the image's signal-to-noise ratio reaches ``target``.

    The pass that would start the next round measures the colours that the last
    one moved, so a round takes no second pass.  One row per image: ``image_id``,
    ``pal_r, pal_g, pal_b``, ``sizes`` (pixels nearest to each colour), ``rounds``, ``ratio``.
    """
    def decide(found: DataFrame) -> DataFrame:
        done = (F.col("rounds") > 0) & ((F.col("found_ratio") >= target) | (F.col("rounds") >= max_rounds))
        return found.select(
            "image_id", *[F.when(done, F.col(f"pal_{c}")).otherwise(F.col(f"next_{c}")).alias(f"pal_{c}") for c in "rgb"],
            F.when(done, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"), done.alias("settled"),
            F.col("found_sizes").alias("sizes"), F.col("found_ratio").alias("ratio"))

    return _loop(pixels, seeds, k, max_rounds + 1, decide).select("image_id", *PALETTE_COLUMNS, "sizes", "rounds", "ratio")


def palette_rows(palettes: DataFrame, *extra: str) -> DataFrame:
    """``(image_id, cluster, r, g, b, …)`` from one row per image; ``extra`` columns are repeated."""
    colours = F.arrays_zip(*[F.col(f"pal_{c}").alias(c) for c in "rgb"])
    return palettes.select("image_id", F.posexplode(colours).alias("cluster", "c"), *extra).select(
        "image_id", "cluster", F.col("c.r").alias("r"), F.col("c.g").alias("g"), F.col("c.b").alias("b"), *extra)
