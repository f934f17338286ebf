"""A folder of image files to one pixel table, through Spark's image source.

The source decodes each file into height, width, channel count and a row-major
byte buffer in B, G, R(, A) order.  The buffer is cut into one slice per image
row, and each slice is exploded into pixels, so no row carries more than one
image row's bytes.  The image id is the last run of digits in the file name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pixels import pack


class ImageRead(NamedTuple):
    pixels: DataFrame     # image_id, x, y, rgba
    undecoded: DataFrame  # origin of files the image source could not decode


def read_image_pixels(spark: SparkSession, path: str, id_pattern: str = r"(\d+)\D*$") -> ImageRead:
    raw = spark.read.format("image").option("dropInvalid", False).load(path)
    img = raw.select(F.col("image.origin").alias("origin"), F.col("image.height").alias("h"),
                     F.col("image.width").alias("w"), F.col("image.nChannels").alias("nc"),
                     F.col("image.data").alias("data"))
    ok = (F.col("h") > 0) & (F.col("w") > 0) & F.col("nc").isin(1, 3, 4)
    undecoded = img.filter(~ok).select("origin")
    good = img.filter(ok).withColumn(
        "image_id", F.regexp_extract(F.regexp_extract("origin", r"([^/]*)$", 1), id_pattern, 1).cast("long"))
    rows = good.select("image_id", "w", "nc", F.posexplode(F.expr(
        "transform(sequence(0, h - 1), y -> substring(data, y * w * nc + 1, w * nc))")).alias("y", "line"))
    px = rows.select("image_id", "y", "nc", F.explode(F.expr(
        "transform(sequence(0, w - 1), x -> named_struct('x', x, "
        "'v', CAST(conv(hex(substring(line, x * nc + 1, nc)), 16, 10) AS BIGINT)))")).alias("p"))
    v = F.col("p.v")

    def byte(shift):
        return F.shiftright(v, shift).bitwiseAND(F.lit(255))

    four = F.col("nc") == 4
    three = F.col("nc") == 3
    r = F.when(four, byte(8)).when(three, byte(0)).otherwise(byte(0))
    g = F.when(four, byte(16)).when(three, byte(8)).otherwise(byte(0))
    b = F.when(four, byte(24)).when(three, byte(16)).otherwise(byte(0))
    a = F.when(four, byte(0)).otherwise(F.lit(255))
    pixels = px.select("image_id", F.col("p.x").cast("int").alias("x"), F.col("y").cast("int"),
                       pack(r, g, b, a).alias("rgba"))
    return ImageRead(pixels, undecoded)
