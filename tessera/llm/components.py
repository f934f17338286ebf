"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpoint_base


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` in ``links`` (``a``, ``b``; both long) reaches.

    Every round hangs the larger neighbours of a node, then the smaller ones,
    below the smallest node that it knows, until only stars are left; chains
    shrink by half or more in each round.  Loops, repeated links and nulls add
    nothing, and roots themselves are listed too.
    """
    checkpoint_base(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # a node's larger neighbours join the smallest node around it
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # its smaller neighbours do so too
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = links.select("l.*").where("a != b").distinct().checkpoint()
        before, state = state, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            root = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(root)
