"""Search articles ``(line_no, text)`` for several terms at once, by an index of every token.

The lines are cut into blocks of ``BLOCK`` numbers.  An index row lists the lines of one
block that hold one token, each as its distance from the start of the block in two
bytes, with the first and last of them.  So no row grows with the number of articles,
and a search only looks into blocks that all its terms share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_tokens

BLOCK = 1 << 15     #: line numbers in a block; distances must fit into a SMALLINT


def build_index(articles: DataFrame) -> DataFrame:
    """``(term, block, first, last, n, places)`` for every token and each block with an article that has it.

    Tokens are what lies between spaces (U+0020), the empty token included.  An article
    counts once for each token.  Null texts have no tokens.
    """
    tokens = articles.select(F.explode(F.array_distinct(space_tokens("text"))).alias("term"),
                             F.expr(f"cast(floor(line_no / {BLOCK}) as long)").alias("block"), F.expr(f"cast(pmod(line_no, {BLOCK}) as smallint)").alias("place"))
    places = F.array_sort(F.collect_set("place"))
    return tokens.groupBy("term", "block").agg(places.alias("places")).select(
        "term", "block", F.element_at("places", 1).alias("first"), F.element_at("places", -1).alias("last"), F.size("places").alias("n"), "places")


def write_index(articles: DataFrame, folder: str) -> None:
    """Write the index to ``folder``, ordered by term so that reading a few terms skips the other files."""
    build_index(articles).repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(folder)


def search_all(index: DataFrame, searches: list[tuple[str, ...]]) -> DataFrame:
    """``(terms, line_no)``: for each search the articles that have all its terms, read from the index alone.

    ``terms`` are sorted and each given once; a search without terms finds nothing.
    Every search begins with its rarest term.  The next ones are only looked up in
    blocks that still hold lines, and only where their lines can overlap with these.
    """
    spark = index.sparkSession
    wanted = sorted({tuple(sorted(set(s))) for s in searches if s})
    listed = sorted({t for s in wanted for t in s})
    index = index.filter(F.col("term").isin(listed))
    common = {r["term"]: r["n"] for r in index.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    rows = [(list(s), sorted(s, key=lambda t: (common[t], t))) for s in wanted if all(t in common for t in s)]
    plan = spark.createDataFrame(rows, "terms array<string>, by_rarity array<string>")

    found = plan.withColumn("term", F.element_at("by_rarity", 1)).join(index, "term").select("terms", "by_rarity", "block", "first", "last", "places")
    for i in range(1, max((len(s) for s, _ in rows), default=0)):
        done, more = found.filter(F.size("terms") <= i), found.filter(F.size("terms") > i)
        other = index.select("term", "block", *[F.col(c).alias(f"other_{c}") for c in ("first", "last", "places")])
        both = more.withColumn("term", F.get("by_rarity", F.lit(i))).join(other, ["term", "block"])
        both = both.filter("first <= other_last and other_first <= last").withColumn("places", F.array_intersect("places", "other_places"))
        both = both.filter(F.size("places") > 0).select("terms", "by_rarity", "block", F.array_min("places").alias("first"), F.array_max("places").alias("last"), "places")
        found = done.unionByName(both)
    return found.select("terms", "block", F.explode("places").alias("place")).select("terms", F.expr(f"block * {BLOCK} + place").alias("line_no"))
