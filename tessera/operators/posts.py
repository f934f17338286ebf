"""Keyed post sets: one row per exact text.

A feed's set keeps the first row for each text; merging feeds lets the later
feed's row replace an earlier one.  Both rules are one grouped ``min``/``max``
over a struct that leads with the ordering fields, so each task keeps only one
candidate per text and a hot text never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.budget import budget_colour, remaining_chars
from .ranking import rank_rows

# Device keywords of the two trending lists, matched as case-sensitive substrings.
ANDROID_KEYWORDS = ("android", "Android", "galaxy", "Galaxy", "nexus", "Nexus")
APPLE_KEYWORDS = ("ios", "iOS", "iphone", "iPhone", "ipad", "iPad")


def share_count() -> Column:
    """``retweets`` when not null, else ``retweet_count``, truncated toward zero."""
    return F.coalesce(F.col("retweets"), F.col("retweet_count")).cast("int")


def with_count(posts: DataFrame) -> DataFrame:
    """Posts as ``(post_id, user, text, retweets int)``."""
    return posts.select("post_id", "user", "text", share_count().alias("retweets"))


def first_per_key(df: DataFrame, key: str, order: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``."""
    best = F.min(F.struct(F.col(order), *[F.col(f) for f in fields])).alias("_w")
    return df.groupBy(key).agg(best).select(key, f"_w.{order}", *[f"_w.{f}" for f in fields])


def distinct_by_key(posts: DataFrame) -> DataFrame:
    """``(text, post_id, user, retweets)``: the lowest ``post_id`` wins for each text."""
    return first_per_key(posts, "text", "post_id", ["user", "retweets"])


def merge_feeds(posts: DataFrame, feed: str = "user", order: str = "post_id",
                fields: Sequence[str] = ("retweets",)) -> DataFrame:
    """Upsert the feeds' sets one after another in code-point order of ``feed``.

    Within a feed the smallest ``order`` wins; across feeds the later feed wins.
    Returns ``(text, feed, order, fields…)``.
    """
    best = F.max(F.struct(F.col(feed), (-F.col(order)).alias("_neg"), F.col(order),
                          *[F.col(f) for f in fields])).alias("_w")
    return posts.groupBy("text").agg(best).select("text", f"_w.{feed}", f"_w.{order}",
                                                  *[f"_w.{f}" for f in fields])


def union_by_key(left: DataFrame, right: DataFrame, key: str = "text", order: str = "post_id") -> DataFrame:
    """Keyed union of two sets where the right operand's row wins."""
    both = left.withColumn("_side", F.lit(0)).unionByName(right.withColumn("_side", F.lit(1)))
    rest = [c for c in left.columns if c not in (key, order)]
    best = F.max(F.struct(F.col("_side"), (-F.col(order)).alias("_neg"), F.col(order),
                          *[F.col(c) for c in rest])).alias("_w")
    return both.groupBy(key).agg(best).select(key, f"_w.{order}", *[f"_w.{c}" for c in rest])


def remove_by_key(posts: DataFrame, keys: DataFrame, key: str = "text") -> DataFrame:
    """Rows whose key is not among ``keys``; unknown keys are ignored."""
    return posts.join(keys.select(key).distinct(), key, "left_anti")


def contains_key(probes: DataFrame, members: DataFrame, key: str = "text") -> DataFrame:
    """Probes with ``contained``: whether their key occurs among ``members``."""
    hits = members.select(key).distinct().withColumn("_hit", F.lit(True))
    return probes.join(hits, key, "left").withColumn("contained", F.coalesce("_hit", F.lit(False))).drop("_hit")


def keyword_match(keywords: Sequence[str], col: str = "text") -> Column:
    """True when ``col`` contains any keyword as a case-sensitive substring."""
    def lit(k):
        return "'" + k.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(" OR ".join(f"contains(`{col}`, {lit(k)})" for k in keywords))


def filter_keywords(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    return posts.filter(keyword_match(keywords))


def top_post(posts: DataFrame) -> DataFrame:
    """The row with the highest count, ties to the smallest text."""
    return posts.orderBy(F.col("retweets").desc(), F.col("text")).limit(1)


def rank_posts(posts: DataFrame) -> DataFrame:
    """All rows with ``rank`` by count descending, then text."""
    return rank_rows(posts, [F.col("retweets").desc(), F.col("text")])


def counted(posts: DataFrame) -> DataFrame:
    """Posts with a share count; posts without one are set aside before any keyed merge."""
    return with_count(posts).filter(F.col("retweets").isNotNull())


def trending(posts: DataFrame, keyword_lists=(ANDROID_KEYWORDS, APPLE_KEYWORDS)) -> DataFrame:
    """Counted posts, once per text, matching any keyword list, ranked by count."""
    keyed = distinct_by_key(counted(posts))
    matched = filter_keywords(keyed, [k for lst in keyword_lists for k in lst])
    return rank_posts(matched).select("rank", "user", "text", "retweets")


def length_budget(posts: DataFrame, limit: int = 140) -> DataFrame:
    """``(post_id, remaining, colour)`` under the character limit."""
    rem = remaining_chars("text", limit)
    return posts.select("post_id", rem.alias("remaining"), budget_colour(rem).alias("colour"))
