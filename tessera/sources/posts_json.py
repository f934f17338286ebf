"""Posts as JSON: arrays of any length, one or several for each feed, or JSON Lines.

A post is an object with ``text`` and the share count under ``retweets`` or
``retweet_count``.  In a feed's own document the user name is not inside the
objects; it comes from the folder layout (``user=<name>/``) or the file name
(``<name>.json``).  A feed may come as several documents in folders
``document=<number>/`` below its own; positions go on from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..report import JobResult
from .json_array import read_json_arrays

POST = "user string, text string, retweets double, retweet_count double"
JSON_LINES_SCHEMA = "user string, text string, retweets int"

_COUNT = "cast(coalesce(post.retweets, post.retweet_count) as int) as retweets"


def _parsed(path: str, spark: SparkSession) -> DataFrame:
    return read_json_arrays(spark, path).withColumn("post", F.from_json("element", POST, {"mode": "FAILFAST"}))


def read_json_posts(spark: SparkSession, path: str) -> DataFrame:
    """``(user, pos, text, retweets)``: one row per array element, count truncated.

    ``retweets`` is null when an element has neither count field.  A document
    that isn't a whole JSON array is an error.
    """
    posts = _parsed(path, spark)
    user = F.col("user") if "user" in posts.columns else F.regexp_extract("file", r"([^/]*?)(\.json)?$", 1)
    posts = posts.withColumn("user", user.cast("string"))
    if "document" in posts.columns:
        earlier = Window.partitionBy("user").orderBy("document").rowsBetween(Window.unboundedPreceding, -1)
        posts = posts.withColumn("document", F.col("document").cast("long"))
        sizes = posts.groupBy("user", "document").agg(F.count("*").alias("size"))
        before = sizes.select("user", "document", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
        posts = posts.join(before, ["user", "document"]).withColumn("pos", F.col("pos") + F.col("before"))
    return posts.select("user", F.col("pos").cast("int").alias("pos"), F.col("post.text").alias("text"), F.expr(_COUNT))


def read_json_posts_job(spark: SparkSession, path: str) -> JobResult:
    """``read_json_posts``, with a report of how many elements each feed has without a count."""
    posts = read_json_posts(spark, path)
    uncounted = posts.where("retweets is null").groupBy("user").count()
    return JobResult(posts, {"posts_without_count": dict(sorted(map(tuple, uncounted.collect())))}).log("read_json_posts")


def read_post_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, user, text, retweets)`` of one JSON array that holds the posts of all feeds.

    The users are inside the objects.  Otherwise as ``read_json_posts``.
    """
    return _parsed(path, spark).select("pos", "post.user", "post.text", F.expr(_COUNT))


def write_json_posts(posts: DataFrame, path: str) -> None:
    """Write ``user, text, retweets`` as JSON Lines, nulls written as ``null``."""
    (posts.select("user", "text", F.col("retweets").cast("int").alias("retweets"))
     .write.option("ignoreNullFields", False).json(path))


def read_json_lines_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts written by ``write_json_posts``."""
    return spark.read.schema(JSON_LINES_SCHEMA).json(path)
