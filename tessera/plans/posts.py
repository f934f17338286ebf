"""Post-set queries over the ``posts`` table and the whole trending job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..keyed_table import KeyedTable
from ..operators import posts as ops
from ..report import JobResult
from ..sources.posts_json import read_json_lines_posts, write_json_posts
from ..storage import scratch_path
from ..tables import read_table

DEVICE_KEYWORDS = ops.ANDROID_KEYWORDS + ops.APPLE_KEYWORDS


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def trending_report_job(feeds: DataFrame, keywords=DEVICE_KEYWORDS) -> JobResult:
    """Merge feeds ``(user, pos, text, retweets)`` into one set keyed by text and rank
    the device-keyword posts.  Posts without a count are set aside and counted."""
    report = {"posts_without_count": feeds.filter(F.col("retweets").isNull()).count()}
    merged = ops.merge_feeds(feeds.filter(F.col("retweets").isNotNull()), order="pos")
    ranked = ops.rank_posts(ops.filter_keywords(merged, keywords))
    return JobResult(ranked.select("rank", "user", "text", "retweets"), report).log("trending_report")


def distinct_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_by_key(ops.with_count(_posts(spark, tables_dir)))


def union_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merge_feeds(ops.with_count(_posts(spark, tables_dir)))


def update_post_set_job(posts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Merge feeds one by one, in code-point order of ``user``, into the post set stored under ``path``.

    ``posts`` has ``post_id``, ``user``, ``text`` and ``retweets``.  Returns what each
    feed changed, ``(user, added, replaced, size)``, and the stored set.
    """
    spark = posts.sparkSession
    stored = KeyedTable(spark, path, "text string, post_id long, user string, retweets int", "text")
    size, report = stored.rows().count(), []
    for feed, in posts.select("user").distinct().orderBy("user").collect():
        added, replaced = stored.upsert(ops.distinct_by_key(posts.filter(F.col("user") == feed)))
        size += added
        report.append((feed, added, replaced, size))
    return spark.createDataFrame(report, "user string, added long, replaced long, size long"), stored.rows()


def update_post_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_post_set_job(ops.with_count(_posts(spark, tables_dir)), scratch_path(spark, "post-set"))[0]


def remove_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = ops.with_count(_posts(spark, tables_dir))
    return ops.remove_by_key(ops.distinct_by_key(posts), posts.filter(F.col("user") == "techwire"))


def contains_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir)
    probes = posts.filter(F.col("user") == "gadgetlab").select("post_id", "text")
    others = posts.filter(F.col("user") != "gadgetlab")
    return ops.contains_key(probes, others).select("post_id", "contained")


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_keywords(_posts(spark, tables_dir), DEVICE_KEYWORDS).select("post_id", "user", "text")


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = ops.with_count(_posts(spark, tables_dir))
    return posts.filter((F.col("user") == "gadgetlab") & (F.col("retweets") >= 20))


def _merged_counted(spark, tables_dir):
    return ops.merge_feeds(ops.counted(_posts(spark, tables_dir)))


def top_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_post(_merged_counted(spark, tables_dir)).select("user", "text", "retweets")


def rank_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rank_posts(_merged_counted(spark, tables_dir)).select("rank", "user", "text", "retweets")


def trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trending(_posts(spark, tables_dir))


def length_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.length_budget(_posts(spark, tables_dir))


def write_json_posts_job(posts: DataFrame, folder: str) -> DataFrame:
    """Write counted posts as JSON Lines to ``folder`` and read them back."""
    write_json_posts(ops.with_count(posts), folder)
    return read_json_lines_posts(posts.sparkSession, folder)


def write_json_posts_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_json_posts_job(_posts(spark, tables_dir), scratch_path(spark, "posts-jsonl"))


_COUNT = "CAST(trunc(coalesce(retweets, retweet_count)) AS INTEGER)"
_KEYWORDS = " OR ".join(f"contains(text, '{k}')" for k in DEVICE_KEYWORDS)
_COUNTED = f"(SELECT post_id, \"user\", text, {_COUNT} AS retweets FROM posts)"
def _merged(src: str) -> str:
    return f"""(SELECT text, w.u AS "user", w.p AS post_id, w.r AS retweets FROM (
        SELECT text, arg_max({{'u': "user", 'p': post_id, 'r': retweets}}, ("user", -post_id)) AS w
        FROM {src} GROUP BY text))"""

DISTINCT_BY_KEY_SQL = f"""SELECT text, w.p AS post_id, w.u AS "user", w.r AS retweets FROM (
  SELECT text, arg_min({{'p': post_id, 'u': "user", 'r': retweets}}, post_id) AS w FROM {_COUNTED} GROUP BY text)"""
UNION_BY_KEY_SQL = "SELECT * FROM " + _merged(_COUNTED)
UPDATE_POST_SET_SQL = """WITH new AS (SELECT text, min("user") AS "user" FROM posts GROUP BY text),
feeds AS (SELECT "user", count(DISTINCT text) AS texts FROM posts GROUP BY "user"),
added AS (SELECT f."user", f.texts, (SELECT count(*) FROM new n WHERE n."user" = f."user") AS added FROM feeds f)
SELECT "user", added, texts - added AS replaced, CAST(sum(added) OVER (ORDER BY "user") AS BIGINT) AS size FROM added"""
REMOVE_BY_KEY_SQL = f"""SELECT * FROM ({DISTINCT_BY_KEY_SQL}) d
WHERE d.text NOT IN (SELECT text FROM posts WHERE "user" = 'techwire')"""
CONTAINS_KEY_SQL = """SELECT p.post_id, p.text IN (SELECT text FROM posts WHERE "user" <> 'gadgetlab') AS contained
FROM posts p WHERE p."user" = 'gadgetlab'"""
FILTER_KEYWORDS_SQL = f"SELECT post_id, \"user\", text FROM posts WHERE {_KEYWORDS}"
FILTER_ROWS_SQL = f"SELECT * FROM {_COUNTED} WHERE \"user\" = 'gadgetlab' AND retweets >= 20"
_MERGED_COUNTED = _merged(f"(SELECT * FROM {_COUNTED} WHERE retweets IS NOT NULL)")
RANK_POSTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY retweets DESC, text) AS INTEGER) AS rank, "user", text, retweets
FROM {_MERGED_COUNTED}"""
TOP_POST_SQL = f"SELECT \"user\", text, retweets FROM {_MERGED_COUNTED} ORDER BY retweets DESC, text LIMIT 1"
TRENDING_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY retweets DESC, text) AS INTEGER) AS rank, "user", text, retweets
FROM (SELECT text, w.u AS "user", w.r AS retweets FROM (
        SELECT text, arg_min({{'u': "user", 'r': retweets}}, post_id) AS w
        FROM {_COUNTED} WHERE retweets IS NOT NULL GROUP BY text)) WHERE {_KEYWORDS}"""
TRENDING_REPORT_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY retweets DESC, text) AS INTEGER) AS rank, "user", text, retweets
FROM {_MERGED_COUNTED} WHERE {_KEYWORDS}"""
LENGTH_BUDGET_SQL = """SELECT post_id, CAST(140 - length(text) AS INTEGER) AS remaining,
       CASE WHEN 140 - length(text) >= 15 THEN 'green' WHEN 140 - length(text) >= 0 THEN 'orange' ELSE 'red' END AS colour
FROM posts"""
WRITE_JSON_POSTS_SQL = f"SELECT \"user\", text, {_COUNT} AS retweets FROM posts"
READ_JSON_POSTS_SQL = f"""SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY post_id) - 1 AS INTEGER) AS pos,
       text, {_COUNT} AS retweets FROM posts"""
