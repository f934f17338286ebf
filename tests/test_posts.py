import json

import pytest

from tessera.operators import posts as ops
from tessera.plans import posts as jobs
from tessera.sources.posts_json import read_json_lines_posts, read_json_posts, read_json_posts_job, read_post_archive, write_json_posts

from .helpers import assert_same_rows, duck_rows, tables_dir

SCHEMA = "post_id long, user string, text string, retweets double, retweet_count double"


def _posts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_filter_rows_golden(spark):
    p = ops.with_count(_posts(spark, [(5, "north", "rain again", 3.0, None), (6, "south", "sun at last", None, 41.0),
                                      (8, "south", "wind", 3.9, None)]))
    assert [r.post_id for r in p.filter("user = 'north'").collect()] == [5]
    assert sorted(r.post_id for r in p.filter("retweets = 3").collect()) == [5, 8]


def test_union_right_wins(spark):
    left = ops.with_count(_posts(spark, [(1, "x", "same", 9.0, None)]))
    right = ops.with_count(_posts(spark, [(2, "y", "same", None, 1.0)]))
    got = [tuple(r) for r in ops.union_by_key(left, right).collect()]
    assert got == [("same", 2, "y", 1)]


def test_merge_later_feed_wins_and_first_within_feed(spark):
    rows = [(1, "a", "t", 5.0, None), (2, "b", "t", 1.0, None), (3, "b", "t", 7.0, None), (4, "a", "u", 2.9, None)]
    got = sorted(tuple(r) for r in ops.merge_feeds(ops.with_count(_posts(spark, rows))).collect())
    assert got == [("t", "b", 2, 1), ("u", "a", 4, 2)]


def test_keywords_are_case_sensitive_substrings(spark):
    rows = [(1, "a", "new studios", 1.0, None), (2, "a", "IPHONE", 1.0, None), (3, "a", "Androids", 1.0, None)]
    got = sorted(r.post_id for r in ops.filter_keywords(_posts(spark, rows), jobs.DEVICE_KEYWORDS).collect())
    assert got == [1, 3]


def test_length_budget_at_its_edges(spark):
    texts = ["", "é" * 124, "x" * 125, "x" * 126, "\n" * 139, "x" * 140, "x" * 141, "x" * 900, "\U0001F680" * 141]
    got = {r.post_id: (r.remaining, r.colour) for r in ops.length_budget(
        _posts(spark, [(i, "u", t, 1.0, None) for i, t in enumerate(texts)])).collect()}
    colour = lambda n: "red" if n < 0 else "orange" if n < 15 else "green"
    assert [got[i] for i in range(len(texts))] == [(140 - len(t), colour(140 - len(t))) for t in texts]


def test_rank_is_distributed_and_dense(spark):
    rows = [(i, "u", f"t{i:03d}", float(i % 7), None) for i in range(200)]
    ranked = ops.rank_posts(ops.with_count(_posts(spark, rows)).repartition(5)).collect()
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 201))
    assert [(r.retweets, r.text) for r in ordered] == sorted(((r.retweets, r.text) for r in ranked),
                                                              key=lambda t: (-t[0], t[1]))


def test_json_feed_reader(spark, tmp_path):
    folder = tmp_path / "user=feedA"
    folder.mkdir()
    (folder / "part.txt").write_text(json.dumps([{"text": "héllo \U0001F600", "retweets": 51.7},
                                                 {"text": "b", "retweet_count": 3.0}, {"text": "c"}]))
    got = [tuple(r) for r in read_json_posts(spark, str(tmp_path)).orderBy("pos").collect()]
    assert got == [("feedA", 0, "héllo \U0001F600", 51), ("feedA", 1, "b", 3), ("feedA", 2, "c", None)]


def test_posts_without_a_count_are_reported(spark, tmp_path, caplog):
    (tmp_path / "north.json").write_text('[{"text": "a"}, {"text": "b", "retweets": 0.0}, {"text": "c", "retweets": null}]')
    (tmp_path / "south.json").write_text('[{"text": "a", "retweet_count": 2.0}]')
    with caplog.at_level("INFO", "tessera"):
        assert read_json_posts_job(spark, str(tmp_path)).result.count() == 4
    assert "'posts_without_count': {'north': 2}" in caplog.text


def test_archive_of_all_feeds(spark, tmp_path):
    (tmp_path / "all.json").write_text(json.dumps([{"user": "b", "text": "x, [y]", "retweets": -3.9}, {"text": "\n", "retweet_count": 3.0, "user": "a"}, {"user": "b"}]))
    got = sorted(tuple(r) for r in read_post_archive(spark, str(tmp_path)).collect())
    assert got == [(0, "b", "x, [y]", -3), (1, "a", "\n", 3), (2, "b", None, None)]


def test_positions_go_on_in_a_feeds_next_document(spark, tmp_path):
    for user, number, texts in [("a", 2, "cd"), ("a", 10, "e"), ("a", 0, "ab"), ("b", 2, "xy")]:
        folder = tmp_path / f"user={user}" / f"document={number}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text(json.dumps([{"text": t, "retweets": 1.0} for t in texts]))
    got = sorted((r.user, r.pos, r.text) for r in read_json_posts(spark, str(tmp_path)).collect())
    assert got == [("a", k, t) for k, t in enumerate("abcde")] + [("b", 0, "x"), ("b", 1, "y")]


def test_malformed_feed_is_an_error(spark, tmp_path):
    # made-up feed that is cut off in the middle of a post
    (tmp_path / "feed.json").write_text('[{"text": "whole", "retweets": 1}, {"text": "cut')
    with pytest.raises(Exception, match="(?i)complete JSON array"):
        read_json_posts(spark, str(tmp_path)).collect()


def test_json_lines_round_trip(spark, tmp_path):
    # made-up posts with quotes, backslashes and control characters for the escaping test
    rows = [(1, "a", 'say "hi" \\ \n\t', 2.0, None), (2, "b", "plain", None, None)]
    write_json_posts(ops.with_count(_posts(spark, rows)), str(tmp_path / "out"))
    for f in (tmp_path / "out").glob("*.json"):
        for line in f.read_text().splitlines():
            assert isinstance(json.loads(line), dict)
    back = sorted(tuple(r) for r in read_json_lines_posts(spark, str(tmp_path / "out")).collect())
    assert back == [("a", 'say "hi" \\ \n\t', 2), ("b", "plain", None)]


@pytest.mark.parametrize("name", ["distinct_by_key", "union_by_key", "remove_by_key", "contains_key",
                                  "filter_keywords", "filter_rows", "top_post", "rank_posts", "trending",
                                  "length_budget", "update_post_set"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder))


def test_write_json_round_trip_table(spark):
    folder = tables_dir("sf0.01")
    got = jobs.write_json_posts_round_trip(spark, folder).collect()
    assert_same_rows(got, duck_rows(jobs.WRITE_JSON_POSTS_SQL, folder))


def test_trending_report_job_on_table(spark):
    folder = tables_dir("sf0.01")
    from pyspark.sql import functions as F, Window
    p = spark.read.parquet(f"{folder}/posts.parquet")
    feeds = ops.with_count(p).select("user", F.col("post_id").alias("pos"), "text", "retweets")
    got = jobs.trending_report_job(feeds).result.collect()
    assert_same_rows(got, duck_rows(jobs.TRENDING_REPORT_SQL, folder))


def test_stored_set_holds_the_merged_feeds(spark, tmp_path):
    folder = tables_dir("odd")
    posts = ops.with_count(spark.read.parquet(f"{folder}/posts.parquet"))
    for _ in range(2):
        _, stored = jobs.update_post_set_job(posts, str(tmp_path / "set"))
        assert_same_rows(stored.select("text", "user", "post_id", "retweets").collect(), duck_rows(jobs.UNION_BY_KEY_SQL, folder))
