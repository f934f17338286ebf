import json
import random

import pytest

from tessera.plans.posts import trending_report_job
from tessera.sources.json_array import read_json_arrays
from tessera.sources.posts_json import read_json_posts, read_json_posts_job


@pytest.fixture
def small_ranges(spark):
    """Let Spark cut files into ranges of 100 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def random_value(rng, depth=0):
    """A made-up JSON value with all that could mislead a reader that looks for commas, quotes and brackets."""
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind > 4:
        return {rng.choice(["a", "b,", "c]", 'd"']): random_value(rng, depth + 1) for _ in range(rng.randrange(4))}
    if kind == 4:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if kind == 3:
        return rng.choice([None, True, -1.5e9, 7])
    return "".join(rng.choice([",", '"', "\\", "]", "}", "[{", "é", "\n", "word ", "\U0001F680"]) for _ in range(rng.randrange(12)))


@pytest.mark.parametrize("indent, separators, ascii_only", [(None, (",", ":"), True), (2, None, False), (None, (" ,\r\n", " : "), False)])
def test_elements_of_long_arrays(spark, small_ranges, tmp_path, indent, separators, ascii_only):
    rng = random.Random(6)
    arrays = {name: [random_value(rng) for _ in range(n)] for name, n in [("x", 150), ("y", 60), ("z", 1), ("none", 0)]}
    arrays["y"][30] = ["one long element, " * 40]
    for name, values in arrays.items():
        folder = tmp_path / f"feed={name}"
        folder.mkdir()
        (folder / "a.json").write_text(" " + json.dumps(values, indent=indent, separators=separators, ensure_ascii=ascii_only) + "\n", encoding="utf-8")
    found = read_json_arrays(spark, str(tmp_path))
    assert found.columns == ["feed", "file", "pos", "element"]
    got = {(r.feed, r.pos): json.loads(r.element) for r in found.collect()}
    assert got == {(name, k): value for name, values in arrays.items() for k, value in enumerate(values)}
    assert found.count() == len(got)


@pytest.mark.parametrize("text", ["", "{}", "[1, 2", "[1, 2]]", '["open]', "[1,,2]", "[,1]", "[1,]", "[1] [2]", "[1], [2]", '[{"a": 1} {"a": 2}]', "x[1]", "[1]x", "1, 2"])
def test_incomplete_arrays_are_errors(spark, tmp_path, text):
    # made-up documents that are cut off or malformed
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match="(?i)complete JSON array|malformed"):
        read_json_arrays(spark, str(tmp_path)).collect()


def test_parts_of_an_element_are_not_parsed_alone(spark, small_ranges, tmp_path):
    # made-up posts, one in three without a count; a filter on parsed values may be run where elements are still in parts
    posts = [{"text": f"post, {k}"} | ({"retweets": k + 0.5} if k % 3 else {}) for k in range(90)]
    (tmp_path / "news.json").write_text(json.dumps(posts))
    read = read_json_posts_job(spark, str(tmp_path))
    assert read.report == {"posts_without_count": {"news": 30}}
    assert read.result.where("retweets >= 0").count() == 60


def test_report_over_feeds_in_ranges(spark, small_ranges, tmp_path):
    # made-up posts, one in three without a count
    posts = [{"text": f"ios, {k}"} | ({"retweet_count": k + 0.5} if k % 3 else {}) for k in range(60)]
    (tmp_path / "news.json").write_text(json.dumps(posts))
    report = trending_report_job(read_json_posts(spark, str(tmp_path)))
    assert report.report == {"posts_without_count": 20}
    assert [tuple(r) for r in report.result.orderBy("rank").collect()] == [(i + 1, "news", f"ios, {k}", k) for i, k in enumerate(k for k in range(59, -1, -1) if k % 3)]


def test_ranges_may_change_after_the_first_pass(spark, small_ranges, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"a": k} for k in range(200)]))
    found = read_json_arrays(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "130")
    assert [json.loads(r.element) for r in found.orderBy("pos").collect()] == [{"a": k} for k in range(200)]
