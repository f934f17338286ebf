import random
from itertools import combinations

from tessera.operators import posting_lists as ops
from tessera.plans import terms as jobs

from .helpers import assert_same_rows, duck_rows, tables_dir


def _articles(spark, rows):
    return spark.createDataFrame(rows, "line_no long, text string")


def test_searches_equal_a_scan_across_blocks(spark, tmp_path):
    rng, tokens = random.Random(5), ["a", "b", "c", "d", "a,", "A", ""]
    lines = [-3, 0, 7, *rng.sample(range(4 * ops.BLOCK), 300)]
    rows = [(n, " ".join(rng.choices(tokens, [40, 20, 5, 1, 9, 9, 1], k=rng.randrange(1, 8)))) for n in set(lines)] + [(-1, None)]
    searches = [s for k in (1, 2, 3, 4) for s in combinations("abcd", k)] + [("b", "a", "b"), ("a", "missing"), ("", "a"), ()]
    ops.write_index(_articles(spark, rows), str(tmp_path / "index"))
    got = ops.search_all(spark.read.parquet(str(tmp_path / "index")), searches).collect()
    want = {(tuple(sorted(set(s))), n) for s in searches if s for n, text in rows if text is not None and set(s) <= set(text.split(" "))}
    assert sorted((tuple(r.terms), r.line_no) for r in got) == sorted(want)


def test_index_rows_are_bounded(spark):
    rows = spark.range(3 * ops.BLOCK).selectExpr("id as line_no", "'x y x' as text")
    index = ops.build_index(rows).collect()
    assert sorted((r.term, r.block, r.first, r.last, r.n) for r in index) == [(t, b, 0, ops.BLOCK - 1, ops.BLOCK) for t in "xy" for b in range(3)]


def test_no_articles(spark):
    assert ops.search_all(ops.build_index(_articles(spark, [])), [("a", "b")]).collect() == []


def test_language_searches_match_sql(spark):
    folder = tables_dir("sf0.01")
    assert_same_rows(jobs.search_articles(spark, folder).collect(), duck_rows(jobs.SEARCH_ARTICLES_SQL, folder))
