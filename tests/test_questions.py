import pytest

from tessera.operators import clustering, sampling, sets, threads
from tessera.plans import kmeans, posting_sets, questions

from .helpers import assert_same_rows, duck_rows, tables_dir

SCHEMA = "posting_type int, id long, accepted_answer long, parent_id long, score int, tags string"


def _postings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_best_answer_score_floors_at_zero(spark):
    rows = [(1, 1, None, None, 0, "Java"), (2, 10, None, 1, -3, None), (2, 11, None, 1, -1, None),
            (1, 2, None, None, 0, "Scala"), (2, 12, None, 2, 4, None), (2, 13, None, 2, 9, None),
            (2, 13, None, 2, 9, None), (1, 3, None, None, 0, "PHP"), (2, 14, None, 99, 50, None),
            (2, 15, None, None, 70, None)]
    p = _postings(spark, rows)
    assert sorted((r.question_id, r.best_score) for r in threads.best_answer_score(p).collect()) == [(1, 0), (2, 9)]
    raw = {r.question_id: (r.n_answers, list(r.answer_ids), r.best_raw) for r in threads.group_answers(p).collect()}
    assert raw == {1: (2, [10, 11], -1), 2: (2, [12, 13], 9)}
    assert threads.orphan_answer_count(p) == 2


def test_category_vectors_exact_tags(spark):
    scored = spark.createDataFrame([(1, "Java", 3), (2, " Java", 4), (3, "java", 5), (4, None, 1), (5, "Scala", 7)],
                                   "question_id long, tags string, best_score int")
    got = sorted(tuple(r) for r in threads.category_vectors(scored).collect())
    assert got == [(1, 50000, 3), (5, 500000, 7)]
    assert threads.untagged_count(scored) == 3
    with pytest.raises(Exception):
        threads.category_vectors(scored, strict=True).collect()


def test_integer_mean_truncates_toward_zero():
    assert kmeans._trunc_div(-7, 2) == -3 and kmeans._trunc_div(7, 2) == 3


def test_cluster_profile_golden(spark):
    vec = spark.createDataFrame([(0, 1), (0, 2), (0, 5), (50000, 8)], "x int, y int")
    got = clustering.cluster_profile(vec, [(0, [0, 0])], ["A", "B"], 50000).collect()
    assert [tuple(r) for r in got] == [(0, "A", 75.0, 4, 3)]


def test_sample_exact_fails_when_short(spark):
    vec = spark.createDataFrame([(1, 0, 0)], "question_id long, x int, y int")
    with pytest.raises(ValueError):
        sampling.sample_exact(vec, 2)


def test_set_examples(spark):
    s = spark.createDataFrame([(1,), (2,)], "member long")
    t = spark.createDataFrame([(2,), (3,), (4,)], "member long")
    assert sorted(r.member for r in sets.set_difference(s, t).collect()) == [1]
    assert sorted(r.member for r in sets.set_difference(t, s).collect()) == [3, 4]
    assert sets.any_match(s, s.member > 1).first().result is True
    assert sets.any_match(s.filter("false"), s.member > 1).first().result is False
    assert sets.all_match(s.filter("false"), s.member > 1).first().result is True


def _lloyd_python(points, cents, max_rounds=120, eta=20):
    cents = [list(c) for c in cents]
    rounds = 0
    while True:
        rounds += 1
        sums = {}
        for x, y in points:
            best = min(range(len(cents)), key=lambda i: ((x - cents[i][0]) ** 2 + (y - cents[i][1]) ** 2, i))
            s = sums.setdefault(best, [0, 0, 0])
            s[0] += x; s[1] += y; s[2] += 1
        new = []
        for i, c in enumerate(cents):
            if i in sums:
                sx, sy, n = sums[i]
                new.append([kmeans._trunc_div(sx, n), kmeans._trunc_div(sy, n)])
            else:
                new.append(c)
        shift = sum((a - b) ** 2 for p, q in zip(cents, new) for a, b in zip(p, q))
        cents = new
        if shift < eta or rounds >= max_rounds:
            return cents, rounds


def test_kmeans_integer_matches_python(spark):
    folder = tables_dir("sf0.01")
    p = spark.read.parquet(f"{folder}/postings.parquet")
    vectors = questions.vectors_of(p)
    pts = [(r.x, r.y) for r in vectors.collect()]
    seeds = [(r.cluster, r.x, r.y) for r in questions.language_seeds(vectors).collect()]
    want, _ = _lloyd_python(pts, [(x, y) for _, x, y in sorted(seeds)])
    got = sorted(tuple(r) for r in questions.kmeans_integer(spark, folder).collect())
    assert got == [(i, c[0], c[1]) for i, c in enumerate(want)]


@pytest.mark.parametrize("module,name", [
    (questions, "group_answers"), (questions, "best_answer_score"), (questions, "category_vectors"),
    (questions, "sample_fraction"), (questions, "sample_exact"), (questions, "sample_per_group"),
    (questions, "cluster_profile"), (questions, "accepted_answers"), (posting_sets, "set_union"), (posting_sets, "set_intersect"),
    (posting_sets, "set_difference"), (posting_sets, "set_map"), (posting_sets, "all_match"),
    (posting_sets, "any_match")])
def test_against_duckdb(spark, module, name):
    folder = tables_dir("sf0.01")
    got = getattr(module, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(module, name.upper() + "_SQL"), folder))


def test_cluster_questions_jobs_run(spark):
    folder = tables_dir("sf0.01")
    full = questions.cluster_questions(spark, folder).collect()
    assert 0 < len(full) <= 45
    assert all(0 < r.percent <= 100 for r in full)
    sampled = questions.cluster_questions_sampled(spark, folder).collect()
    assert 0 < len(sampled) <= 45
    assert sum(r.size for r in sampled) == questions.vectors_of(
        sampling.sample_fraction(spark.read.parquet(f"{folder}/postings.parquet")), spread=1).count()
