import random

from tessera.sources.postings import POSTING_SCHEMA
from tessera.streaming.scores import read_language_scores, read_score_changes, run_language_scores

# made-up postings: type, id, accepted answer, question answered, score, tag
QUESTIONS = [(1, i, None, None, 0, tag) for i, tag in enumerate(["Java", "Java", "java", " PHP", "PHP", None, "C++", "Perl"])]
ANSWERS = [(2, 100 + i, None, q, score, None) for i, (q, score) in enumerate(
    [(0, 5), (0, 9), (0, -1), (1, -4), (2, 7), (3, 7), (4, 2), (5, 3), (6, 0), (77, 8), (None, 8)])]
WANT = [("C++", 1, 0, 0.0), ("Java", 2, 9, 4.5), ("PHP", 1, 2, 2.0)]


def _run(spark, folder, parts):
    source, checkpoint, output = (f"{folder}/{name}" for name in ("source", "checkpoint", "output"))
    for part in parts:
        spark.createDataFrame(part, POSTING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_language_scores(spark, source, checkpoint, output, files_per_batch=1)
    return output


def test_any_order_with_stops_gives_the_same_scores(spark, tmp_path):
    for seed in (1, 2):
        rows = random.Random(seed).sample([*QUESTIONS, *ANSWERS, *ANSWERS[:4], QUESTIONS[0]], len(QUESTIONS) + len(ANSWERS) + 5)
        output = _run(spark, tmp_path / str(seed), [rows[:9], rows[9:]])
        assert sorted(map(tuple, read_language_scores(spark, output).collect())) == WANT


def test_only_changed_languages_are_reported(spark, tmp_path):
    later = [(2, 200, None, 4, 6, None), (2, 201, None, 0, 3, None)]     # the second is no better than the best before
    output = _run(spark, tmp_path, [ANSWERS, QUESTIONS, later, later])
    changes = sorted(map(tuple, read_score_changes(spark, output).collect()))
    assert changes == [(1, *row) for row in WANT] + [(2, "PHP", 1, 6, 6.0)]


def test_questions_with_gaps_between_their_ids_share_state(spark, tmp_path):
    # made-up questions, each with an answer
    rows = [row for i in range(0, 16_000, 40) for row in ((1, i, None, None, 0, "Java"), (2, 100_000 + i, None, i, 3, None))]
    spark.createDataFrame(rows, POSTING_SCHEMA).write.parquet(str(tmp_path / "source"))
    query = run_language_scores(spark, *(str(tmp_path / name) for name in ("source", "checkpoint", "output")))
    assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) == 1
    assert [tuple(r) for r in read_language_scores(spark, str(tmp_path / "output")).collect()] == [("Java", 400, 1200, 3.0)]
