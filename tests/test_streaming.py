import random
from datetime import datetime, timedelta

import pytest

from tessera.sources.postings import parse_posting_lines
from tessera.streaming.drafts import (EDITS_SCHEMA, latest_length_status, read_length_status,
                                      run_latest_length_status)
from tessera.streaming.idle import draft_sessions, end_edits, run_close_idle_drafts


def _edits(spark, rows):
    return spark.createDataFrame([(k, s, t, None) for k, s, t in rows], EDITS_SCHEMA)


def test_late_and_repeated_edits(spark):
    rows = [(1, 1, "a"), (1, 3, "abc"), (1, 2, "ab"), (1, 3, "abc"), (2, 5, ""), (3, 7, "\U0001F600" * 141)]
    got = {r.key: tuple(r)[1:] for r in latest_length_status(_edits(spark, rows)).collect()}
    assert got == {1: (3, "abc", 137, "green"), 2: (5, "", 140, "green"), 3: (7, "\U0001F600" * 141, -1, "red")}


def test_stream_resumes_and_equals_batch(spark, tmp_path):
    rows = [(k % 5, i, "x" * (i % 160)) for i, k in enumerate(range(200))]
    rows += [(1, 3, "late text")]
    first, second = rows[:120], rows[120:]
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    _edits(spark, first).write.parquet(src)
    run_latest_length_status(spark, src, ck, out, files_per_batch=1)
    _edits(spark, second).write.mode("append").parquet(src)
    run_latest_length_status(spark, src, ck, out, files_per_batch=1)
    streamed = sorted(tuple(r) for r in read_length_status(spark, out).collect())
    batch = sorted(tuple(r) for r in latest_length_status(_edits(spark, rows)).collect())
    assert streamed == batch


def _timed_edits():
    """Made-up edits over two months, in order of arrival: one in five up to two days late, some repeated, gaps of exactly 7 days and just more."""
    rng, start = random.Random(4), datetime(2026, 3, 1)
    at = [start + timedelta(minutes=rng.randrange(60 * 24 * 60)) for _ in range(300)]
    edits = [(rng.randrange(12), t, t + timedelta(hours=rng.choice([0, 0, 0, 0, 47]))) for t in at]
    edits += [(99, t, t) for t in (start, start + timedelta(days=7), start + timedelta(days=14, microseconds=1))]
    rows = [(key, seq, "" if seq % 9 == 0 else f"draft {seq}", t, arrives) for seq, (key, t, arrives) in enumerate(sorted(edits, key=lambda e: e[1]))]
    return [r[:4] for r in sorted(rows + rng.sample(rows, 30), key=lambda r: r[4])]


def _plain_sessions(rows):
    out, open_drafts = [], {}
    for key, seq, text, at in sorted(set(rows), key=lambda r: (r[3], r[1])):
        last = open_drafts.get(key)
        if last and at - last[2] <= timedelta(days=7):
            open_drafts[key] = (key, last[1], at, last[3] + 1, *max((last[4], last[5]), (seq, text)))
        else:
            out += [last] if last else []
            open_drafts[key] = (key, at, at, 1, seq, text)
    return sorted([*out, *open_drafts.values()])


def test_idle_drafts_are_closed_once_while_the_stream_runs(spark, tmp_path):
    rows, (source, checkpoint, output) = _timed_edits(), (str(tmp_path / n) for n in ("source", "checkpoint", "output"))
    closed, held = [], []
    for part in (rows[:150], rows[150:], None):
        if part:
            spark.createDataFrame(part, EDITS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        else:
            end_edits(spark, source)
        query = run_close_idle_drafts(spark, source, checkpoint, output)
        closed.append(spark.read.parquet(output).count())
        held.append(sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]))
    want = _plain_sessions(rows)
    assert sorted(map(tuple, spark.read.parquet(output).collect())) == want
    assert sorted(map(tuple, draft_sessions(spark.createDataFrame(rows, EDITS_SCHEMA)).collect())) == want
    assert 0 < closed[0] < closed[1] < closed[2] == len(want)
    assert held[2] <= 2     # the last row itself


def test_posting_lines(spark):
    # made-up posting records, including a tag with a leading space
    lines = spark.createDataFrame([("1,10,,,3,Java",), ("2,11,,10,-2",), ("1,12,15,,0, Java",), ("1,13,,,0",)],
                                  "value string")
    got = sorted(tuple(r) for r in parse_posting_lines(lines).collect())
    assert got == [(1, 10, None, None, 3, "Java"), (1, 12, 15, None, 0, " Java"), (1, 13, None, None, 0, None),
                   (2, 11, None, 10, -2, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("line", ["1,10,,3", "1,x,,,3,Java", "1,10,,,3.5,Java", "1,10,,,99999999999,Java"])
def test_bad_posting_lines_fail(spark, line, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="posting line"):
            parse_posting_lines(spark.createDataFrame([(line,)], "value string")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
