import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from tessera.llm import warc

PAGES = "page_id long, url string, html string, refers_to string"
LONG = "<p>ü</p>\r\n\r\n" * 900
ROWS = [(3, "http://a/", LONG, "x"), (1, "http://b/ c", LONG, None), (2, None, LONG, None), (4, "u", "short", None), (5, "u", "short", None),
        (6, "u", None, None), (7, "u", "", None), (8, "u", "ü" * 49, None), (9, "u", "ü" * 49, None), (10, "u", "ü" * 50, None), (11, "u", "ü" * 50, None),
        (12, "u", "\x00WARC/1.1\r\n" * 40, None), (13, "u", "only one " * 30, None), (13, "u", "only one " * 30, None), (None, "u", LONG, None)]


def expected():
    out = []
    for page_id, _, html, _ in ROWS:
        payload = (html or "").encode()
        ids = [r[0] for r in ROWS if (r[2] or "") == (html or "") and r[0] is not None]
        refers_to = min(ids) if len(payload) >= 100 and min(ids) != page_id else None
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    return sorted(out, key=repr)


def test_round_trip_with_segments(spark, tmp_path):
    path = str(tmp_path / "w")
    warc.write_archives(spark.createDataFrame(ROWS, PAGES), path, segment_bytes=1000)
    rows = warc.read_archives(spark, path).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows], key=repr) == expected()
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in rows if r.record_type == "response")
    assert {r.page_id: r.url for r in rows}[1] == "http://b/%20c" and {r.page_id: r.url for r in rows}[2] is None


def test_archives_are_plain_gzip(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(ROWS[3:4], PAGES), str(tmp_path / "w"))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w").glob("part-*"))
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n5\r\nshort\r\n0\r\n\r\n\r\n\r\n")


def test_missing_segment_is_an_error(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(ROWS[:1], PAGES), str(tmp_path / "w"), segment_bytes=1000)
    part = next(p for p in (tmp_path / "w").glob("part-*") if p.stat().st_size)
    records = [warc.gzip_member(warc.record({k: v for k, v in f.items() if k != "content-length"}, block)) for f, block in warc.read_records(part.read_bytes())]
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "part-0").write_bytes(b"".join(records[:3] + records[4:]))
    with pytest.raises(PySparkException, match="segments are missing"):
        warc.read_archives(spark, str(tmp_path / "cut")).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).collect() == []


def test_chunk_extensions_and_cut_off_chunks():
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
