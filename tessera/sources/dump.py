"""Article dump lines: ``<page> <title>`` + title + ``</title><text>`` + text + ``</text>  </page>``.

The wrapper widths are parameters: 14 leading and 16 trailing characters by
default, counted in code points.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "</title><text>"
HEAD_CHARS = 14
TAIL_CHARS = 16


class DumpParse(NamedTuple):
    articles: DataFrame   # line_no, title, text
    rejected: DataFrame   # line_no, line: lines without the marker


def parse_dump_lines(lines: DataFrame, drop_bad: bool = False, head_chars: int = HEAD_CHARS,
                     tail_chars: int = TAIL_CHARS) -> DumpParse:
    """Split each ``line`` into ``title`` and ``text`` at the first marker.

    By default a line without the marker fails the job when it is read; with
    ``drop_bad=True`` such lines are left out of ``articles`` and handed over in
    ``rejected`` with their ``line_no``.
    """
    mark = len(MARKER)
    found = lines.withColumn("_at", F.instr("line", MARKER))
    if drop_bad:
        good = found.filter(F.col("_at") > 0)
    else:
        good = found.filter(F.when(F.col("_at") > 0, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("dump line without title/text marker: line_no "),
                                   F.col("line_no").cast("string")))))
    title = F.expr(f"substring(line, {head_chars + 1}, greatest(_at - {head_chars + 1}, 0))")
    text = F.expr(f"substring(line, _at + {mark}, greatest(length(line) - _at - {mark + tail_chars - 1}, 0))")
    articles = good.select("line_no", title.alias("title"), text.alias("text"))
    rejected = lines.filter(F.instr("line", MARKER) == 0).select("line_no", "line")
    return DumpParse(articles, rejected)


def read_dump_text(spark: SparkSession, path: str, drop_bad: bool = False) -> DumpParse:
    """Read dump text files (one article per line) and parse them.

    ``line_no`` is a unique id that increases in file order but is not
    consecutive; for exact dump positions keep a numbered table instead.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return parse_dump_lines(raw, drop_bad=drop_bad)
