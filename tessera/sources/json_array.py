"""JSON arrays of any length, read in parallel.

Spark cuts a file into byte ranges and these at commas, also those within strings
and objects.  What a piece means depends on all text before it: whether a string is
open, and how many brackets are.  So each range is first summed up for both cases;
the driver adds the sums, one for each range, and then every task knows where it
starts and puts the pieces of each element together again.  Only elements that may
cross the edge of a range are joined by a shuffle, so no task holds a whole document.

Where Spark cuts depends on the session's settings and on the cores that it has at the
time.  So the pieces are kept on disk until both passes are over, and the elements are
written to a scratch folder; what is read from there no longer depends on any range.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import stored

ROWS_AT_ONCE = 1000

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_NO_COMMA = re.compile(r"[}\]]\s*[^\s}\]]")  # something else than the end of an outer value behind an inner one


def _outside(piece: str, in_string: bool) -> tuple[str, bool]:
    """A piece without its strings, and whether one is open at its end."""
    parts = _ESCAPED.sub("", piece).split('"')
    return '""'.join(parts[in_string::2]), in_string ^ (len(parts) % 2 == 0)


def _deeper(outside: str) -> int:
    return outside.count("[") + outside.count("{") - outside.count("]") - outside.count("}")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    """The pieces of each byte range, as a task gets them one after the other."""
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: (row["_file"], row["_range"]))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each range adds if it starts outside a string, and if it starts inside one.

    That is whether a string is open at its end, by how many brackets it is deeper
    there, and how many pieces start at each depth outside strings.
    """
    for (file, begin), pieces in _ranges(batches):
        states = [[False, 0, Counter()], [True, 0, Counter()]]
        for row in pieces:
            for state in states:
                if not state[0]:
                    state[2][state[1]] += 1
                outside, state[0] = _outside(row["value"], state[0])
                state[1] += _deeper(outside)
        sums = [{"open": is_open, "deeper": deeper, "starts": list(starts.items())} for is_open, deeper, starts in states]
        kind = pa.struct([("open", pa.bool_()), ("deeper", pa.int64()), ("starts", pa.map_(pa.int64(), pa.int64()))])
        yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([begin]), pa.array([sums], pa.list_(kind))], ["file", "begin", "sums"])


def _starts(sums: list) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """For each range whether a string is open at its start, how deep it is, and the number of the element that it starts in."""
    starts = {}
    for file, ranges in groupby(sorted(sums, key=lambda r: (r["file"], r["begin"])), lambda r: r["file"]):
        in_string, depth, pos, outer = False, 0, 0, 0
        for r in ranges:
            starts[file, r["begin"]] = in_string, depth, pos
            state = r["sums"][in_string]
            pos += state["starts"].get(1 - depth, 0)
            outer += state["starts"].get(-depth, 0)
            in_string, depth = state["open"], depth + state["deeper"]
        if in_string or depth or outer != 1:
            raise ValueError(f"{file} is not one complete JSON array")
    return starts


def _found(row: dict, pos: int, part: int | None, text: str) -> dict:
    """An element, or a part of one.  Only whole ones are in ``element``, as Spark may parse that column before it sets parts aside."""
    return row | {"pos": pos, "part": part, "element": text if part is None else None, "piece": None if part is None else text}


def _elements(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], tuple[bool, int, int]]) -> Iterator[dict]:
    """Rows with ``pos`` and ``element``; one that may go on in another range has its range as ``part`` and its text as ``piece``."""
    for key, pieces in _ranges(batches):
        in_string, depth, pos = starts[key]
        text, begun, row = [], False, {}
        for row in pieces:
            piece = row["value"]
            if not in_string and depth <= 1:    # the comma before this piece parts two elements
                if text:
                    yield _found(row, pos, None if begun else key[1], ",".join(text))
                text, begun, pos = [], True, pos + depth
            opens = not in_string and depth == 0
            outside, in_string = _outside(piece, in_string)
            depth += _deeper(outside)
            if opens:
                piece = piece.lstrip("\ufeff \t\r\n")
            if depth == 0:
                piece = piece.rstrip(" \t\r\n")
            if _NO_COMMA.search(outside) or opens and piece[:1] != "[" or depth == 0 and piece[-1:] != "]":
                raise ValueError(f"{key[0]} is not one complete JSON array: element {pos} is malformed")
            text.append(piece[opens:len(piece) - (depth == 0)])
        if text and not (depth == 0 and pos == 0 and not "".join(text).strip()):    # but for an empty array
            yield _found(row, pos, None if begun and depth == 0 else key[1], ",".join(text))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Every element of the JSON arrays under ``path``, each file being one array.

    Returns the folders' partition columns, ``file``, ``pos`` (place in the array,
    from 0) and ``element``, its text.  White space and the order of fields make no
    difference, and an empty array gives no row.  A file that isn't one complete
    array is an error; what is inside an element is checked when it is parsed.
    """
    pieces = spark.read.option("lineSep", ",").text(path)
    folders = [c for c in pieces.columns if c != "value"]
    files = pieces.inputFiles()
    pieces = pieces.select(*folders, "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_range"))
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([*(first.schema.field(c) for c in [*folders, "_file"]), ("pos", pa.int64()), ("part", pa.int64()), ("element", pa.string()), ("piece", pa.string())])
        for rows in batched(_elements((b for group in ([first], batches) for b in group), shared.value), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in rows], schema)

    schema = T.StructType([pieces.schema[c] for c in [*folders, "_file"]]).add("pos", "long").add("part", "long").add("element", "string").add("piece", "string")
    kind = "array<struct<open: boolean, deeper: long, starts: map<long, long>>>"
    pieces.persist(StorageLevel.DISK_ONLY)
    try:
        starts = _starts(pieces.select("value", "_file", "_range").mapInArrow(_sums, f"file string, begin long, sums {kind}").collect())
        if len({file for file, _ in starts}) < len(files):
            raise ValueError(f"a file under {path} is not one complete JSON array: it is empty")
        shared = spark.sparkContext.broadcast(starts)
        found = stored(pieces.mapInArrow(run, schema).withColumnRenamed("_file", "file"), "json-elements")
    finally:
        pieces.unpersist()
    keys = [*folders, "file", "pos"]
    parts = found.where("part is not null").groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("part", "piece")))["piece"].alias("parts"))
    elements = found.where("part is null").select(*keys, "element").unionByName(parts.select(*keys, F.array_join("parts", ",").alias("element")))
    blank = F.raise_error(F.concat(F.lit("malformed JSON array, nothing stands for an element: "), "file")).cast("string")
    return elements.withColumn("element", F.when(F.trim(F.translate("element", "\t\r\n", "   ")) == "", blank).otherwise(F.col("element")))
