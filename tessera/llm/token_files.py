"""Token files: the ids of all documents one after the other, with compact document boundaries.

A file is a run of segments in ascending order of doc_id, and files, in the order
of the numbers in their names, go on where the one before ended.  A segment has a header
of eight little-endian 64-bit numbers (mark, documents, documents without an
id, token ids, smallest doc_id, bytes per token id, bytes of the boundaries,
bytes of the doc_ids), then the boundaries and the doc_ids in Elias-Fano form,
then the token ids, and the line ``TRAILER``.

The Elias-Fano form keeps n ascending numbers up to u in about
n * (2 + log2(u / n)) bits: low halves packed, high halves in unary.  The place
of every 256th number in the unary part makes ``select`` a short scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .textbatch import bounded_slices
from .wordcache import WordEncoder, words_stand_alone

MARK = 0x31474553_4B4F54  # "TOKSEG1"
TRAILER = "END OF SEGMENT\n"
SEGMENT_IDS = 1 << 20  #: token ids after which a segment ends
SLICE_BYTES = 2 << 20  #: text that is encoded at a time
FILE_SEGMENTS = 100    #: segments in a file at most, since a file is read as one row
SAMPLE = 256           #: numbers between two samples of the unary part

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


@dataclass
class EliasFano:
    """Ascending numbers from 0 on; ``high`` and ``low`` are packed bits."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        last = int(values[-1]) if len(values) else 0
        low_bits = max(0, ((last + 1) // max(1, len(values))).bit_length() - 1)
        place = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros((last >> low_bits) + len(values) + 1, np.uint8)
        high[place] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        return cls(len(values), low_bits, np.packbits(low.ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), place[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        sizes = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<i8")
        return b"".join(a.tobytes() for a in (sizes, self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: memoryview) -> EliasFano:
        count, low_bits, low, high = map(int, np.frombuffer(data[:32], "<i8"))
        parts = np.frombuffer(data[32:], np.uint8)
        return cls(count, low_bits, parts[:low], parts[low:low + high], np.frombuffer(data[32 + low + high:], "<u4"))

    def select(self, k: int, n: int = 1) -> np.ndarray:
        """The ``n`` numbers from place ``k`` on; only what lies between the samples around them is unpacked."""
        sample, end = k // SAMPLE, (k + n - 1) // SAMPLE + 1
        bit = int(self.samples[sample])
        last = int(self.samples[end]) if end < len(self.samples) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[bit // 8:last // 8 + 1], bitorder="little")) + bit // 8 * 8
        ones = ones[np.searchsorted(ones, bit) + k % SAMPLE:][:n]
        begin, size = k * self.low_bits, n * self.low_bits
        packed = np.unpackbits(self.low[begin // 8:(begin + size + 7) // 8], bitorder="little")[begin % 8:begin % 8 + size]
        low = (packed.reshape(n, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (ones - k - np.arange(n)).astype(np.uint64) << np.uint64(self.low_bits) | low


def pack_segment(doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, width: int) -> bytes:
    """One segment; ``doc_ids`` ascend with nulls first, ``first`` has each document's start and the end."""
    known = doc_ids.drop_null().to_numpy().astype(np.int64)
    smallest = int(known[0]) if len(known) else 0
    starts, names = EliasFano.of(first).to_bytes(), EliasFano.of(known.view(np.uint64) - np.uint64(smallest % 2**64)).to_bytes()
    header = np.array([MARK, len(doc_ids), doc_ids.null_count, len(ids), smallest, width, len(starts), len(names)], "<i8")
    return b"".join([header.tobytes(), starts, names, ids.astype(f"<u{width}").tobytes()])


def segments(content: memoryview) -> Iterator[tuple[np.ndarray, memoryview]]:
    """Header and body of each segment of a file."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content[at:at + 64], "<i8")
        if header[0] != MARK:
            raise ValueError(f"no segment of token ids at byte {at}")
        end = at + 64 + int(header[3] * header[5] + header[6] + header[7])
        if bytes(content[end:end + len(TRAILER)]) != TRAILER.encode():
            raise ValueError(f"the segment at byte {at} is cut off")
        yield header, content[at + 64:end]
        at = end + len(TRAILER)


def segment_documents(header: np.ndarray, body: memoryview) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The documents of a segment, ``SAMPLE`` at a time: doc_ids, 32-bit token ids, and each document's start with the end."""
    _, count, unnamed, _, smallest, width, starts, names = map(int, header)
    edges, known = EliasFano.from_bytes(body[:starts]), EliasFano.from_bytes(body[starts:starts + names])
    ids = np.frombuffer(body[starts + names:], f"<u{width}")
    for k in range(0, count, SAMPLE):
        n = min(SAMPLE, count - k)
        nulls = min(max(unnamed - k, 0), n)
        named = (known.select(k + nulls - unnamed, n - nulls) + np.uint64(smallest % 2**64)).view(np.int64) if nulls < n else np.zeros(0, np.int64)
        first = edges.select(k, n + 1).astype(np.int64)
        yield pa.concat_arrays([pa.nulls(nulls, pa.int64()), pa.array(named)]), ids[first[0]:first[-1]].astype("<u4"), first


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str):
    """A function from an array of texts to all their ids and the place where each text's ids begin."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = encode([t or "" for t in texts.to_pylist()])
        return ids, np.r_[0, np.cumsum(sizes)]

    return WordEncoder(encode, tokenizer_json) if words_stand_alone(tokenizer_json) else whole


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode all texts and write them to the new folder ``path``, in ascending order of doc_id.

    Each document's ids are followed by ``end_id``, so a null or empty text is
    ``end_id`` alone.  Rows with a null doc_id come first; rows with the same
    doc_id are all kept, in the order of their texts.  Further columns are
    ignored, and an empty table makes a folder without segments.
    """
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting, size = text_encoder(shared.value), [], 0

        def segment() -> pa.RecordBatch:
            names, ids, counts = (list(x) for x in zip(*waiting))
            first = np.r_[0, np.cumsum(np.concatenate(counts))]
            return pa.RecordBatch.from_arrays([pa.array([pack_segment(pa.concat_arrays(names), np.concatenate(ids), first, width)], pa.binary())], ["value"])

        for rows in bounded_slices(batches, limit=SLICE_BYTES):
            ids, first = encode(rows.column("text"))
            waiting.append((rows.column("doc_id"), np.insert(ids, first[1:], end_id), np.diff(first) + 1))
            size += len(ids) + len(rows)
            if size >= SEGMENT_IDS:
                yield segment()
                waiting, size = [], 0
        if waiting:
            yield segment()

    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(order[0]).sortWithinPartitions(*order)
    # the text writer passes bytes on as they are and ends each row with the trailer
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("lineSep", TRAILER).option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def file_place(path: str) -> list[int]:
    """Where a file belongs: by the number of the task that wrote it, then by its number among that task's files."""
    return [int(n) for n in re.search(r"part-(\d+)-.*-c(\d+)[^/]*$", path).groups()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are its own,
    as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [sum(int(h[3]) for h, _ in segments(memoryview(c.as_buffer()))) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(counts, pa.int64())], ["path", "ids"])

    # one number for each file, of which the driver holds a list anyway
    counts = {r.path: r.ids for r in files.mapInArrow(sizes, "path string, ids long").collect()}
    starts, before = {}, 0
    for name in sorted(counts, key=file_place):
        starts[name], before = before, before + counts[name]
    shared = spark.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                start = shared.value[name.as_py()]
                for header, body in segments(memoryview(content.as_buffer())):
                    for doc_ids, ids, first in segment_documents(header, body):
                        binary = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer((4 * (first - first[0])).astype(np.int32)), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + first[:-1]), binary], names=DOCUMENT.names)
                    start += int(header[3])

    return files.mapInArrow(run, DOCUMENT)
