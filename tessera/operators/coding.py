"""Minimum-redundancy (Huffman) codes fitted to a corpus, coded texts and their sizes.

The counts table has one row per distinct code point, so the tree is built on
the driver from that alphabet-sized table; the symbols of each code length then
travel to the tasks as one constant string and each article is sized in place, without a shuffle.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 64  #: texts that a task codes before it hands them on


def huffman_codes(weights: dict[str, int]) -> dict[str, str]:
    """Each symbol's bits in the Huffman tree of ``weights``, from the root down.

    The two trees merged next are the first by (weight, smallest symbol they
    contain), the first of them under bit 0; a lone symbol gets the code 0.
    """
    if len(weights) == 1:
        return dict.fromkeys(weights, "0")
    symbols = sorted(weights)
    above: list[tuple[int, str]] = [(-1, "")] * len(symbols)  # the parent of each node and the bit it lies under
    heap = [(weights[s], s, i) for i, s in enumerate(symbols)]
    heapq.heapify(heap)
    while len(heap) > 1:
        node = len(above)
        above.append((-1, ""))
        (w0, s0, n0), (w1, s1, n1) = heapq.heappop(heap), heapq.heappop(heap)
        above[n0], above[n1] = (node, "0"), (node, "1")
        heapq.heappush(heap, (w0 + w1, min(s0, s1), node))
    codes = [""] * len(above)
    for node in range(len(above) - 2, -1, -1):  # parents are created after their children
        parent, bit = above[node]
        codes[node] = codes[parent] + bit
    return {s: codes[i] for i, s in enumerate(symbols)}


def huffman_code_lengths(weights: dict[str, int]) -> dict[str, int]:
    """Depth of each symbol in the Huffman tree of ``weights``; a lone symbol gets length 1."""
    return {symbol: len(code) for symbol, code in huffman_codes(weights).items()}


def code_length_table(counts: DataFrame) -> dict[str, int]:
    """Collect the ``(symbol, n)`` alphabet and fit code lengths to it."""
    return huffman_code_lengths({r["symbol"]: int(r["n"]) for r in counts.collect()})


def coded_size(articles: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """``(line_no, n_chars, bits, bits_per_char)`` of each article under ``lengths``."""
    by_length: dict[int, list[str]] = {}
    for symbol, length in lengths.items():
        by_length.setdefault(length, []).append(symbol)
    # one pass for each code length, of which there are few however large the alphabet is
    coded = [F.lit(n) * (F.length("text") - F.length(F.translate("text", "".join(symbols), "")))
             for n, symbols in sorted(by_length.items())]
    bits = sum(coded, F.lit(0)).cast("long")
    sized = articles.select("line_no", F.length("text").cast("long").alias("n_chars"), bits.alias("bits"))
    return sized.withColumn("bits_per_char", F.when(F.col("n_chars") > 0,
                                                    F.col("bits") / F.col("n_chars")))


def pack_bits(bits: str) -> bytes:
    """A string of 0 and 1 as bytes, first bit highest, the last byte filled with zeros."""
    return np.packbits(np.frombuffer(bits.encode(), np.uint8) - ord("0")).tobytes()


def text_decoder(codes: dict[str, str]):
    """A function from ``(bytes, number of bits)`` to the text they stand for."""
    symbols = {code: symbol for symbol, code in codes.items()}
    # No code begins another, so the first alternative that fits is the right one.
    next_code = re.compile("|".join(sorted(symbols, key=len)))

    def decode(code: bytes, bits: int) -> str:
        digits = (np.unpackbits(np.frombuffer(code, np.uint8), count=bits) + ord("0")).tobytes().decode()
        return "".join(map(symbols.__getitem__, next_code.findall(digits))) if bits else ""

    return decode


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``TEXTS_AT_ONCE`` at a time."""
    return (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, len(batch), TEXTS_AT_ONCE))


def encoded(batches: Iterator[pa.RecordBatch], codes: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Batches of ``(line_no, text)`` as ``(line_no, bits, code)``; the digits of one text at a time are held."""
    table = str.maketrans(codes)
    for batch in _few(batches):
        sizes, packed = [], []
        for text in batch.column("text"):
            digits = text.as_py().translate(table)
            sizes.append(len(digits))
            packed.append(pack_bits(digits))
        yield pa.RecordBatch.from_arrays([batch.column("line_no"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["line_no", "bits", "code"])


def encode_texts(articles: DataFrame, codes: dict[str, str]) -> DataFrame:
    """``(line_no, bits, code)``: each text in ``codes``, which must have all its symbols."""
    texts = articles.select(F.col("line_no").cast("long"), "text")
    return texts.mapInArrow(lambda batches: encoded(batches, codes), "line_no long, bits long, code binary")


def decode_texts(coded: DataFrame, codes: dict[str, str]) -> DataFrame:
    """``(line_no, text)`` of articles written by ``encode_texts``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = text_decoder(codes)
        for batch in _few(batches):
            texts = [text_of(code.as_py(), bits.as_py()) for code, bits in zip(batch.column("code"), batch.column("bits"))]
            yield pa.RecordBatch.from_arrays([batch.column("line_no"), pa.array(texts, pa.string())], names=["line_no", "text"])

    return coded.select("line_no", "bits", "code").mapInArrow(decode, "line_no long, text string")
