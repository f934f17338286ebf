"""Find and remove training documents that contain benchmark passages.

The documents are cut into shards, and each shard gets a suffix array over its
words.  Every suffix of every benchmark item is looked up there by binary
search, which gives its longest verbatim match in the shard and, where that
covers a whole window, all places where the window occurs.  Words that no
benchmark item uses end a match, so only runs of known words are sorted.

Texts are lower-cased (A-Z) and cut into runs of letters, digits and non-ASCII
characters.  A window is ``width`` consecutive words of an item; an item with
fewer words is one window, an item without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import checkpoint_base
from .textbatch import ALPHANUMERIC, bounded_slices, expand, split_words

WIDTH = 10                  #: words in a window
BLOCK_BYTES = 32 << 20      #: benchmark text that is sent to the executors at a time

MATCHES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("longest", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass
class Benchmark:
    """Suffixes of benchmark items, as codes of their words; 0 ends an item."""

    vocabulary: pa.Array
    codes: np.ndarray
    start: np.ndarray   # where each suffix that opens a window begins
    depth: np.ndarray   # words in that window
    order: np.ndarray   # suffix array of codes
    item: np.ndarray    # row in ids of each suffix in start
    ids: list[str]

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]], width: int) -> Benchmark:
        words = split_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC, lower=True)
        found, vocabulary = words.encode()
        item = np.repeat(np.arange(len(rows)), np.diff(words.first))
        at = np.arange(len(words)) + item
        codes = np.zeros(len(words) + len(rows) + 1, np.int32)
        codes[at] = found + 1
        length = np.diff(words.first)[item]
        left = words.first[1:][item] - np.arange(len(words))
        opens = left >= np.minimum(length, width)
        order = suffix_array(codes, run_lengths(codes))
        return cls(vocabulary, codes, at[opens], np.minimum(length, width)[opens], order[codes[order] > 0], item[opens],
                   ["" if i is None else str(i) for i, _ in rows])


def run_lengths(codes: np.ndarray) -> np.ndarray:
    """For each place the number of words up to the next 0; the last code must be 0."""
    zeros = np.flatnonzero(codes == 0)
    places = np.arange(len(codes))
    return zeros[np.searchsorted(zeros, places)] - places


def suffix_array(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places of ``codes`` in the order of the words from there to the next 0, by prefix doubling."""
    rank, distinct, step = codes.astype(np.int64), 0, 1
    while True:
        ahead = np.zeros_like(rank)
        inside = np.flatnonzero(left > step)
        ahead[inside] = rank[inside + step]
        values, rank = np.unique(rank * (rank.max(initial=0) + 1) + ahead, return_inverse=True)
        if len(values) == distinct or step >= left.max(initial=0):
            return np.argsort(rank, kind="stable")
        distinct, step = len(values), step * 2


def matched(text: np.ndarray, at: np.ndarray, query: np.ndarray, start: np.ndarray,
            depth: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Words in common from ``text[at]`` and ``query[start]`` on, ``depth`` at most; ``known`` of them are."""
    length, live = known.copy(), np.arange(len(at))
    while len(live):
        n = length[live]
        word = query[start[live] + n]
        live = live[(n < depth[live]) & (word != 0) & (word == text[at[live] + n])]
        length[live] += 1
    return length


def bisect(text: np.ndarray, order: np.ndarray, query: np.ndarray, start: np.ndarray,
           depth: np.ndarray, after: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where each query's first ``depth`` words belong in the suffix array, and its longest match there.

    With ``after`` the place lies behind the suffixes that begin with all these words.
    """
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(order))
    below, above = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) // 2
        at, s, d = order[middle], start[live], depth[live]
        n = matched(text, at, query, s, d, np.minimum(below[live], above[live]))
        whole = n == d
        smaller = np.where(whole, after, text[at + n] < query[s + n])
        low[live[smaller]], below[live[smaller]] = middle[smaller] + 1, n[smaller]
        high[live[~smaller]], above[live[~smaller]] = middle[~smaller], n[~smaller]
        live = live[low[live] < high[live]]
    return low, np.maximum(below, above)


@dataclass
class Found:
    """What a shard has of the benchmark."""

    counts: np.ndarray   # words of each text
    hit: np.ndarray      # for each word of the shard, whether a window covers it
    longest: np.ndarray  # longest match of each text, 0 where no window occurs
    text: np.ndarray     # pairs of a text ...
    item: np.ndarray     # ... and an item with a window in it, each pair once


def search_shard(texts: pa.Array, benchmark: Benchmark) -> Found:
    """Look all benchmark suffixes up in the suffix array of ``texts``."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    found = Found(np.diff(words.first), np.zeros(len(words), bool), np.zeros(len(texts), np.int64),
                  np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not len(benchmark.start) or not len(words):
        return found
    codes = np.zeros(len(words) + len(texts), np.int32)  # a 0 behind each text
    codes[np.arange(len(words)) + np.repeat(np.arange(len(texts)), found.counts)] = words.lookup(benchmark.vocabulary)
    least = benchmark.depth.min()
    left = run_lengths(codes)
    begins = np.flatnonzero((left >= least) & (np.r_[0, codes[:-1]] == 0))
    source = expand(begins, left[begins] + 1)
    owner = np.searchsorted(words.first[:-1] + np.arange(len(texts)), source, side="right") - 1
    text, left = codes[source], left[source]
    order = suffix_array(text, left)
    order = order[left[order] >= least]

    whole = run_lengths(benchmark.codes)[benchmark.start]
    _, length = bisect(text, order, benchmark.codes, benchmark.start, whole, after=False)
    query = np.flatnonzero(length >= benchmark.depth)
    if not len(query):
        return found
    start, depth = benchmark.start[query], benchmark.depth[query]
    low, _ = bisect(text, order, benchmark.codes, start, depth, after=False)
    high, _ = bisect(text, order, benchmark.codes, start, depth, after=True)
    # equal windows share one range of the suffix array, so each range is read once
    ranges, window = np.unique(np.stack([low, high, depth], axis=1), axis=0, return_inverse=True)
    sizes = ranges[:, 1] - ranges[:, 0]
    which = np.repeat(np.arange(len(ranges)), sizes)
    place = order[expand(ranges[:, 0], sizes)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, source[place] - owner[place], 1)
    np.add.at(change, source[place] - owner[place] + ranges[which, 2], -1)
    found.hit = np.cumsum(change[:-1]) > 0
    _, best = bisect(benchmark.codes, benchmark.order, text, place, left[place], after=False)
    np.maximum.at(found.longest, owner[place], best)

    pairs = np.unique(np.stack([owner[place], which], axis=1), axis=0)
    items = np.unique(np.stack([window.ravel(), benchmark.item[query]], axis=1), axis=0)
    begin = np.searchsorted(items[:, 0], pairs[:, 1])
    sizes = np.searchsorted(items[:, 0], pairs[:, 1], side="right") - begin
    both = np.unique(np.stack([np.repeat(pairs[:, 0], sizes), items[expand(begin, sizes), 1]], axis=1), axis=0)
    found.text, found.item = both[:, 0], both[:, 1]
    return found


def benchmark_blocks(benchmark: DataFrame, width: int, block_bytes: int) -> Iterator[Benchmark]:
    """The whole benchmark, in blocks of about ``block_bytes`` of text."""
    rows = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield Benchmark.of([tuple(r) for r in block.collect()], width)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Match every document against every benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; further columns are ignored.  One row comes back per row of
    ``documents``: ``doc_id``, ``text``, ``n_words``, ``longest`` (words in its
    longest verbatim match, 0 without a whole window), ``spans`` (ranges of word
    numbers that windows cover, end exclusive) and ``items`` (ids of the items
    found, as sorted strings; a null id is the empty string).

    Null and empty texts have no words.  Repeated documents and items are
    handled one by one; an empty benchmark matches nothing.  A benchmark larger
    than ``block_bytes`` is searched block by block, with the state between two
    blocks in the checkpoint folder.
    """
    state = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("longest"), F.array().cast(MATCHES["spans"].dataType).alias("spans"),
        F.array().cast(MATCHES["items"].dataType).alias("items"))
    for k, block in enumerate(benchmark_blocks(benchmark, width, block_bytes)):
        if k:
            checkpoint_base(state.sparkSession)
            state = state.checkpoint()
        state = state.mapInArrow(_matcher(documents.sparkSession.sparkContext.broadcast(block)), MATCHES)
    return state


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without a benchmark window, in all their columns; nulls and ties as in ``benchmark_matches``."""
    for block in benchmark_blocks(benchmark, width, block_bytes):
        documents = documents.mapInArrow(_remover(documents.sparkSession.sparkContext.broadcast(block)), documents.schema)
    return documents


def _matcher(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            found = search_shard(rows.column("text"), block.value)
            first = np.r_[0, np.cumsum(found.counts)]
            hit = found.hit.copy()
            earlier, number = rows.column("spans"), np.repeat(np.arange(len(found.counts)), found.counts)
            for t, spans in enumerate(earlier.to_pylist()) if len(earlier.flatten()) else ():
                for span in spans:
                    hit[first[t] + span["first"]:first[t] + span["end"]] = True
            edge = np.flatnonzero(hit & (np.r_[False, ~hit[:-1]] | (np.r_[-1, number[:-1]] != number)))
            if len(hit) and hit[0]:
                edge = np.union1d([0], edge)
            end = np.flatnonzero(hit & (np.r_[~hit[1:], True] | (np.r_[number[1:], -1] != number))) + 1
            items = [set(x) for x in rows.column("items").to_pylist()]
            for t, i in zip(found.text, found.item):
                items[t].add(block.value.ids[i])
            spans = pa.StructArray.from_arrays([pa.array(edge - first[number[edge]]), pa.array(end - first[number[edge]])], ["first", "end"])
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text"), pa.array(found.counts, pa.int64()),
                pa.array(np.maximum(found.longest, rows.column("longest").to_numpy(zero_copy_only=False))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(edge, first), pa.int32()), spans),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ], names=MATCHES.names)
    return run


def _remover(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            found = search_shard(rows.column("text"), block.value)
            clean = np.ones(len(rows), bool)
            clean[found.text] = False
            yield rows.filter(pa.array(clean))
    return run
