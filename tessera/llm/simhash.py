"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A fingerprint has 64 bits in a ring of five segments.  If two fingerprints
differ in at most 4 bits, some segment begins a chain in which every run of l
segments differs in at most 4 * l / 5 bits: the first is equal, the first two
differ in one bit at most, the first three in two, the first four in three.
Rows that share the first segment of a chain and nearly share the second meet
under one key; the longer runs prune them before the full Hamming check.

Only different fingerprints are compared, and a group of similar ones yields a
spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpoint_base
from .components import connected_components
from .textbatch import NOT_SPACE, bounded_slices, split_words

SHINGLE_WORDS = 4
MOST_BITS = 4               #: differing bits up to which fingerprints link
SEED = 42
SEGMENTS = (13, 13, 13, 13, 12)
GROUP_ROWS = 4096           #: rows of one key that are compared in one piece
SMALL_GROUP = 8             #: groups up to this size are compared pair by pair, many at a time

_BEGIN = np.cumsum((0, *SEGMENTS))[:-1]
_MASKS = [((1 << n) - 1) << int(b) for b, n in zip(_BEGIN, SEGMENTS)]


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is 1 if it is set in over half of its shingles' hashes."""
    words = split_words(texts, NOT_SPACE, lower=True)
    counts, sizes = np.diff(words.first), words.ends - words.starts
    begin = np.cumsum(sizes + 1) - (sizes + 1)
    joined = np.full(int((sizes + 1).sum()), 32, np.uint8)  # the words with one space behind each
    filled = np.ones(len(joined), bool)
    filled[begin + sizes] = False
    joined[filled] = words.data[NOT_SPACE[words.data]]

    number = np.arange(len(words)) - np.repeat(words.first[:-1], counts)
    length = np.repeat(np.minimum(counts, shingle_words), counts)
    first = np.flatnonzero(number + length <= np.repeat(counts, counts))
    last = first + length[first] - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(begin[first].tolist(), (begin[last] + sizes[last]).tolist())), np.uint64, len(first))

    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        shingles = np.maximum(counts[some] - shingle_words, 0) + 1
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, np.cumsum(shingles) - shingles, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def chain_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which links meet: (row numbers, keys).

    For each start of a chain the key holds the start, its segment and the next
    one.  Of two segments that differ in one bit one has an odd number of ones;
    that one also goes under all its neighbours.
    """
    rows, keys = [], []
    for k in range(len(SEGMENTS)):
        following = (k + 1) % len(SEGMENTS)
        own = (prints & np.uint64(_MASKS[k])) >> np.uint64(_BEGIN[k])
        other = (prints & np.uint64(_MASKS[following])) >> np.uint64(_BEGIN[following])
        key = (np.uint64(k) << np.uint64(13) | own) << np.uint64(13) | other
        odd = np.flatnonzero(np.bitwise_count(other) & 1)
        rows += [np.arange(len(prints))] + [odd] * SEGMENTS[following]
        keys += [key] + [key[odd] ^ np.uint64(1 << bit) for bit in range(SEGMENTS[following])]
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def linked(a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a chain from segment ``start`` on keeps its budgets and all bits that differ are few enough."""
    differ, covered, good = a ^ b, np.zeros(len(start), np.uint64), np.ones(len(start), bool)
    masks = np.array(_MASKS, np.uint64)
    for length in range(1, len(SEGMENTS) + 1):
        covered |= masks[(start + length - 1) % len(SEGMENTS)]
        good &= np.bitwise_count(differ & covered) <= length * MOST_BITS // len(SEGMENTS)
    return good


def links_of_groups(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows with the same key (which must lie together), enough to connect all that are linked."""
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[begin, len(keys)])
    left, right = [], []
    size_of = np.repeat(sizes, sizes)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero((size_of > step) & (size_of <= SMALL_GROUP))
        a = a[a + step < len(keys)]
        a = a[keys[a] == keys[a + step]]
        a = a[linked(prints[a], prints[a + step], keys[a] >> 26)]
        left.append(a)
        right.append(a + step)
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        # walk from row to linked row; those reached are not compared again
        waiting, open_rows = [], np.arange(begin[g], begin[g] + sizes[g])
        while len(open_rows):
            if not waiting:
                waiting, open_rows = [open_rows[0]], open_rows[1:]
            row = waiting.pop()
            near = linked(prints[open_rows], prints[row], np.full(len(open_rows), keys[row] >> 26))
            found, open_rows = open_rows[near], open_rows[~near]
            left.append(np.full(len(found), row))
            right.append(found)
            waiting += found.tolist()
    return np.concatenate(left), np.concatenate(right)


def _links(batches: Iterator[pa.RecordBatch], group_rows: int) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by key; a group that is too long comes out row by row, numbered, to be split.

    Output rows are links (a, b) without a key, or rows of a long group (a its node, b its print) with key and place.
    """
    names = ["a", "b", "key", "place"]
    nothing = lambda n: pa.nulls(n, pa.int64())
    keys, prints, nodes = (np.zeros(0, np.int64) for _ in range(3))
    long_key, place = None, 0

    def flush(keys, prints, nodes):
        a, b = links_of_groups(keys, prints.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b]), nothing(len(a)), nothing(len(a))], names=names)

    def passed_on(keys, prints, nodes):
        nonlocal place
        numbers = place + np.arange(len(keys))
        place += len(keys)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(prints), pa.array(keys), pa.array(numbers)], names=names)

    for batch in batches:
        new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "print", "node")]
        if long_key is not None:
            n = int(np.searchsorted(new[0], long_key, side="right"))
            yield passed_on(*(c[:n] for c in new))
            new = [c[n:] for c in new]
            if not len(new[0]):
                continue
            long_key = None
        keys, prints, nodes = (np.concatenate(pair) for pair in zip((keys, prints, nodes), new))
        if not len(keys):
            continue
        # groups that end in this batch are whole, unless they are too long
        begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[begin, len(keys)])
        too_long = sizes > group_rows
        last = begin[-1]
        for g in np.flatnonzero(too_long):
            place = 0
            yield passed_on(*(c[begin[g]:begin[g] + sizes[g]] for c in (keys, prints, nodes)))
        whole = np.repeat(~too_long, sizes)
        whole[last:] = False
        yield flush(keys[whole], prints[whole], nodes[whole])
        if too_long[-1]:
            long_key, last = keys[last], len(keys)
        keys, prints, nodes = keys[last:], prints[last:], nodes[last:]
    yield flush(keys, prints, nodes)


def near_links(distinct: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of different fingerprints; ``distinct`` has ``print`` and ``node``.

    Keys with more than ``group_rows`` rows are split, so that no task holds more of one key.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("print", "node"))
            rows, keys = chain_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows]), pa.array(nodes[rows])], names=["key", "print", "node"])

    rows = distinct.select("print", "node").mapInArrow(keyed, "key long, print long, node long")
    found = rows.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links(batches, group_rows), "a long, b long, key long, place long").checkpoint()

    # a long group is cut into blocks, and every two blocks meet under a key of their own
    rest = found.where("key is not null").select("key", F.col("b").alias("print"), F.col("a").alias("node"), F.floor(F.col("place") / (group_rows // 2)).alias("block"))
    blocks = rest.groupBy("key").agg((F.max("block") + 1).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    meeting = rest.join(blocks, "key").select("key", "print", "node", "block", other.alias("other"))
    meeting = meeting.select("key", "print", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a new number for each pair of blocks, with the start of the chain where links_of_groups looks for it
        def renumbered():
            seen, number = None, 0
            for batch in batches:
                pairs = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "low", "high")])
                change = np.r_[seen is None or bool((pairs[:, 0] != seen).any()), (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)]
                numbers, seen = number + np.cumsum(change), pairs[:, -1]
                number = int(numbers[-1])
                yield pairs, numbers, batch
        for pairs, numbers, batch in renumbered():
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(pairs[0]), batch.column("print"), batch.column("node")], names=["pair", "key", "print", "node"])

    pairs = meeting.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    more = pairs.mapInArrow(meet, "pair long, key long, print long, node long").mapInArrow(_block_links, "a long, b long")
    return found.where("key is null").select("a", "b").unionByName(more)


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks; the rows of a pair lie together and are few."""
    waiting: list[np.ndarray] = [np.zeros((4, 0), np.int64)]
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "key", "print", "node")]))
        rows = np.concatenate(waiting, axis=1)
        end = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
        done, waiting = rows[:, :end], [rows[:, end:]]
        for part in np.split(done, np.flatnonzero(np.diff(done[0])) + 1, axis=1):
            a, b = links_of_groups(part[1], part[2].view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(part[3][a]), pa.array(part[3][b])], names=["a", "b"])


def _fingerprinted(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint (``print``) of every row in place of its ``text``, kept in a checkpoint."""
    others = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, limit=4 << 20):
            prints = fingerprints(rows.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(prints)], names=[*others, "print"])

    checkpoint_base(documents.sparkSession)
    return documents.mapInArrow(run, ", ".join(f"{c} long" for c in [*others, "print"])).checkpoint()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every row of ``documents`` (``doc_id``, ``text``; further columns are ignored).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that links lead to.  Texts are
    lower-cased (A-Z) and cut at spaces.  One of fewer than ``shingle_words``
    words is a single shingle; a null, empty or blank one has fingerprint zero,
    which links like any other.  Repeated rows come back repeated.  Rows with a
    null doc_id make no links; they belong to the component of their
    fingerprint, or to none (null) if no other row has it.
    """
    printed = _fingerprinted(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), shingle_words)
    distinct = printed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    roots = connected_components(near_links(distinct))
    classes = distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return printed.join(classes, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id, in all its columns.

    Rows without a doc_id link like others and stay only if no row of their group
    has one.  Rows are told apart by doc_id and text; of those that agree in both
    one stays.  Null, empty and blank texts all have fingerprint zero, so one of them
    stays.  An empty table stays empty.
    """
    text = F.col("text").cast("string")
    printed = _fingerprinted(documents.select(F.col("doc_id").cast("long").alias("of_id"), F.xxhash64(text).alias("of_text"), text.alias("text")), shingle_words)
    first = F.min(F.struct(F.col("of_id").isNull().alias("unnamed"), "of_id", "of_text")).alias("first")
    distinct = printed.groupBy("print").agg(first).withColumn("node", F.col("print"))
    roots = connected_components(near_links(distinct))
    stay = distinct.join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("first").alias("first"))
    stay = stay.select(F.col("first.of_id").alias("id"), F.col("first.of_text").alias("key"), F.lit(True).alias("stays"))

    rows = printed.groupBy("of_id", "of_text").agg(F.count("*").alias("n"))
    marked = rows.join(stay, F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("key")), "left")
    marked = marked.where("stays is null or n > 1").select("of_id", "of_text", "stays").checkpoint()
    docs = documents.select(F.struct(*documents.columns).alias("row"))  # so that no column's name is in the way
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("of_id")) & (F.xxhash64(F.col("row.text").cast("string")) == F.col("of_text"))
    kept, repeated = docs.join(marked, same, "left_anti").select("row.*"), marked.where("stays")
    if repeated.isEmpty():
        return kept
    one = docs.join(repeated, same).groupBy("of_id", "of_text").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return kept.unionByName(one.select("row.*"))
