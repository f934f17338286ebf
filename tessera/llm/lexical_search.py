"""Rank documents by the words that they share with queries.

Every task turns its documents into short-lived posting lists of the queries'
terms, one slice of texts after the other.  For each query the short lists are
summed term by term into accumulators.  The accumulators then act as one more
list, with their largest sum as its bound, beside the long lists, which are
passed document by document: only lists whose bounds together can reach the
worst score still wanted propose documents, the others are merely skipped
through to the documents proposed.  That score is kept from slice to slice.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A term in ``df`` of N documents weighs ``floor(1000 ln((2N+2)/(2df+1)))``,
and ``tf`` occurrences in a document of length n multiply that by
``10**9 tf div (1000 tf + 8 m)`` with ``m = 25 + 75nN div L``, where L is the
length of all documents.  Scores are whole numbers, so they don't depend on the
order in which terms are added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textbatch import ALPHANUMERIC, bounded_slices, split_words

BEST = 10                   #: documents returned for each query
BLOCK_BYTES = 8 << 20       #: text of queries that is sent to the executors at a time
SHORT = 8                   #: a list is short if it has at most every eighth document of a slice

_NO_ID = np.iinfo(np.int64).max  # rows without an id come after all others


@dataclass
class Queries:
    """A block of queries: which terms each has, and how often."""

    vocabulary: pa.Array
    terms: list[np.ndarray]     # positions in the vocabulary
    times: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        codes, vocabulary = words.encode()
        each = [np.unique(codes[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        return cls(vocabulary, [terms for terms, _ in each], [times for _, times in each])


@dataclass
class Postings:
    """Posting lists of one slice: ``first[t]`` to ``first[t + 1]`` are the documents of term ``t``."""

    first: np.ndarray
    rows: np.ndarray
    times: np.ndarray
    lengths: np.ndarray     # words of every document of the slice

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Postings:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        lengths = np.diff(words.first)
        codes = words.lookup(vocabulary).astype(np.int64) if len(words) else np.zeros(0, np.int64)
        known = codes > 0
        keys, times = np.unique((codes[known] - 1) * len(texts) + np.repeat(np.arange(len(texts)), lengths)[known], return_counts=True)
        return cls(np.searchsorted(keys, np.arange(len(vocabulary) + 1) * len(texts)), keys % max(len(texts), 1), times, lengths)


def weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that ``holding`` of all documents have."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def impacts(found: Postings, weight: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What each posting adds to the score of its document for one occurrence in a query."""
    lengths = found.lengths if 75 * int(found.lengths.max(initial=0)) * documents < 2**63 else found.lengths.astype(object)
    m = (25 + 75 * lengths * documents // max(length, 1)).astype(np.int64)
    part = 10**9 * found.times // (1000 * found.times + 8 * m[found.rows])
    return np.repeat(weight, np.diff(found.first)) * part


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], n: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, of ``n``, whose summed scores over all lists (rows ascending, scores) reach ``least``, with these scores."""
    sums = np.zeros(n, np.int64)
    long_lists = []
    for rows, scores in lists:
        if len(rows) * SHORT <= n:
            sums[rows] += scores
        else:
            long_lists.append((rows, scores))
    touched = np.flatnonzero(sums)
    iterators = sorted([(touched, sums[touched]), *long_lists], key=lambda x: x[1].max(initial=0))
    bounds = np.cumsum([scores.max(initial=0) for _, scores in iterators])
    passive = int(np.searchsorted(bounds, least))  # these lists alone can't reach the score

    total, proposed = np.zeros(n, np.int64), np.zeros(n, bool)
    for rows, scores in iterators[passive:]:
        total[rows] += scores
        proposed[rows] = True
    rows = np.flatnonzero(proposed)
    for k in range(passive - 1, -1, -1):
        rows = rows[total[rows] + bounds[k] >= least]
        listed, scores = iterators[k]
        if len(listed) and len(rows):
            at = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
            there = listed[at] == rows
            total[rows[there]] += scores[at[there]]
    rows = rows[total[rows] >= least]
    return rows, total[rows]


def query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[list]:
    """All rows (``item_id``, ``text``) with a text, in blocks of about ``block_bytes``."""
    rows = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for k in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of each query, out of all.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; further columns are ignored.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``.  Equal scores are ranked by ascending doc_id, rows
    without one last.  Documents with a score of 0 are left out, so a query
    without terms, or an empty table, gives no row.

    Null texts have no terms.  Repeated documents are ranked one by one, and
    repeated queries are answered one by one.  Queries larger than
    ``block_bytes`` are answered block by block.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    id_type = queries.schema["item_id"].dataType
    answers = []
    for rows in query_blocks(queries, block_bytes):
        block = Queries.of([r["text"] for r in rows])
        shared = spark.sparkContext.broadcast(block)
        counted = texts.select("text").mapInArrow(_counter(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = Counter({r["term"]: r["n"] for r in counted.collect()})
        weight = weights(counts[-1], np.array([counts[t] for t in range(len(block.vocabulary))]))
        ranked = texts.mapInArrow(_ranker(shared, weight, counts[-1], counts[-2], best), "item long, doc_id long, score long")
        place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], T.StructType().add("item", "long").add("item_id", id_type))
        answers.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result


def _counter(block) -> Callable:
    """Documents that hold each term; under -1 those with any term at all, under -2 the words of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(block.value.vocabulary) + 2, np.int64)
        for rows in bounded_slices(batches):
            found = Postings.of(rows.column("text"), block.value.vocabulary)
            holding[:-2] += np.diff(found.first)
            holding[-1] += np.count_nonzero(found.lengths)
            holding[-2] += found.lengths.sum()
        some = np.flatnonzero(holding)
        terms = np.r_[np.arange(len(holding) - 2), -2, -1][some]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(holding[some])], names=["term", "n"])
    return run


def _ranker(block, weight: np.ndarray, documents: int, length: int, best: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value
        leaders = [np.zeros((2, 0), np.int64) for _ in queries.terms]  # ids and scores, best first
        for rows in bounded_slices(batches):
            found = Postings.of(rows.column("text"), queries.vocabulary)
            score, ids = impacts(found, weight, documents, length), rows.column("doc_id").fill_null(_NO_ID).to_numpy()
            for q, (terms, times) in enumerate(zip(queries.terms, queries.times)):
                lists = [(found.rows[a:b], n * score[a:b]) for a, b, n in zip(found.first[terms], found.first[terms + 1], times) if a < b]
                least = leaders[q][1, -1] if leaders[q].shape[1] == best else 1
                at, scores = best_rows(lists, len(rows), max(int(least), 1))
                if len(at):
                    both = np.concatenate([leaders[q], np.stack([ids[at], scores])], axis=1)
                    leaders[q] = both[:, np.lexsort((both[0], -both[1]))[:best]]
        item = np.repeat(np.arange(len(leaders)), [x.shape[1] for x in leaders])
        ids, scores = np.concatenate([*leaders, np.zeros((2, 0), np.int64)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["item", "doc_id", "score"])
    return run
