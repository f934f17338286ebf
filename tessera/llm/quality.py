"""Text quality from weak labels: heuristics vote, their accuracies are estimated, and a linear scorer learns the outcome.

No text is labelled by hand.  Several overlapping heuristics vote on every
document; expectation-maximisation finds how often each is right from how they
agree, over all documents.  The resulting probabilities are the labels of a
hashed linear scorer over word shapes, which also judges texts on which the
heuristics abstain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbatch import NOT_SPACE, Words, bounded_slices, split_words

FEATURES = 1 << 12      #: buckets of the hashed word shapes
SAMPLE_ROWS = 20_000    #: documents, about, on which the scorer is fitted
ROUNDS = 200            #: most rounds of expectation-maximisation
KEPT_SCORE = 0.5

#: Heuristics: a document votes for low quality above the second figure, for good quality below the first.
HEURISTICS = {
    "repeated words": (0.02, 0.10),     # share of words that equal the one before
    "runs of words": (0.01, 0.05),      # share of words that equal the two before
    "known words": (0.70, 0.88),        # share of words that the text has had already
    "capital words": (0.05, 0.20),      # share of words of two letters or more in capitals only
    "symbol words": (0.02, 0.10),       # share of words without a letter or digit
    "symbols": (0.08, 0.20),            # share of bytes that are neither letters, digits nor spaces
    "symbol endings": (0.02, 0.15),     # share of words that end in two symbols or more
}

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_SYMBOL = NOT_SPACE & (_BYTES < 128) & ~_UPPER & ~_LOWER & ~((_BYTES >= 48) & (_BYTES <= 57))


def shares(words: Words, codes: np.ndarray) -> np.ndarray:
    """What HEURISTICS look at, one column for each; 0 for a text without words."""
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    so_far = lambda kind: np.r_[0, np.cumsum(kind[words.data], dtype=np.int32)]
    upper, lower, symbol = map(so_far, (_UPPER, _LOWER, _SYMBOL))
    within = lambda total: total[words.ends] - total[words.starts]
    sizes, symbols = words.ends - words.starts, within(symbol)
    number = np.arange(len(words)) - words.first[:-1][row]
    repeated = np.r_[False, codes[1:] == codes[:-1]][:len(words)] & (number > 0)
    again = repeated & np.r_[False, repeated[:-1]][:len(words)]
    distinct = np.bincount(np.unique(row * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=len(counts))
    ends_in_two = (sizes > 2) & _SYMBOL[words.data[words.ends - 1]] & _SYMBOL[words.data[np.maximum(words.ends - 2, 0)]] & (symbols < sizes)
    total = lambda weights: np.bincount(row, weights=weights, minlength=len(counts))
    every = np.maximum(counts, 1)
    return np.stack([total(repeated) / every, total(again) / every, (counts - distinct) / every, total((within(upper) > 1) & (within(lower) == 0)) / every, total(symbols == sizes) / every,
                     total(symbols) / np.maximum(total(sizes), 1), total(ends_in_two) / every], axis=1)


def votes(found: np.ndarray) -> np.ndarray:
    """0 where a heuristic abstains, 1 for good and 2 for low quality."""
    good, low = np.array(list(HEURISTICS.values())).T
    return np.where(found > low, 2, np.where(found < good, 1, 0))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of good quality for each pattern of votes, by expectation-maximisation over how often each occurs.

    Heuristics are taken as independent within a class.  The start is the
    share of votes for good quality, but at most 0.1 with any vote for low quality,
    which also fixes which class is the good one.
    """
    good = (1 + (patterns == 1).sum(axis=1)) / (2 + (patterns > 0).sum(axis=1))
    low = (patterns == 2).any(axis=1)
    good = np.where(low, np.minimum(good, 0.1), good)
    for _ in range(ROUNDS):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for vote in range(3):
            is_vote = patterns == vote
            for_good, for_low = (counts * good) @ is_vote + 1, (counts * (1 - good)) @ is_vote + 1
            log_odds = log_odds + is_vote @ np.log(for_good / (counts @ good + 3) * (counts @ (1 - good) + 3) / for_low)
        before, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return good


def shape(word: bytes) -> bytes:
    """A word with each run of like characters as one: a, A, 0, u for non-ASCII, symbols as they are."""
    out = bytearray()
    for c in word:
        kind = 97 if _LOWER[c] else 65 if _UPPER[c] else 48 if 48 <= c <= 57 else 117 if c > 127 else c
        if not out or out[-1] != kind:
            out.append(kind)
    return bytes(out)


def shape_features(words: Words, codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Share of each hashed word shape in each text, as (row, bucket, share); a repeated word has a shape of its own."""
    buckets = np.array([[zlib.crc32(s) % FEATURES, zlib.crc32(b"=" + s) % FEATURES] for s in map(shape, distinct.to_pylist())], np.int64).reshape(-1, 2)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    repeated = np.r_[False, (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])][:len(row)]
    cells, sizes = np.unique(row * FEATURES + buckets[codes, repeated.astype(int)], return_counts=True)
    row, bucket = np.divmod(cells, FEATURES)
    return row, bucket, sizes / counts[row]


@dataclass
class Scorer:
    """Linear weights of the hashed shapes and the constant."""

    weights: np.ndarray
    constant: float

    @classmethod
    def fit(cls, row: np.ndarray, bucket: np.ndarray, share: np.ndarray, target: np.ndarray) -> Scorer:
        """Logistic regression on probabilities ``target``, by gradient steps over all rows."""
        weights, constant, pace = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-8)
        for _ in range(300):
            error = 1 / (1 + np.exp(-(np.bincount(row, share * weights[bucket], len(target)) + constant))) - target
            slope = np.bincount(bucket, share * error[row], FEATURES) / max(len(target), 1) + 1e-6 * weights
            pace += slope**2
            weights -= slope / np.sqrt(pace)
            constant -= error.mean() if len(error) else 0
        return cls(weights, constant)

    def score(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, NOT_SPACE, lower=False)
        codes, distinct = words.encode()
        row, bucket, share = shape_features(words, codes, distinct)
        return 1 / (1 + np.exp(-(np.bincount(row, share * self.weights[bucket], len(texts)) + self.constant)))


def _sample(documents: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents, chosen by the hash of id and text, so that copies of a text aren't taken all together."""
    share = rows / max(documents.count(), 1)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    return documents if share >= 1 else documents.where(place < int(share * (1 << 40)))


def fit_scorer(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Estimate the heuristics' accuracies over all of ``documents`` and fit the scorer on about ``sample_rows`` of them.

    Texts alone are scored; ``doc_id`` only helps to choose the sample.  An empty
    table gives a scorer that keeps everything.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            words = split_words(rows.column("text"), NOT_SPACE, lower=False)
            found = votes(shares(words, words.encode()[0])) @ 3 ** np.arange(len(HEURISTICS))
            pattern, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.int64()), pa.array(counts, pa.int64())], names=["pattern", "n"])

    # at most 3 ** heuristics patterns, however many documents there are
    counted = texts.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).orderBy("pattern").collect()
    if not counted:
        return Scorer(np.zeros(FEATURES), 1.0)
    pattern, counts = np.array(counted).T
    good = estimate_accuracies(pattern[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3, counts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            words = split_words(rows.column("text"), NOT_SPACE, lower=False)
            codes, distinct = words.encode()
            target = good[np.searchsorted(pattern, votes(shares(words, codes)) @ 3 ** np.arange(len(HEURISTICS)))]
            row, bucket, share = shape_features(words, codes, distinct)
            first = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(target), pa.ListArray.from_arrays(first, pa.array(bucket, pa.int64())),
                                              pa.ListArray.from_arrays(first, pa.array(share))], names=["target", "bucket", "share"])

    sample = _sample(texts, sample_rows).select("text").mapInArrow(features, "target double, bucket array<long>, share array<double>").toArrow()
    bucket, share = (sample.column(c).combine_chunks() for c in ("bucket", "share"))
    row = np.repeat(np.arange(len(sample)), bucket.value_lengths().to_numpy())
    return Scorer.fit(row, bucket.flatten().to_numpy(), share.flatten().to_numpy(), sample.column("target").to_numpy())


def quality_scores(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; further columns are ignored.

    Texts without words, null ones too, get the score of the scorer's constant.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(shared.value.score(rows.column("text")))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def keep_good(documents: DataFrame, scorer: Scorer, least: float = KEPT_SCORE) -> DataFrame:
    """The rows whose texts score ``least`` or more, in all their columns.

    A null text is scored like an empty one, repeated rows stay or go together, and
    an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            yield rows.filter(pa.array(shared.value.score(rows.column("text")) >= least))

    return documents.mapInArrow(run, documents.schema)
