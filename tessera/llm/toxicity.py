"""Toxic texts by a learned lexicon that also finds misspelled terms, and by the words around them.

Terms that set toxic texts apart are learned from labels and kept in a trie.  A
Levenshtein automaton runs over the trie and a word together, so that a word is
read once, however many terms there are; the steps it takes are remembered and
shared by all words.  A term in quotation marks counts apart from one that is
used, and the weights of all kinds of matches are learned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbatch import ALPHANUMERIC, Words, bounded_slices, split_words

SAMPLE_ROWS = 40_000     #: labelled documents, about, from which the model is learned
LEAST_TEXTS = 4          #: toxic texts that a term must occur in
LEAST_CONTEXTS = 4       #: different words that it must follow there, so that copies of one text don't count
LEAST_RATIO = 12.0       #: times that a term must be more frequent in toxic texts
EDIT_LENGTH = 5          #: characters from which a term may have one edit
WINDOW = 5               #: words on either side of a term where quotation marks count
OPENING, CLOSING = '"“„«‘', '"”“»’'
MARKS = "“”„«»‘’…–—¡¿"    #: stripped from words, which otherwise keep all non-ASCII characters


class Lexicon:
    """A trie of terms, searched with one edit for terms of EDIT_LENGTH characters or more."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term, self.longest = [-1], [0]
        for number, term in enumerate(terms):
            node = 0
            self.longest[0] = max(self.longest[0], len(term))
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                    self.longest.append(0)
                node = self.children[node][c]
                self.longest[node] = max(self.longest[node], len(term))
            self.term[node] = number
        self.length = [len(t) for t in terms]
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.members: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        """Number of a set of (node, edits): where in the trie the letters so far can have led."""
        # a letter of the term may be missing from the word
        members |= {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}
        members = frozenset((n, e) for n, e in members if not e or ((n, 0) not in members and self.longest[n] >= EDIT_LENGTH))
        if members not in self.states:
            self.states[members] = len(self.steps)
            found = [(e, self.term[n]) for n, e in members if self.term[n] >= 0 and (not e or self.length[self.term[n]] >= EDIT_LENGTH)]
            self.steps.append({})
            self.members.append(members)
            self.accepts.append((min(found)[1], min(found)[0]) if found else None)
        return self.states[members]

    def find(self, word: str) -> tuple[int, int] | None:
        """The nearest term and its edits (0 or 1), or None."""
        state = self.start
        for c in word:
            step = self.steps[state].get(c)
            if step is None:
                after = {(self.children[n][c], e) for n, e in self.members[state] if c in self.children[n]}
                for n, e in self.members[state]:
                    if not e:  # c is too much, or stands for another letter
                        after |= {(n, 1)} | {(child, 1) for child in self.children[n].values()}
                step = self.steps[state][c] = self._state(after)
            state = step
            if not self.members[state]:
                return None
        return self.accepts[state]


def quoted(words: Words, hits: np.ndarray) -> np.ndarray:
    """Whether quotation marks open before and close behind each hit, both within WINDOW words of its text."""
    row = np.searchsorted(words.first, hits, side="right") - 1
    first, last = np.maximum(hits - WINDOW, words.first[row]), np.minimum(hits + WINDOW, words.first[row + 1] - 1)
    text = lambda a, b: words.data[a:b].tobytes().decode("utf-8", "ignore")
    out = np.zeros(len(hits), bool)
    # the marks themselves lie outside the words at both ends
    begin, finish = np.maximum(words.starts[first] - 3, words.edges[row]), np.minimum(words.ends[last] + 3, words.edges[row + 1])
    for k, (a, start, end, b) in enumerate(zip(begin, words.starts[hits], words.ends[hits], finish)):
        word = text(start, end)
        before = text(a, start) + word[:len(word) - len(word.lstrip(MARKS))]
        opened = max(before.rfind(m) for m in OPENING)
        out[k] = opened >= 0 and not (before[opened] == '"' and before.count('"') % 2 == 0) and any(m in word[len(word.rstrip(MARKS)):] + text(end, b) for m in CLOSING)
    return out


@dataclass
class Model:
    terms: list[str]
    weights: np.ndarray    # for each term as it is, misspelled, quoted, and both
    slope: np.ndarray      # of the largest weight and the sum of all
    constant: float

    def __post_init__(self):
        self.lexicon = None

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows and places in ``weights`` of all terms found."""
        self.lexicon = self.lexicon or Lexicon(self.terms)
        words = split_words(texts, ALPHANUMERIC, lower=True)
        codes, distinct = words.encode()
        found = [self.lexicon.find(w.strip(MARKS)) for w in distinct.cast(pa.string()).to_pylist()]
        kind = np.array([-1 if f is None else 4 * f[0] + f[1] for f in found], np.int64)[codes] if len(codes) else np.zeros(0, np.int64)
        hits = np.flatnonzero(kind >= 0)
        return np.searchsorted(words.first, hits, side="right") - 1, kind[hits] + 2 * quoted(words, hits)

    def features(self, row: np.ndarray, match: np.ndarray, count: int) -> np.ndarray:
        top = np.zeros(count)
        np.maximum.at(top, row, self.weights[match])
        return np.stack([top, np.log1p(np.bincount(row, np.maximum(self.weights[match], 0), count))], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(*self.matches(texts), len(texts)) @ self.slope + self.constant)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows from which nothing is learned: a fifth of all, by their ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn terms and weights from about ``sample_rows`` of the labelled documents that aren't held out.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; null is no label).  Terms come from one half of the rows,
    weights from the other.  Without labels of both kinds nothing is toxic.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, sample_rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("toxicity")), F.lit(1 << 40))
    known = known.where(place < int(share * (1 << 40))).select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"), (place % 2).alias("half"))
    # about sample_rows short rows at most, so texts need no shuffle to meet their labels
    rows = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            codes, distinct = words.encode()
            row = np.repeat(np.arange(len(part)), np.diff(words.first))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            hashes = np.array([zlib.crc32(w) % 63 for w in distinct.to_pylist()], np.int64)
            contexts, follows = np.zeros(len(distinct), np.int64), np.flatnonzero(toxic[row[1:]] > 0)
            np.bitwise_or.at(contexts, codes[follows + 1], np.int64(1) << hashes[codes[follows]])
            row, code = np.divmod(np.unique(row * max(len(distinct), 1) + codes), max(len(distinct), 1))
            toxic = toxic[row]
            n_toxic, n = np.bincount(code, toxic, len(distinct)).astype(np.int64), np.bincount(code, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(n_toxic), pa.array(n), pa.array(contexts)], names=["word", "toxic", "texts", "contexts"])

    sizes = dict(known.where("half = 0").groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return Model([], np.zeros(0), np.zeros(2), -5.0)
    counted = rows.where("half = 0").select("text", "toxic").mapInArrow(words_of, "word string, toxic long, texts long, contexts long")
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"), F.bit_count(F.bit_or("contexts")).alias("contexts"))
    ratio = (F.col("toxic") / sizes[1]) / ((F.col("texts") - F.col("toxic") + 0.5) / sizes[0])
    found = counted.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("contexts") >= LEAST_CONTEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "word")
    terms = [r.word for r in found.collect()]  # few, as each is in several of the sampled rows

    blank = Model(terms, np.zeros(4 * len(terms)), np.zeros(2), 0.0)
    shared = documents.sparkSession.sparkContext.broadcast(blank)

    def matches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            row, match = shared.value.matches(part.column("text"))
            first = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(first, pa.array(match, pa.int64()))], names=["toxic", "matches"])

    sample = rows.where("half = 1").select("text", "toxic").mapInArrow(matches_of, "toxic int, matches array<long>").toArrow()
    toxic, match = sample.column("toxic").to_numpy().astype(float), sample.column("matches").combine_chunks()
    return fit(terms, toxic, np.repeat(np.arange(len(sample)), match.value_lengths().to_numpy()), match.flatten().to_numpy().astype(np.int64))


def fit(terms: list[str], toxic: np.ndarray, row: np.ndarray, match: np.ndarray) -> Model:
    """Weigh each kind of match by how much more often toxic texts have it, then fit the score."""
    pairs = np.unique(np.stack([row, match]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
    of_toxic = np.bincount(pairs[1], toxic[pairs[0]], 4 * len(terms))
    of_clean = np.bincount(pairs[1], minlength=4 * len(terms)) - of_toxic
    kinds = np.stack([of_toxic, of_clean]).reshape(2, -1, 4)
    total = np.maximum(np.array([toxic.sum(), (1 - toxic).sum()]), 1)
    # each term is expected to do what all terms do, and misspelled ones what those spelled right do
    plain, misspelled, in_quotes, both = kinds.sum(axis=1).T
    share = lambda seen, usual: (seen + 2 * usual) / (seen.sum() + 2)
    plain, in_quotes = share(plain, np.full(2, 0.5)), share(in_quotes, np.full(2, 0.5))
    expected = np.stack([plain, share(misspelled, plain), in_quotes, share(both, in_quotes)], axis=1)
    rates = (kinds + 2 * expected[:, None]) / total[:, None, None]
    model = Model(terms, np.log(rates[0] / rates[1]).ravel(), np.zeros(2), 0.0)
    x = np.c_[model.features(row, match, len(toxic)), np.ones(len(toxic))]
    weights, penalty = np.zeros(3), np.diag([1e-1, 1e-1, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - toxic) + penalty @ weights)
    return Model(terms, model.weights, weights[:2], float(weights[2]))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its text alone; a null or empty text has no terms."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(shared.value.score(rows.column("text")))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows whose texts score under ``least``, in all their columns.

    Null and empty texts have no terms and so stay wherever most texts are clean;
    repeated rows stay or go together, and an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches):
            yield rows.filter(pa.array(shared.value.score(rows.column("text")) < least))

    return documents.mapInArrow(run, documents.schema)
