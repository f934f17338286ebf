"""Find phrases whose words occur together far more often than they would by chance.

Phrases are counted length by length.  A task numbers the words that it meets and
counts phrases of word numbers in a HAT-trie: hash tables that each hold a range
of words below one node.  A table that grows too large bursts into two ranges, or,
once it holds a single word, into ranges of the word that follows.  When the task
holds too many phrases it spills whole tables, the largest first, as sorted runs,
and Spark merges the runs of all tasks, partitioned by the phrases' first words.

A phrase can only be frequent if the phrases inside it are, so each length leaves
a filter of fixed size that keeps most rare phrases of the next one from being
counted.  It only saves work: what it lets through by mistake is counted exactly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import checkpoint_base
from .textbatch import bounded_slices, split_words

LONGEST = 3                 #: words of the longest phrases
LEAST = 10                  #: occurrences of a phrase that counts
BEST = 2000                 #: phrases returned for each language
COVERED_PERCENT = 50        #: a phrase is dropped if so much of it lies in one longer phrase
NO_LANGUAGE = "und"

SLICE_BYTES = 3 << 20       #: text handled at a time in a task
MOST_PHRASES = 400_000      #: phrases that a task holds before it spills
MOST_WORDS = 200_000        #: words that a task numbers before it spills everything and starts anew
TABLE_PHRASES = 20_000      #: phrases in a hash table before it bursts
FIRST_WORD_PARTS = 16       #: parts into which the phrases with one first word are dealt when runs are merged
FILTER_BITS = 1 << 26

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAKS
_WORD[[9, 32]] = False


class PhraseTrie:
    """Counts of phrases, each given as the bytes of its word numbers (4 for each, the highest first)."""

    def __init__(self, table_phrases: int = TABLE_PHRASES):
        self.table_phrases = table_phrases
        self.begins: list[bytes] = [b""]            # the words with which each table's range begins
        self.tables: list[dict[bytes, int]] = [{}]

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        """Add to the counts of different phrases, which must be sorted."""
        cuts = [bisect_left(phrases, begin) for begin in self.begins] + [len(phrases)]
        for table, a, b in zip(self.tables, cuts, cuts[1:]):
            for phrase, n in zip(phrases[a:b], counts[a:b]):
                table[phrase] = table.get(phrase, 0) + n
        full = [k for k, table in enumerate(self.tables) if len(table) > self.table_phrases]
        while full:
            k = full.pop()
            if self._burst(k):
                full += [i for i in (k, k + 1) if len(self.tables[i]) > self.table_phrases]

    def _burst(self, k: int) -> bool:
        """Split a table where its middle phrase's first word begins, or else the first word after those that all share."""
        phrases = sorted(self.tables[k])
        first, middle = phrases[0], phrases[len(phrases) // 2]
        for size in range(4, len(first) + 1, 4):
            at = bisect_left(phrases, middle[:size])
            if at == 0:     # the middle phrase begins like the first one: split behind all that do
                at = bisect_left(phrases, middle[:size] + b"\xff" * (len(first) - size + 1))
            if at < len(phrases):
                table = self.tables[k]
                self.begins.insert(k + 1, phrases[at][:size])
                self.tables[k:k + 1] = [{p: table[p] for p in phrases[:at]}, {p: table[p] for p in phrases[at:]}]
                return True
        return False

    def spill(self, left: int) -> Iterator[tuple[list[bytes], list[int]]]:
        """Empty the largest tables until at most ``left`` phrases remain; each gives a sorted run."""
        held = len(self)
        for k in sorted(range(len(self.tables)), key=lambda k: -len(self.tables[k])):
            if held <= left:
                return
            run = sorted(self.tables[k].items())
            held -= len(run)
            self.tables[k] = {}
            yield [p for p, _ in run], [n for _, n in run]


def joined_hash(hashes: list) -> np.ndarray | Column:
    """One hash for a phrase from those of its words, for NumPy arrays and columns alike."""
    def step(a, b):
        if isinstance(a, np.ndarray):
            return (a << np.uint64(23) | a >> np.uint64(41)) ^ b
        return F.shiftleft(a, 23).bitwiseOR(F.shiftrightunsigned(a, 41)).bitwiseXOR(b)
    return reduce(step, hashes)


def phrase_filter(phrases: DataFrame, words: int) -> np.ndarray:
    """A bit for the hash of each of ``phrases`` (``lang``, ``phrase``), packed into bytes."""
    word = F.split("phrase", " ")
    bit = joined_hash([F.xxhash64(F.concat(word[k], F.lit("\t"), "lang")) for k in range(words)]).bitwiseAND(F.lit(FILTER_BITS - 1))
    set_bits = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[set_bits.column("at").to_numpy()] = set_bits.column("bits").to_numpy()
    return out.view(np.uint8)


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def distinct_columns(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of a table of numbers from 0 on, in order, and how often each occurs."""
    bits = int(table.max(initial=1)).bit_length()
    if bits * len(table) < 64:      # a column fits into one number
        packed = np.sort(reduce(lambda a, b: a << bits | b, table))
        begin = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]])
        columns = np.stack([packed[begin] >> bits * k & ((1 << bits) - 1) for k in range(len(table) - 1, -1, -1)])
    else:
        table = table[:, np.lexsort(table[::-1])]
        begin = np.flatnonzero(np.r_[True, (table[:, 1:] != table[:, :-1]).any(axis=0)])
        columns = table[:, begin]
    return columns, np.diff(np.r_[begin, table.shape[1]])


def _counter(length: int, shorter) -> Callable:
    """Runs of the phrases of ``length`` words; for single words also all words of each language, under a null phrase."""
    names = ["lang", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, numbers, total = PhraseTrie(), {}, {}

        def spilled(left: int) -> Iterator[pa.RecordBatch]:
            words = pa.array(numbers, pa.string())  # each with its language behind a tab
            parts = pc.split_pattern(words, "\t", max_splits=1)
            word, lang = pc.list_element(parts, 0), pc.list_element(parts, 1)
            for phrases, counts in trie.spill(left):
                ids = np.frombuffer(b"".join(phrases), ">u4").reshape(-1, length).astype(np.int64)
                text = [word.take(pa.array(column)) for column in ids.T]
                phrase = pc.binary_join_element_wise(*text, " ") if length > 1 else text[0]
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(ids[:, 0])), phrase, pa.array(counts, pa.int64())], names=names)

        for rows in bounded_slices(batches, limit=SLICE_BYTES):
            words = split_words(rows.column("text"), _WORD, lower=True)
            if not len(words):
                continue
            row = np.repeat(np.arange(len(rows)), np.diff(words.first))
            piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts]
            codes, distinct = words.encode()
            langs = rows.column("lang").dictionary_encode()
            codes = codes * len(langs.dictionary) + langs.indices.to_numpy()[row]
            seen = np.zeros(len(distinct) * len(langs.dictionary), bool)
            seen[codes] = True
            pairs, codes = np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]
            texts, lang = distinct.cast(pa.string()).to_pylist(), langs.dictionary.to_pylist()
            named = [f"{texts[p // len(lang)]}\t{lang[p % len(lang)]}" for p in pairs.tolist()]
            if length == 1:
                for name, n in zip(lang, np.bincount(langs.indices.to_numpy()[row], minlength=len(lang)).tolist()):
                    total[name] = total.get(name, 0) + n

            # places where a phrase begins whose parts may be frequent
            at = np.flatnonzero((row[length - 1:] == row[:len(row) - length + 1]) & (piece[length - 1:] == piece[:len(row) - length + 1]))
            if length > 1:
                hashes = np.array([xxhash.xxh64_intdigest(name, 42) for name in named], np.uint64)[codes]
                for first in (0, 1):
                    at = at[_known(shorter.value, joined_hash([hashes[at + first + k] for k in range(length - 1)]))]
            if not len(at):
                continue
            used = np.zeros(len(named), bool)
            for k in range(length):
                used[codes[at + k]] = True
            if len(numbers) > MOST_WORDS:
                yield from spilled(0)
                numbers.clear()
            ids = np.zeros(len(named), np.int64)
            ids[used] = [numbers.setdefault(named[i], len(numbers)) for i in np.flatnonzero(used).tolist()]

            columns, counts = distinct_columns(np.stack([ids[codes[at + k]] for k in range(length)]))
            phrases = np.ascontiguousarray(columns.T.astype(">u4")).view(f"V{4 * length}").ravel().tolist()
            trie.add(phrases, counts.tolist())
            if len(trie) > MOST_PHRASES:
                yield from spilled(MOST_PHRASES // 2)
        yield from spilled(0)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.nulls(len(total), pa.string()), pa.array(total.values(), pa.int64())], names=names)
    return run


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``least`` occurrences, and the number of all words.

    The first table has ``lang``, ``phrase``, ``words`` and ``n``, the second
    ``lang`` and ``n``.  ``documents`` are as in ``collocations``.
    """
    spark = documents.sparkSession
    checkpoint_base(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    shorter, found, totals = None, [], None
    for length in range(1, longest + 1):
        runs = texts.mapInArrow(_counter(length, shorter), "lang string, phrase string, n long")
        # all runs of a phrase meet where those of its first word do; a common first word is dealt in parts
        prefix = F.hash("lang", F.substring_index("phrase", " ", 1), F.pmod(F.hash("phrase"), F.lit(FIRST_WORD_PARTS)))
        runs = runs.withColumn("prefix", prefix).repartition("prefix")
        merged = runs.groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))
        merged = merged.select("lang", "phrase", F.lit(length).alias("words"), "n").checkpoint()
        if length == 1:
            totals = merged.where("phrase is null").select("lang", "n")
            merged = merged.where("phrase is not null")
        if length < longest:
            shorter = spark.sparkContext.broadcast(phrase_filter(merged, length))
        found.append(merged)
    return reduce(DataFrame.unionByName, found), totals


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language, by how firmly their words belong together.

    ``documents`` needs ``text`` and ``lang``; further columns are ignored.  Texts
    are lower-cased (A-Z), cut at ``.,;:!?`` and line ends into pieces, and these
    at spaces and tabs into words.  A phrase occurs ``a`` times.  Cut in two, its
    parts occur ``l`` and ``r`` times, and the cut scores ``10**6 a a / (l r)``,
    rounded down; the lowest score counts, of equal ones that of the first cut.  A
    phrase is dropped if ``covered_percent`` of its occurrences or more could lie
    in one longer phrase.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, by score and ``a``, highest first, and then
    by phrase.  Null languages count as "und", null texts as empty; repeated rows
    count each time, and a table without frequent phrases gives no row.
    """
    phrases, totals = frequent_phrases(documents, longest, least)
    word = F.split("phrase", " ")
    part = lambda first, n: F.array_join(F.slice(word, first, n), " ")
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")

    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    cut = cut.withColumn("l_r", wide("l") * wide("r")).withColumn("a_a", wide("a") * wide("a") * F.lit(10**6).cast("decimal(7,0)"))
    scored = cut.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(F.expr("a_a div l_r").alias("score"), "k", "l", "r")).alias("cut"))

    def parts(size: int) -> Column:
        """All phrases of ``size`` words in a longer phrase."""
        every = F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, F.lit(size)))
        return F.when(F.col("words") > size, every).otherwise(F.array().cast("array<string>"))

    inside = F.flatten(F.array(*map(parts, range(2, max(longest, 3)))))
    covering = candidates.where("words > 2").select("lang", "a", F.explode(inside).alias("phrase"))
    covering = covering.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < covered_percent * F.col("a")))

    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
