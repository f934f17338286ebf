"""Byte-pair encoding and decoding with segment trees over the ranks of adjacent pairs.

A word starts as one symbol per byte.  The leaves of its segment tree hold the
merge rank of each adjacent pair together with its place, so the root is the
leftmost pair of the lowest rank.  Merging it changes three leaves, and each
change climbs the tree in logarithmic time; the word is done when the root
holds no pair.  Many words go through the same steps side by side.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .textbatch import bounded_slices, expand
from .wordcache import WordEncoder, words_stand_alone

TOKENIZER_FILE = "word_bpe_49k.json"
NONE = np.iinfo(np.int64).max
TREE_CELLS = 1 << 19  #: leaves of the trees that are worked on together

ENCODED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("decoded", T.StringType()),
])


class Merges:
    """The merge rules of a tokenizer: rank and outcome of each pair of symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        key = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(key, kind="stable")
        self.keys = np.r_[key[self.order], NONE]
        self.order = np.r_[self.order, 0]
        self.outcome = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """What a tree of ``size`` leaves holds for these pairs: rank and place in one number; -1 is no symbol."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.order[at] * size + place, NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of a table of symbols (padded by -1) until no pair is left; merged ones become -1."""
        count, size = symbols.shape
        symbols = np.c_[symbols, np.full(count, -1)]
        following = np.tile(np.arange(1, size + 2), (count, 1))
        previous = following - 2
        tree = np.full((count, 2 * size), NONE)
        tree[:, size:] = self.leaf(symbols[:, :-1], symbols[:, 1:], np.arange(size), size)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] < NONE]):
            rank, at = np.divmod(tree[rows, 1], size)
            gone = following[rows, at]
            after = following[rows, gone]
            symbols[rows, at], symbols[rows, gone] = self.outcome[rank], -1
            following[rows, at] = after
            previous[rows, after] = at
            before = previous[rows, at]
            first = before < 0
            before = np.where(first, at, before)
            leaf = self.leaf(symbols[rows, at], symbols[rows, after], at, size)
            tree[rows, size + gone] = NONE
            tree[rows, size + at] = leaf
            tree[rows, size + before] = np.where(first, leaf, self.leaf(symbols[rows, before], symbols[rows, at], before, size))
            every, node = np.tile(rows, 3), size + np.concatenate([gone, at, before])
            while (node := node // 2)[0]:
                tree[every, node] = np.minimum(tree[every, 2 * node], tree[every, 2 * node + 1])
        return symbols[:, :-1]

    def words(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as symbols one after the other and the number of each; the result has the same form."""
        begin, done, counts = np.cumsum(sizes) - sizes, symbols.copy(), np.zeros(len(sizes), np.int64)
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for size in np.unique(width):
            members = np.flatnonzero(width == size)
            for part in np.array_split(members, len(members) * size // TREE_CELLS + 1):
                place = begin[part, None] + np.arange(size)
                inside = np.arange(size) < sizes[part, None]
                table = np.where(inside, symbols[np.minimum(place, len(symbols) - 1)], -1) if len(symbols) else np.full(inside.shape, -1)
                table = self.apply(table)
                done[place[inside]] = table[inside]
                counts[part] = (table >= 0).sum(axis=1)
        return done[done >= 0], counts


class BytePairs:
    """Encodes and decodes like the tokenizer whose JSON it gets, without truncation and padding."""

    def __init__(self, tokenizer_json: str):
        if not words_stand_alone(tokenizer_json) or json.loads(tokenizer_json).get("decoder"):
            raise ValueError("the tokenizer must mark word ends, drop white space and have no decoder")
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.pieces = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocabulary, self.word_end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.merges = Merges(self.vocabulary, spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.around_special = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        tokens = [""] * (max([*self.vocabulary.values(), *self.special.values()]) + 1)
        for token, i in (self.vocabulary | self.special).items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        self.encoder = WordEncoder(self._encode, tokenizer_json)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        place: dict[str, int] = {}
        parts, sizes = [], []
        for word in words:
            before = len(parts)
            for text in self.around_special.split(word):
                if text in self.special:
                    parts.append(-1 - self.special[text])
                elif text:
                    parts += [place.setdefault(piece, len(place)) for piece, _ in self.pieces(self.normalize(text))]
            sizes.append(len(parts) - before)
        symbols = [self.vocabulary[c] for piece in place for c in (*piece[:-1], piece[-1] + self.word_end)]
        ids, counts = self.merges.words(np.array(symbols, np.int64), np.array([len(p) for p in place], np.int64))
        # special tokens are kept as they are, behind the merged pieces
        parts = np.array(parts, np.int64)
        special = parts < 0
        ids = np.concatenate([ids, -1 - parts[special]])
        counts = np.concatenate([counts, np.ones(special.sum(), np.int64)])
        parts[special] = len(place) + np.arange(special.sum())
        begin = np.cumsum(counts) - counts
        of_word = np.repeat(np.arange(len(words)), sizes)
        return (ids[expand(begin[parts], counts[parts])].astype(np.int32),
                np.bincount(of_word, weights=counts[parts], minlength=len(words)).astype(np.int64))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, first = self.encoder(texts)
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens with a space between them, word-end marks and special tokens included."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """The same object for all tasks of a worker, which then share the words that it knows."""
    return BytePairs(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file; ``path`` defaults to the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``documents`` needs ``doc_id`` and ``text``; further columns are ignored.
    Returns ``doc_id``, ``ids`` and ``decoded`` for every row, repeated rows
    included.  A null or empty text has no ids and decodes to the empty string.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(shared.value)
        for rows in bounded_slices(batches):
            ids = pairs.encode(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids, pairs.decode(ids)], names=ENCODED.names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENCODED)
