"""Token ids of whole texts, for tokenizers that treat every space-separated word on its own.

Most words of a corpus repeat, so a worker encodes each distinct word once and
copies its ids to all places.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .textbatch import NOT_SPACE, expand, split_words, text_bytes

KEPT_BYTES = 10 << 20   #: known words and their ids that a worker keeps from one slice of texts to the next
ENCODED_AT_ONCE = 5_000

#: The pattern of tokenizers that always end a token between a letter and punctuation, but for English contractions.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: 1 for ASCII letters, 2 for punctuation that is in neither contractions nor special tokens.
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(string.ascii_letters.encode())] = 1
_KINDS[[c for c in string.punctuation.encode() if chr(c) not in "'<|>"]] = 2


def words_stand_alone(tokenizer_json: str) -> bool:
    """Whether white space only separates words, so that texts can be encoded word by word."""
    spec = json.loads(tokenizer_json)
    return bool(spec["model"].get("end_of_word_suffix")) and not spec.get("post_processor") and not any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"]) for t in spec["added_tokens"])


class WordEncoder:
    """Encodes texts with ``encode``, which gives the ids of each word of a list as (flat ids, number for each word).

    Where the tokenizer allows it, words are also cut between letters and
    punctuation and lower-cased first, which leaves fewer distinct ones.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], tokenizer_json: str):
        self.encode, spec = encode, json.loads(tokenizer_json)
        marks = [t["content"].encode().lower() for t in spec["added_tokens"]]
        self.apart = _KINDS if LETTERS_APART in _strings(spec["pre_tokenizer"]) and all(
            m.startswith(b"<|") and m.endswith(b"|>") and m[2:-2].isalpha() for m in marks) else None
        self.lower = marks if "Lowercase" in _strings(spec["normalizer"]) else None
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.binary())
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and where each text's ids begin (with the end)."""
        # a special token in capitals is ordinary text, and must stay so
        lower = self.lower is not None and not any(m in text_bytes(texts)[0].tobytes().lower() for m in self.lower)
        words = split_words(texts, NOT_SPACE, lower, self.apart)
        codes, distinct = words.encode()
        if self.words.nbytes + self.ids.nbytes + self.sizes.nbytes > KEPT_BYTES:
            self._forget()
        known = pc.index_in(distinct, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = known < 0
        if new.any():
            known[new] = len(self.words) + np.arange(new.sum())
            unseen = distinct.filter(pa.array(new))
            parts = [self.encode(unseen.slice(i, ENCODED_AT_ONCE).cast(pa.string()).to_pylist()) for i in range(0, len(unseen), ENCODED_AT_ONCE)]
            self.words = pa.concat_arrays([self.words, unseen])
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
            self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in parts)])
        known = known[codes]
        sizes = self.sizes[known]
        return self.ids[expand((np.cumsum(self.sizes) - self.sizes)[known], sizes)], np.r_[0, np.cumsum(sizes)][words.first]


def _strings(spec: object) -> list[str]:
    """All strings in a part of a tokenizer's JSON."""
    if isinstance(spec, dict | list):
        return [s for part in (spec.values() if isinstance(spec, dict) else spec) for s in _strings(part)]
    return [spec] if isinstance(spec, str) else []
