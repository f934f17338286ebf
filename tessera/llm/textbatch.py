"""Words of a whole Arrow batch of texts at once.

A batch of strings is one byte buffer with offsets.  Word boundaries are found
on that buffer with NumPy, and the words become an Arrow array over the same
buffer, so that looking them up or encoding them never makes Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20  #: text handled at a time inside a task, so that memory stays bounded

_ALL = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = (_ALL >= 128) | ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122))
#: Everything but the space and the characters 9 to 13.
NOT_SPACE = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))


@dataclass
class Words:
    """The words of a batch: ``first[d]`` to ``first[d + 1]`` are those of row ``d``."""

    data: np.ndarray    # bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # one past its last byte
    first: np.ndarray   # index of each row's first word, and the number of words
    edges: np.ndarray   # first byte of each row, and the number of bytes

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        """Words and the separators between them in turn: every second element is a word."""
        n = len(self)
        if not n:
            return pa.array([], pa.binary())
        offsets = np.empty(2 * n, np.int32)
        offsets[0::2], offsets[1::2] = self.starts, self.ends
        return pa.Array.from_buffers(pa.binary(), 2 * n - 1,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(self.data)])

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each word, and the distinct strings that the codes stand for."""
        coded = self.array().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)[::2]
        used = np.zeros(len(coded.dictionary), bool)  # separators have codes too
        used[codes] = True
        return (np.cumsum(used) - 1)[codes], coded.dictionary.filter(pa.array(used))

    def lookup(self, vocabulary: pa.Array) -> np.ndarray:
        """Position of each word in ``vocabulary`` plus 1, or 0 for a word that it lacks."""
        found = pc.fill_null(pc.index_in(self.array(), value_set=vocabulary), -1)
        return found.to_numpy(zero_copy_only=False)[::2].astype(np.int32) + 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each row's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool, apart: np.ndarray | None = None) -> Words:
    """Cut texts into maximal runs of ``word_bytes``; ``lower`` turns A-Z into a-z.

    With ``apart``, a class for each byte, words also end between neighbours of the classes 1 and 2.
    """
    raw, offsets = text_bytes(texts)
    inside = word_bytes[raw]
    edge = offsets[(offsets > 0) & (offsets < len(raw))]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(raw):
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        before[edge] = False
        after[edge - 1] = False
        if apart is not None:
            kinds = apart[raw]
            cut = np.flatnonzero(kinds[:-1] + kinds[1:] == 3)
            cut = cut[kinds[cut] > 0]
            cut = cut[kinds[cut + 1] > 0]
            after[cut] = before[cut + 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(LOWER_ASCII[raw] if lower else raw, starts, ends, np.searchsorted(starts, offsets), offsets)


def expand(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, as many as ``sizes`` says, one run after the other."""
    return np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                   limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
