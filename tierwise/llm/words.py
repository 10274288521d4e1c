"""Words of many texts at once, as NumPy arrays over Arrow's text buffers.

A word is a longest run of characters other than the six ASCII white-space
characters (space and 0x09 to 0x0D). All of them are single bytes in UTF-8, so
words are cut on bytes, without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection with good avalanche)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def joined(a: np.ndarray, b: np.ndarray | int, seed: int = 0) -> np.ndarray:
    """An order-sensitive 64-bit fingerprint of each pair ``(a, b)``."""
    b = np.asarray(b).astype(np.uint64)
    return mixed(mixed(a + np.uint64(0x9E3779B97F4A7C15 + 2 * seed)) * np.uint64(3) + b)


def _weights(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(seed)) | np.uint64(1)


@dataclass
class Words:
    """The words of some texts. ``text_of`` gives each word's text by number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)

    def firsts(self) -> np.ndarray:
        """Number of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())]).astype(np.int64)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sizes = self.ends - self.starts
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        within = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = self.data[within + np.repeat(self.starts, sizes)]
        terms = _weights(256, seed + 1)[letters]
        terms *= _weights(int(sizes.max()), seed + 2)[within]
        return mixed(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


def cut_words(texts: pa.Array, lower: bool = False, word_byte: np.ndarray = _WORD_BYTE) -> Words:
    """Cut texts into words; a null text has none. ``lower`` folds A to Z only.

    ``word_byte`` tells for each of the 256 bytes whether words hold it.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = word_byte[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1,
                 np.searchsorted(offsets, starts, "right") - 1, len(texts))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = batch.column(column)
        sizes = np.asarray(pc.binary_length(sizes).fill_null(0), np.int64)
        piece = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def strings(words: Words, which: np.ndarray) -> pa.Array:
    """The given words as an Arrow column."""
    sizes = (words.ends - words.starts)[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.starts[which], sizes)
    return pa.StringArray.from_buffers(
        len(which), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(words.data[at])))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column with ``counts[i]`` of the values in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct word, and for every word the number of its distinct one."""
    _, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return first, number
