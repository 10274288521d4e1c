"""Token ids of many texts by a public tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tierwise.llm.words import cut_words, strings

MOST_WORDS = 1_000_000


class WordTokenizer:
    """Encodes each distinct word once and remembers it by its fingerprint.

    Fits tokenizers that drop white space and never join what it separates, so a
    text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        #: Fingerprints of known words in order, where the ids of each begin, and how many there are.
        self._names = np.zeros(0, np.uint64)
        self._starts = self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._names, names)
        return at, np.append(self._names, np.uint64(0))[at] == names if len(self._names) else np.zeros(len(at), bool)

    def _learn(self, names: np.ndarray, words: pa.Array) -> None:
        flat, sizes = [], []
        for k in range(0, len(words), 20_000):
            for e in self._tokenizer.encode_batch_fast(words[k:k + 20_000].to_pylist(), add_special_tokens=False):
                ids = e.ids
                sizes.append(len(ids))
                flat += ids
        sizes = np.array(sizes, np.int64)
        at = np.searchsorted(self._names, names)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._names = np.insert(self._names, at, names)
        self._ids = np.concatenate([self._ids, np.array(flat, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of each text's ids; none for null."""
        words = cut_words(texts)
        names, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
        _, known = self._find(names)
        if len(self._names) + np.count_nonzero(~known) > MOST_WORDS:
            self._forget()
            known[:] = False
        if not known.all():
            self._learn(names[~known], strings(words, first[~known]))
        at, _ = self._find(names)
        starts, sizes = self._starts[at][number], self._sizes[at][number]
        before = np.cumsum(sizes) - sizes
        ids = self._ids[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]
        return ids, np.bincount(words.text_of, sizes, words.n_texts).astype(np.int64)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for a file in each Python process."""
    return WordTokenizer(path)
