"""Interpolated modified Kneser-Ney model of letter n-grams.

Bytes of UTF-8 text are folded into few symbols: white space, the letters a to z,
digits, other ASCII characters, and eight classes for the last bytes of other
characters. So an n-gram is a small number, and a model of order 4 has under two
million entries, however much text it was counted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.words import slices

SYMBOLS = 37
_SKIPPED = 255
_CODE = np.full(256, 28, np.uint8)
_CODE[[0x20, *range(0x09, 0x0E)]] = 0
_CODE[ord("0"):ord("9") + 1] = 27
for _first in "aA":
    _CODE[ord(_first):ord(_first) + 26] = np.arange(1, 27)
_CODE[0x80:0xC0] = 29 + np.arange(64) % 8
_CODE[0xC0:] = _SKIPPED


def letter_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each n-gram of symbols in order, and which text it is from."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    codes = _CODE[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    real = codes != _SKIPPED
    codes, text = codes[real].astype(np.int32), text[real]
    n = max(0, len(codes) - order + 1)
    grams = np.zeros(n, np.int32)
    for k in range(order):
        grams = grams * SYMBOLS + codes[k:k + n]
    whole = text[:n] == text[order - 1:order - 1 + n]
    return grams[whole], text[:n][whole]


def gram_counts(docs: DataFrame, order: int) -> np.ndarray:
    """How often each n-gram occurs in all texts; summed in tasks, then by n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** order, np.int64)
        for batch in slices(batches):
            total += np.bincount(letter_grams(batch.column("text"), order)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["gram", "n"])

    rows = (docs.select("text").mapInArrow(count, "gram int, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SYMBOLS ** order, np.int64)
    counts[rows.column("gram").to_numpy()] = rows.column("n").to_numpy()
    return counts


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from the counts of counts."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.array([0, np.clip(1 - 2 * y * n2 / n1, 0.1, 1), np.clip(2 - 3 * y * n3 / n2, 0.1, 2),
                     np.clip(3 - 4 * y * n4 / n3, 0.1, 3)])


def kneser_ney(counts: np.ndarray, order: int) -> np.ndarray:
    """Bits that each n-gram's last symbol costs after the ones before it.

    Shorter n-grams count by how many symbols they are seen after.
    """
    levels = [counts.reshape((SYMBOLS,) * order)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(0))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        off = _discounts(level)[np.minimum(level, 3)]
        total = level.sum(-1, keepdims=True)
        seen = np.maximum(total, 1)
        spare = np.where(total > 0, off.sum(-1, keepdims=True) / seen, 1.0)
        chance = (level - off) / seen + spare * chance
    return -np.log2(chance).ravel().astype(np.float32)
