"""Minimal perfect hashing: ``n`` known keys onto the slots 0 to n - 1.

Keys are dealt into a bitmap; those that meet no other key there stay, the rest go on
to a smaller bitmap, until none is left. A key's slot is the number of set bits before
its own (Limasset et al., 2017). The keys are stored by slot, so strangers are told apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.words import joined

ROOM = 1.6


class PerfectHash:
    """Slots of distinct strings. ``hashes`` are their 64-bit fingerprints."""

    def __init__(self, keys: pa.Array, hashes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        slots, left, taken = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        while len(left):
            at = self._place(hashes[left], len(self.levels), int(len(left) * ROOM) + 1)
            met = np.bincount(at, minlength=int(len(left) * ROOM) + 1)
            alone = met == 1
            before = np.cumsum(alone) - alone + taken
            self.levels.append((np.packbits(alone), before[::64].astype(np.int64)))
            stays = alone[at]
            slots[left[stays]] = before[at[stays]]
            taken += int(stays.sum())
            left = left[~stays]
            if len(self.levels) > 200:
                raise ValueError("keys with equal fingerprints")
        self.sizes = [int(n) for n in self._sizes(slots)]
        self.keys = keys.take(pa.array(np.argsort(slots)))

    def _sizes(self, slots: np.ndarray):
        left = len(slots)
        for bits, _ in self.levels:
            yield int(left * ROOM) + 1
            left -= int(np.bitwise_count(bits).sum())

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (joined(hashes, level, 23) % np.uint64(size)).astype(np.int64)

    def slots(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, or -1 if it isn't a key."""
        out, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, ((bits, before), size) in enumerate(zip(self.levels, self.sizes)):
            at = self._place(hashes[left], level, size)
            here = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            out[left[here]] = _rank(bits, before, at[here])
            left = left[~here]
        known = np.flatnonzero(out >= 0)
        same = pc.equal(self.keys.take(pa.array(out[known])), words.take(pa.array(known)))
        out[known[~np.asarray(same, bool)]] = -1
        return out


def _rank(bits: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of set bits before each place: a stored count every 64 bits and the rest."""
    block = at >> 6
    padded = np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)]).reshape(-1, 8)
    words = padded.view(">u8").ravel().astype(np.uint64)
    used = (at & 63).astype(np.uint64)
    ahead = np.where(used > 0, words[block] >> (np.uint64(64) - np.maximum(used, np.uint64(1))), np.uint64(0))
    return before[block] + np.bitwise_count(ahead).astype(np.int64)
