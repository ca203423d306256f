"""A minimal perfect hash over terms, for looking up all terms of a text at once.

Terms are spans of one byte buffer and are read eight bytes at a time, all spans in step, so every
operation is one NumPy call over many terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOM = 1.5  # places per key on each level
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Spans:
    """Terms as parts of a buffer that has at least eight more bytes behind the last of them."""

    buffer: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, terms: list[bytes]) -> Spans:
        lengths = np.array([len(t) for t in terms], np.int64)
        return cls(np.frombuffer(b"".join(terms) + bytes(8), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def __getitem__(self, chosen: np.ndarray) -> Spans:
        return Spans(self.buffer, self.starts[chosen], self.lengths[chosen])

    def words(self, k: int) -> np.ndarray:
        """Bytes 8k to 8k + 7 of every term as one number, zero beyond the term's end."""
        eight = np.ndarray((len(self.buffer) - 7,), "<u8", self.buffer, strides=(1,))
        cut = np.clip(8 * (8 * (k + 1) - self.lengths), 0, 63).astype(np.uint64)
        return eight[self.starts + 8 * k] & (FULL >> cut)

    def hashes(self) -> np.ndarray:
        h = _mixed(self.lengths.astype(np.uint64) + MIX)
        left, k = np.arange(len(h)), 0
        while len(left := left[self.lengths[left] > 8 * k]):
            h[left] = _mixed(h[left] ^ self[left].words(k))
            k += 1
        return h

    def equal(self, other: Spans) -> np.ndarray:
        """Whether each term has the same bytes as the other's term at its place."""
        same = self.lengths == other.lengths
        left, k = np.flatnonzero(same), 0
        while len(left := left[self.lengths[left] > 8 * k]):
            differs = self[left].words(k) != other[left].words(k)
            same[left[differs]] = False
            left, k = left[~differs], k + 1
        return same


class PerfectHash:
    """Numbers `size` distinct terms from 0 without gaps; any other term gets -1.

    Each level has a table of places.  A key that is alone on its place stays there, and the others try the
    next level.  The term found for a place is compared with the stored key, so no other term can pass.
    """

    def __init__(self, terms: list[bytes]):
        self.keys, self.size, self.levels = Spans.of(terms), len(terms), []
        hashes, left = self.keys.hashes(), np.arange(self.size)
        if len(np.unique(hashes)) < self.size:
            raise ValueError("terms repeat or share a 64-bit hash")
        while len(left):
            places = self._places(hashes[left], len(self.levels), int(len(left) * ROOM) + 1)
            table = np.full(int(len(left) * ROOM) + 1, -1, np.int32)
            alone = np.bincount(places, minlength=len(table))[places] == 1
            table[places[alone]] = left[alone]
            self.levels.append(table)
            left = left[~alone]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        own = np.uint64((level + 1) * int(MIX) & int(FULL))
        return (_mixed(hashes + own) % np.uint64(size)).astype(np.int64)

    def number(self, terms: Spans, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, or -1."""
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, table in enumerate(self.levels):
            found[left] = table[self._places(hashes[left], level, len(table))]
            left = left[found[left] < 0]
        some = np.flatnonzero(found >= 0)
        found[some[~terms[some].equal(self.keys[found[some]])]] = -1
        return found
