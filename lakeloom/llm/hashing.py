"""Hashes of all words or windows of a text at once, the same on every machine."""

from __future__ import annotations

import hashlib

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)] = True
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown as longer texts come."""
    global _powers
    if len(_powers[0]) < size:
        room = max(size, 1 << 16)
        steps = []
        for base in (_BASE, _INVERSE):
            factors = np.full(room, base, dtype=np.uint64)
            factors[0] = 1
            steps.append(np.multiply.accumulate(factors))
        _powers = (steps[0], steps[1])
    return _powers[0][:size], _powers[1][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Polynomial hashes of any spans of a byte string, after one pass over it."""

    def __init__(self, raw: np.ndarray):
        powers, self._inverse = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` bytes, in order of its start."""
        count = len(self._sums) - size
        return (self._sums[size:] - self._sums[:count]) * self._inverse[:count]


def word_shingles(text: str | None, size: int) -> np.ndarray:
    """The set of hashes of all runs of ``size`` words, sorted.

    Words are runs of characters other than ASCII blanks.  A text with fewer
    words has one shingle of them all; one without words has none.
    """
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    blank = np.ones(len(raw) + 2, dtype=bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = mix(SpanHasher(raw).spans(starts, ends) + (ends - starts).astype(np.uint64))
    size = min(size, len(words))
    count = len(words) - size + 1
    found = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        found = mix(found * np.uint64(3) + words[k : k + count])
    return np.unique(found)


def digest(values: np.ndarray) -> bytes:
    """A 128-bit digest of an array, equal for equal arrays only."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
