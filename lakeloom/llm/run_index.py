"""A run-length compressed suffix index that finds long repeats inside a set of byte strings."""

from __future__ import annotations

import numpy as np

from lakeloom.llm.hashing import SpanHasher

_END, _BREAK = 0, 1  # symbols below those of bytes, which start at 2


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by sorting prefixes that grow by two or three times."""
    size, packed = len(symbols), 7
    padded = np.concatenate([symbols, np.full(packed, _END)]).astype(np.int64)
    key = np.zeros(size, dtype=np.int64)
    for k in range(packed):
        key = key << 9 | padded[k : k + size]
    reach, bits = packed, int(size + 1).bit_length()
    parts = max(2, min(3, 63 // bits))
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == size - 1:
            return order
        key = rank + 1
        for part in range(1, parts):
            following = np.zeros(size, dtype=np.int64)
            following[: max(size - part * reach, 0)] = rank[part * reach :] + 1
            key = key << bits | following
        reach *= parts


class RunIndex:
    """Burrows-Wheeler transform of several strings, kept as runs.

    For each run it samples the text positions of its two ends and how much of
    the text there matches the neighbouring suffix.  Inside a run both suffixes
    have the same character before them, so one position earlier they match by
    one character more.  The samples therefore give the longest match of every
    position: the last sample before it, less the distance.
    """

    def __init__(self, strings: list[np.ndarray]):
        lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.size = int((lengths + 1).sum())
        text = np.full(self.size, _BREAK, dtype=np.int64)
        for start, string in zip(self.starts, strings):
            text[start : start + len(string)] = string.astype(np.int64) + 2
        order = suffix_order(text)
        before = text[order - 1]
        before[order == 0] = -1
        # a match never runs into the next string, so each string's first position is a run of its own
        heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == _BREAK)) + 1
        rest = np.repeat(self.starts + lengths, lengths + 1) - np.arange(self.size)
        lower, upper = order[heads - 1], order[heads]
        matches = self._matches(SpanHasher(text), lower, upper, rest)
        #: number of runs
        self.runs = len(heads) + 1
        # the last position of a run against the suffix after it, the first against the one before
        self.samples = [
            (np.append(lower, order[-1]), np.append(np.minimum(matches, rest[lower]), 0)),
            (np.append(upper, order[0]), np.append(np.minimum(matches, rest[upper]), 0)),
        ]

    @staticmethod
    def _matches(hasher: SpanHasher, first: np.ndarray, second: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Length of the common prefix from each pair of positions, up to the end of the shorter string."""
        low, high = np.zeros(len(first), dtype=np.int64), np.minimum(rest[first], rest[second])
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            a, b, middle = first[open_], second[open_], (low[open_] + high[open_] + 1) // 2
            same = hasher.spans(a, a + middle) == hasher.spans(b, b + middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1

    def matching_statistics(self) -> np.ndarray:
        """For every position of the joined text: the longest match that also starts at another position."""
        places = np.arange(self.size)
        best = np.zeros(self.size, dtype=np.int64)
        for positions, lengths in self.samples:
            sample = np.zeros(self.size, dtype=np.int64)
            sample[positions] = lengths
            last = np.zeros(self.size, dtype=np.int64)
            last[positions] = positions
            last = np.maximum.accumulate(last)
            np.maximum(best, sample[last] - (places - last), out=best)
        return best

    def repeated(self, length: int) -> list[np.ndarray]:
        """Per string the positions at which ``length`` bytes start that also start elsewhere."""
        found = np.flatnonzero(self.matching_statistics() >= length)
        cuts = np.searchsorted(found, np.append(self.starts, self.size))
        return [found[a:b] - start for a, b, start in zip(cuts, cuts[1:], self.starts)]
