"""Fast splitting of long texts into words, and word counts that stay within memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator


def blank_outside(letters: bytes) -> bytes:
    """A translation table: A-Z in lower case, the other ``letters`` as they are, all else a blank."""
    kept = set(letters)
    return bytes((c + 32 if 65 <= c <= 90 else c) if c in kept else 32 for c in range(256))


def word_lists(raw: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``raw`` after translation by ``table``, in lists from pieces of about ``size`` bytes.

    Pieces end at blanks, so no word is cut.
    """
    raw = raw.translate(table)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + size)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


class Tally:
    """Counters per group that are handed on and emptied once they hold ``most`` entries."""

    def __init__(self, most: int = 1 << 20):
        self.most = most
        self.counters: dict[object, Counter] = {}

    def of(self, group: object) -> Counter:
        found = self.counters.get(group)
        if found is None:
            found = self.counters[group] = Counter()
        return found

    def full(self) -> bool:
        return sum(map(len, self.counters.values())) >= self.most

    def drain(self) -> dict[object, Counter]:
        found, self.counters = self.counters, {}
        return found
