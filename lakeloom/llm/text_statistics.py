"""Surface statistics of whole texts, computed in one pass per text."""

from __future__ import annotations

import numpy as np

#: Counts that ``measure_text`` returns, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Ratios that ``measure_text`` returns, in order.
RATIOS = (
    "symbol_share", "dup_line_share", "repeat_word_share", "echo_share", "distinct_share",
    "upper_share", "digit_share", "mark_share", "word_length", "log_words",
)

WINDOW = 8
_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_BLANKS = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_MARKS = np.frombuffer(b"!\"'()+,-./:;=?@[\\]^_`{}~#*$%&|<>", dtype=np.uint8)
# odd random multipliers: windows with different words get different sums but for about 1 in 2**60 pairs
_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs at least twice."""
    windows = len(hashes) - WINDOW + 1
    if windows < 2:
        return 0
    sums = np.zeros(windows, dtype=np.uint64)
    for k in range(WINDOW):
        sums += hashes[k : k + windows] * _FACTORS[k]
    order = np.sort(sums)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(sums, repeated))
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure_text(text: str) -> tuple[list[int], list[float]]:
    """The counts ``COUNTS`` and ratios ``RATIOS`` of ``text``.

    Words are runs of characters other than ASCII blanks; lines end at a line
    feed.  An empty text has zeros throughout.
    """
    raw = text.encode()
    words = raw.split()  # bytes split at exactly the six ASCII blanks
    if not words:
        return [0] * len(COUNTS), [0.0] * len(RATIOS)
    n_words = len(words)
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n_words).view(np.uint64)
    letters = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    word_chars = len(text) - int(letters[_BLANKS].sum())
    symbols = int(letters[_SYMBOLS].sum())
    seen: set[bytes] = set()
    lines = dup_lines = 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            if line in seen:
                dup_lines += 1
            seen.add(line)
    repeated = _repeated_words(hashes)
    upper, lower, digits = letters[65:91].sum(), letters[97:123].sum(), letters[48:58].sum()
    ratios = [
        symbols / word_chars,
        dup_lines / lines,
        repeated / n_words,
        float(np.count_nonzero(hashes[1:] == hashes[:-1])) / n_words,
        _distinct_share(hashes, min(n_words, 200)),
        float(upper) / max(1, int(upper + lower)),
        float(digits) / word_chars,
        float(letters[_MARKS].sum()) / word_chars,
        word_chars / n_words,
        float(np.log1p(n_words)),
    ]
    return [n_words, word_chars, symbols, dup_lines, repeated], ratios


def _distinct_share(hashes: np.ndarray, block: int) -> float:
    """Mean share of distinct words per block of ``block`` words, so that long texts compare with short ones."""
    whole = len(hashes) // block * block
    rows = np.sort(hashes[:whole].reshape(-1, block), axis=1)
    return float(1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1]) / len(rows)) / block
