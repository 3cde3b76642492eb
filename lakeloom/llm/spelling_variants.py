"""Groups the spellings of a word: each word points to a far more frequent one that is a letter away.

A word is seen as the multiset of its letters, that is, as a binary vector with
one position for every occurrence of every letter.  One inserted, deleted or
replaced letter changes at most two positions.  The positions are dealt into
``PARTS`` parts, so two words of one length that are a letter apart agree on all
parts but two, and a word and a longer one agree on all parts but one.  The
signatures of a word enumerate what is left when those parts are taken out.
Words that share a signature meet in an equi-join and are compared there.

Joins are sort-merge joins by hint.  Both sides grow with the vocabulary, but their
estimated sizes come from small, well compressed files, and by those Spark would
broadcast them, signatures included, through the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import stored
from lakeloom.llm.hashing import mix
from lakeloom.llm.words import Tally, blank_outside, word_lists

#: Letters of a word: A-Z, a-z and U+00C0 to U+00FF, in Latin-1.
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
PARTS = 6
_TABLE = blank_outside(LETTERS)


def count_words(docs: DataFrame, min_letters: int = 6, text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A-Z in lower case."""

    def count(batches):
        tally = Tally()

        def rows():
            found = tally.drain().get(None, {})
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # characters outside Latin-1 become question marks, which no word holds
                for words in word_lists((text.as_py() or "").encode("latin-1", "replace"), _TABLE):
                    tally.of(None).update([word for word in words if len(word) >= min_letters])
                    if tally.full():
                        yield rows()
        yield rows()

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str]) -> np.ndarray:
    """Hashed signatures of every word (words x signatures).

    Equal values only name candidates, so a collision of hashes does no harm.
    """
    sizes = np.array([len(word) for word in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).astype(np.int64)
    order = np.lexsort((letters, owner))
    letters = letters[order]
    # which occurrence of its letter in its word each one is
    fresh = np.ones(len(letters), dtype=bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(letters))
    nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
    values = mix(((letters << 32) + nth + 1).astype(np.uint64))
    parts = np.zeros((len(words), PARTS), dtype=np.uint64)
    np.add.at(parts, (owner, (letters + 3 * nth) % PARTS), values)

    rest = parts.sum(axis=1, dtype=np.uint64)
    length = sizes.astype(np.uint64)
    found = []
    for kind, (a, b) in enumerate(combinations(range(PARTS), 2)):
        found.append(mix(rest - parts[:, a] - parts[:, b] + mix(length * np.uint64(64) + np.uint64(kind + 1))))
    for a in range(PARTS):
        for shorter in (length, length - np.uint64(1)):
            found.append(mix(rest - parts[:, a] + mix(shorter * np.uint64(64) + np.uint64(63 - a))))
    return np.stack(found, axis=1).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the distinct words in column ``word`` that differ by one letter, each once."""

    def sign(batches):
        for batch in batches:
            found = signatures(batch.column(0).to_pylist())
            lists = pa.ListArray.from_arrays(
                np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), pa.array(found.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["word", "signatures"])

    signed = words.select("word").mapInArrow(sign, "word string, signatures array<long>")
    signed = signed.select(F.explode("signatures").alias("signature"), "word")
    a, b = signed.toDF("signature", "a"), signed.toDF("signature", "b").hint("merge")
    close = "a < b and abs(length(a) - length(b)) <= 1 and levenshtein(a, b, 1) = 1"
    return a.join(b, "signature").where(close).select("a", "b").distinct()


def group_variants(
    docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """The frequent words of all texts, each with the spelling it seems to be a variant of.

    A word is a maximal run of letters (ASCII and U+00C0 to U+00FF, A-Z in lower
    case) with ``min_letters`` or more that occurs ``min_count`` times or more.
    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  Returns per word:

    * ``form``: the near word with most occurrences (ties: the first in
      code-point order), if it occurs ``ratio`` times as often; otherwise NULL
    * ``root``: where the forms lead in the end, the word itself if it has none
    * ``n`` and ``form_n``: occurrences of the word and of its form
    * ``n_near``: number of near words

    A NULL or empty text has no words; repeated rows count again; other columns
    are ignored.  An empty table gives an empty one.
    """
    words = stored(count_words(docs, min_letters, text_col).where(F.col("n") >= min_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # most occurrences first, then the smallest word
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = both.join(counts.hint("merge"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.less") >= F.col("n") * ratio
    formed = stored(
        words.join(nearest.hint("merge"), "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return formed.join(_roots(formed).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame) -> DataFrame:
    """The last form of every word that has one.

    Each round doubles the steps taken.  Counts grow with every form, so chains
    are short: with a ratio of 5, 10**12 occurrences allow 17 steps, or 5 rounds.
    """
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next").hint("merge")
        moved = stored(
            roots.join(ahead, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
