"""Byte-level BPE ids of whole documents, huge ones included.

A huge text is encoded in overlapping chunks, so memory stays bounded, and the
chunks are joined where both encodings provably agree with that of the whole
text.  Merges never cross from one word to the next, and the splitting pattern
never puts a non-blank character and a following blank into one word.  So a
token start at such a blank is a start in the encoding of the whole text,
whatever surrounds the chunk.  If the overlap holds no such place, it is
widened until it does.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.common import read_table, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"

# The word-splitting pattern of this family of vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself, or the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes text with the byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Gives the ids that the ``tokenizers`` library gives without added begin or
    end tokens; special strings inside a text become their special ids.
    """

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if not plain.items() <= (spec["pre_tokenizer"] or {}).items() or spec["normalizer"]:
            raise ValueError(f"{vocabulary_file}: not a plain byte-level vocabulary")
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.longest_special = max(map(len, special), default=0)
        if any(re.search(r"\s", s) for s in special):
            raise ValueError(f"{vocabulary_file}: special tokens with blanks are not supported")
        sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in ranks.items():
            sizes[i] = len(token)
        for token, i in special.items():
            sizes[i] = len(token.encode())
        self.sizes = sizes

    def _whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def ids(self, text: str, chunk: int = 1 << 16, overlap: int = 256) -> np.ndarray:
        """All ids of ``text``; more than ``chunk`` characters are encoded in overlapping chunks."""
        return np.concatenate(list(self.runs(text, chunk, overlap))) if len(text) > chunk else self._whole(text)

    def runs(self, text: str, chunk: int, overlap: int):
        """Consecutive runs of ids that together are the ids of ``text``."""
        start, end = 0, min(chunk, len(text))
        left = self._whole(text[:end])
        while end < len(text):
            width, joint = overlap, None
            while joint is None and end - width > start:
                following = end - width
                stop = min(end + chunk, len(text))
                right = self._whole(text[following:stop])
                joint = self._joint(text, start, end, left, following, right)
                width *= 2
            if joint is None:  # one word fills the chunk: take a longer chunk from the same start
                end = min(start + 2 * (end - start), len(text))
                left = self._whole(text[start:end])
                continue
            yield left[: joint[0]]
            skipped = int(self.sizes[right[: joint[1]]].sum())
            start = following + len(text[following:stop].encode()[:skipped].decode())
            left, end = right[joint[1] :], stop
        yield left

    _WORD_END = re.compile(r"(?<=\S)\s")

    def _joint(self, text, start, end, left, following, right) -> tuple[int, int] | None:
        """How many ids of ``left`` come before the last shared boundary, and how many of ``right``."""
        # a special string may be cut at the end of the left chunk
        safe = end - self.longest_special
        places = [m.start() for m in self._WORD_END.finditer(text, following + 1, max(safe, following + 1))]
        left_ends = np.cumsum(self.sizes[left])
        right_ends = np.cumsum(self.sizes[right])
        for place in reversed(places):
            before_left = len(text[start:place].encode())
            before_right = len(text[following:place].encode())
            i = int(np.searchsorted(left_ends, before_left))
            j = int(np.searchsorted(right_ends, before_right))
            if i < len(left) and j < len(right) and left_ends[i] == before_left and right_ends[j] == before_right:
                return i + 1, j + 1
        return None


@lru_cache(maxsize=2)
def encoder(vocabulary_file: str) -> ByteEncoder:
    """The encoder of a vocabulary file, built once per process."""
    return ByteEncoder(vocabulary_file)


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 1 << 16,
    overlap: int = 256,
) -> DataFrame:
    """Number of tokens of every document.

    Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A NULL text counts as empty: no bytes, no
    tokens.  Repeated rows are counted each; an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches):
        tokens = encoder(vocabulary_file)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode()))
                if len(text) > chunk:
                    n_tokens.append(sum(len(run) for run in tokens.runs(text, chunk, overlap)))
                else:
                    n_tokens.append(len(tokens.ids(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens], pa.bool_())],
                [id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(count, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(VOCABULARY))
