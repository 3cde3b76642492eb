"""Finds documents with equal texts by recipes: ordered lists of the chunks a text consists of.

Texts are cut where their own content says so, so equal texts give equal chunks.
Every chunk is named by a short digest.  Each digest is checked to stand for one
content only; this is the only step that moves texts, and it moves a chunk once
per task however often it occurs.  From then on documents are compared, grouped
and joined by their recipes alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table, stored

#: Chunks have about 2 KB on average, and at most LONGEST bytes.
_CUT_BITS = 11
SHORTEST, LONGEST = 256, 1 << 16
_WINDOW = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

Digest = Callable[[bytes, int], bytes]


def chunk_digest(content: bytes, salt: int) -> bytes:
    return hashlib.blake2b(content, digest_size=16, salt=salt.to_bytes(8, "little")).digest()


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with every run of ASCII blanks replaced by one space."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    blank = _BLANK[raw]
    kept = ~blank
    kept[:1] = True
    kept[1:] |= ~blank[:-1]
    return np.where(blank, np.uint8(32), raw)[kept].tobytes()


def chunks(raw: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text after every window of bytes whose hash ends the chunk.

    A cut needs ``SHORTEST`` bytes without another before it; chunks that would
    exceed ``LONGEST`` bytes are cut at that length.
    """
    found = []
    for at in range(0, len(raw) - _WINDOW + 1, step):
        size = min(step, len(raw) - _WINDOW + 1 - at)
        windows = np.ndarray((size,), "<u8", raw, at, (1,))
        found.append(np.flatnonzero(windows * _FACTOR >> np.uint64(64 - _CUT_BITS) == 0) + at + _WINDOW)
    ends = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
    start = 0
    for end in [*ends[np.diff(ends, prepend=-SHORTEST) >= SHORTEST].tolist(), len(raw)]:
        while start < end:
            yield raw[start : min(end, start + LONGEST)]
            start = min(end, start + LONGEST)


def _recipes(docs: DataFrame, id_col: str, text_col: str, digest: Digest, salt: int) -> DataFrame:
    """Per row: id, recipe, a digest of the recipe as its key, and the SHA-256 of the normalised text."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            keys, recipes, hashes = [], [], []
            for text in batch.column(1):
                raw = normalised(text.as_py())
                recipe = b"".join(digest(chunk, salt) for chunk in chunks(raw))
                keys.append(digest(recipe, salt))
                recipes.append(recipe)
                hashes.append(hashlib.sha256(raw).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(recipes, pa.binary()), pa.array(hashes)],
                ["id", "key", "recipe", "sha256"],
            )

    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, key binary, recipe binary, sha256 string")


def _contents(docs: DataFrame, text_col: str, digest: Digest, salt: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for text in batch.column(0):
                found = list(chunks(normalised(text.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest(chunk, salt) for chunk in found], pa.binary()), pa.array(found, pa.binary())],
                    ["name", "content"],
                )

    return docs.select(text_col).mapInArrow(cut, "name binary, content binary")


def _ambiguous(named: DataFrame, name: str, content: str) -> bool:
    """Whether some name stands for different contents."""
    ends = named.groupBy(name).agg(F.min(content).alias("first"), F.max(content).alias("last"))
    return ends.where("first != last").count() > 0


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """Join every row to its group; ``size`` is the column with the number of rows of a group.

    Groups with over one in ``share`` of all rows, so fewer than ``share``, are
    broadcast: their rows stay where they are instead of meeting in one task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * share > total
    hot = groups.where(large)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~large), key)
    return rows.join(F.broadcast(hot), key).unionByName(others)


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Digest = chunk_digest
) -> DataFrame:
    """Group rows whose texts are equal once each run of ASCII blanks counts as one space.

    Returns per row: the id, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` (true for one row of each group, with that id) and ``text_sha256`` of
    the normalised text.

    NULL counts as an empty text.  Ids may be NULL or repeated: a NULL id comes
    after all others, and of rows with the same smallest id one is kept.  Other
    columns are ignored.  An empty table gives an empty one.

    Should two different chunks or recipes share a digest, all are named anew with
    another salt, so the result is exact.  ``digest`` maps bytes and salt to a name.
    """
    for salt in count():
        # the row number is fixed once the table is stored
        rows = _recipes(docs, id_col, text_col, digest, salt).withColumn("row", F.monotonically_increasing_id())
        rows = stored(rows, "recipes")
        if not _ambiguous(rows, "key", "recipe") and not _ambiguous(
            _contents(docs, text_col, digest, salt), "name", "content"
        ):
            break
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    groups = stored(
        rows.groupBy("key").agg(first, F.count("*").alias("group_size")).select(
            "key", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"
        ),
        "copy-groups",
    )
    return join_groups(rows.drop("recipe"), groups, "key", "group_size").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return find_copies(read_table(spark, tables_dir, "documents"))
