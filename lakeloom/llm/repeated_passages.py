"""Removal of long passages that occur more than once in a corpus.

A passage is repeated when its bytes also start at another place, in the same
document or another.  To find such places without one index over everything,
texts are cut into segments around minimizers: every window of ``length`` bytes
belongs to the smallest hash among its short grams, so equal windows always
share that key wherever they stand.  Segments that are equal throughout are
collapsed to one with a count.  What differs within a key goes, a few megabytes
at a time, into a run-length compressed suffix index, whose matching statistics
mark the windows that start elsewhere too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table, stored
from lakeloom.llm.hashing import SpanHasher, mix
from lakeloom.llm.run_index import RunIndex

#: Bytes of segments that one index holds.
INDEX_BYTES = 1_000_000
#: Longest segment, in windows; only periodic text has longer ones.
_MAX_WINDOWS = 4096
_SEGMENT = ["key", "content", "windows"]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def segments(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, places of the key gram, key and content hash of every segment of a text.

    The segments' windows are all windows of ``length`` bytes, each once.  In
    periodic text the key gram has several places within one segment.
    """
    windows = len(raw) - length + 1
    if windows < 1:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    gram = max(1, min(48, length // 4))
    hasher = SpanHasher(raw)
    grams = mix(hasher.windows(gram))
    # the upper half of the hash decides, then the place from the left
    high = grams & np.uint64(0xFFFFFFFF00000000)
    least = _least(high | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & np.uint64(0xFFFFFFFF)
    keys = grams[least]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, windows))
    if counts.max() > _MAX_WINDOWS:
        parts = -(-counts // _MAX_WINDOWS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, counts = np.repeat(starts, parts) + within * _MAX_WINDOWS, np.repeat(counts, parts)
        counts = np.minimum(counts - within * _MAX_WINDOWS, _MAX_WINDOWS)
    content = mix(hasher.spans(starts, starts + counts + length - 1))
    places = np.add.reduceat(np.concatenate([[1], least[1:] != least[:-1]]), starts)
    places += keys[starts] == keys[starts - 1]  # a cut inside periodic text
    return starts, counts, places, keys[starts].view(np.int64), content.view(np.int64)


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Neighbouring window starts as half-open runs."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [
        {"from": int(a), "to": int(b) + 1}
        for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)])
    ]


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    max_variants: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Returns per row: the id, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the remaining bytes,
    joined) and, with ``keep_text``, those bytes as ``kept_text`` without
    characters that were cut in half.

    All occurrences are removed, the first one too; strings are judged on the
    input, and matches never cross documents.  A NULL text counts as empty;
    texts shorter than ``length`` stay whole.  Repeated rows repeat each
    other's text.  Ids may be NULL.  An empty table gives an empty one.

    Keys with more than ``max_variants`` different segments, such as the
    surroundings of a very frequent line, would overfill one index.  Their
    windows are counted one by one instead, which spreads over all tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = [F.xxhash64(id_col, text).alias("t1"), F.xxhash64(F.lit(1), id_col, text).alias("t2")]
    texts = docs.select(*marks, text.alias("text"))

    def cut(batches):
        names = ["t1", "t2", "start", "grams", *_SEGMENT]
        for batch in batches:
            found = [segments(np.frombuffer(t.as_py().encode(), dtype=np.uint8), length) for t in batch.column(2)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            start, windows, grams, key, content = (np.concatenate([f[k] for f in found] or [np.empty(0)]) for k in range(5))
            ints = [pa.array(start.astype(np.int32)), pa.array(grams.astype(np.int32)), pa.array(key.astype(np.int64)), pa.array(content.astype(np.int64)),
                    pa.array(windows.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *ints], names)

    places = stored(
        texts.mapInArrow(cut, "t1 long, t2 long, start int, grams int, key long, content long, windows int"), "segments"
    )
    contents = places.groupBy(*_SEGMENT).agg(
        F.count("*").alias("copies"), F.max("grams").alias("grams"), F.min(F.struct("t1", "t2", "start")).alias("place")
    )
    keys = contents.groupBy("key").agg(
        F.count("*").alias("variants"), F.sum(F.col("copies") * F.col("grams")).alias("all")
    ).where("all > 1")
    repeated = stored(contents.join(keys.drop("all"), "key"), "repeated")

    whole = repeated.where("copies > 1").select(
        *_SEGMENT, F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to"))).alias("runs")
    )
    differing = _segment_bytes(texts, repeated.where("variants > 1 or copies = 1"), length)
    found = whole.unionByName(_by_index(differing.where(F.col("variants") <= max_variants), length)).unionByName(
        _by_window(differing.where(F.col("variants") > max_variants), length)
    )
    shifted = F.transform(
        "runs", lambda r: F.struct((r["from"] + F.col("start")).alias("from"), (r["to"] + F.col("start")).alias("to"))
    )
    spans = places.join(found, _SEGMENT).groupBy("t1", "t2").agg(F.flatten(F.collect_list(shifted)).alias("runs"))
    marked = docs.select(id_col, *marks, text.alias("text")).join(spans, ["t1", "t2"], "left")
    return _without(marked.select(id_col, "text", "runs"), id_col, length, keep_text)


def _segment_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of one occurrence of each wanted segment."""
    entry = F.struct("place.start", *_SEGMENT, "copies", "variants")
    per_text = wanted.groupBy("place.t1", "place.t2").agg(F.collect_list(entry).alias("wanted"))
    raw = F.encode("text", "UTF-8")
    slices = F.transform(
        "wanted",
        lambda w: F.struct(
            *(w[name].alias(name) for name in [*_SEGMENT, "copies", "variants"]),
            F.substring(raw, w["start"] + 1, w["windows"] + (length - 1)).alias("bytes"),
        ),
    )
    return stored(texts.join(per_text, ["t1", "t2"]).select(F.inline(slices)), "segment-bytes")


_RUNS = "key long, content long, windows int, runs array<struct<from:int,to:int>>"


def _by_index(found: DataFrame, length: int) -> DataFrame:
    """Repeated windows of segments that occur once, by indexes over all segments of a share of the keys."""
    total = found.agg(F.sum(F.length("bytes"))).first()[0] or 0
    share = F.pmod(F.xxhash64(F.lit(2), "key"), F.lit(max(1, -(-total // INDEX_BYTES))))

    def search(group: pa.Table) -> pa.Table:
        # a text that the input repeats brings its segments several times
        names = list(zip(*(group[name].to_pylist() for name in _SEGMENT)))
        rows = list({name: k for k, name in enumerate(names)}.values())
        strings = [np.frombuffer(group["bytes"][k].as_py(), dtype=np.uint8) for k in rows]
        starts = RunIndex(strings).repeated(length)
        single = [(k, s) for k, s in zip(rows, starts) if len(s) and group["copies"][k].as_py() == 1]
        picked = group.select(_SEGMENT).take(pa.array([k for k, _ in single], pa.int64()))
        runs = pa.array([_runs(s) for _, s in single], pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
        return picked.append_column("runs", runs)

    return found.withColumn("share", share).groupBy("share").applyInArrow(search, _RUNS)


def _by_window(found: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many different segments, by counting every window."""

    def windows(batches):
        for batch in batches:
            strings = [np.frombuffer(b.as_py(), dtype=np.uint8) for b in batch.column(4)]
            hashes = [mix(SpanHasher(s).windows(length)).view(np.int64) for s in strings]
            sizes = [len(h) for h in hashes]
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            start = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes] or [np.empty(0, dtype=np.int32)])
            arrays = [batch.column(k).take(row) for k in range(4)]
            window = np.concatenate(hashes or [np.empty(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(start), pa.array(window)],
                                             [*_SEGMENT, "copies", "start", "window"])

    every = found.select(*_SEGMENT, "copies", "bytes").distinct().mapInArrow(
        windows, "key long, content long, windows int, copies long, start int, window long"
    )
    often = every.groupBy("key", "window").agg(F.sum("copies").alias("all")).where("all > 1").drop("all")
    starts = every.where("copies = 1").join(often, ["key", "window"]).groupBy(*_SEGMENT).agg(
        F.transform(F.collect_list("start"), lambda s: F.struct(s.alias("from"), (s + 1).alias("to"))).alias("runs")
    )
    return starts


def _without(marked: DataFrame, id_col: str, length: int, keep_text: bool) -> DataFrame:
    kind = marked.schema[id_col].dataType.simpleString()

    def strip(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                edges = np.zeros(len(raw) + 1, dtype=np.int64)
                if runs.is_valid and len(runs):
                    entries = runs.values
                    np.add.at(edges, entries.field("from").to_numpy(), 1)
                    np.add.at(edges, entries.field("to").to_numpy() + (length - 1), -1)
                removed = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
                kept = raw[~removed].tobytes()
                rows.append((len(raw), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            sizes, removed, spans, digests, kept = zip(*rows) if rows else ([],) * 5
            arrays = [batch.column(0), *(pa.array(v, pa.int64()) for v in (sizes, removed, spans)), pa.array(digests, pa.string())]
            names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if keep_text:
                arrays.append(pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()))
                names.append("kept_text")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return marked.mapInArrow(strip, schema + (", kept_text string" if keep_text else ""))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), keep_text=False)
