"""Streaming selective extraction into an append-only bronze table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeloom.operators.extract import project, semi_join, stamp_audit
from lakeloom.sources.readers import stream_source


class StreamUnfinished(RuntimeError):
    """A stream was stopped by its time limit; a rerun resumes with the files not yet read."""


def finish(query: StreamingQuery, timeout_seconds: float | None, what: str) -> None:
    """Wait until a stream has read all its input; an error if it failed or ran out of time."""
    done = query.awaitTermination(timeout_seconds) if timeout_seconds is not None else query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{what} failed: {query.exception()}")
    if done is False:
        query.stop()
        raise StreamUnfinished(f"{what} was not finished after {timeout_seconds} s")


def definition_tag(*parts: object) -> str:
    """A short name for how a stream extracts: its source, reader options, filter and projection."""
    return hashlib.blake2b(repr(parts).encode(), digest_size=6).hexdigest()


def keys_tag(keys: DataFrame) -> str:
    """A short name for a set of distinct keys, another one whenever the set changes."""
    column = keys.columns[0]
    total = F.sum(F.xxhash64(column).cast("decimal(38,0)"))
    count, value = keys.where(F.col(column).isNotNull()).agg(F.count("*"), total).first()
    return f"{count:x}{int(value or 0) % (1 << 64):016x}"


def stream_extract(
    spark: SparkSession,
    source: str,
    fmt: str,
    schema: T.StructType | str,
    sink: str,
    checkpoint: str,
    *,
    options: Mapping[str, object] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    predicate: str | None = None,
    select: Sequence[str] = (),
    keys: DataFrame | None = None,
    column: str | None = None,
    key_column: str | None = None,
    drop_repeats: bool = False,
    source_file: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Extract rows from files under ``source`` into the parquet folder ``sink``.

    Steps per micro-batch: ``prepare``, row filter, projection, semi-join against the
    static ``keys`` (rows whose ``column`` equals a ``key_column`` value of
    ``keys``; the default is the same name), removal of
    exact repeats across all batches (state holds the distinct extracted
    rows, i.e. the size of the result, not of the source), then audit
    columns.  The file sink commits each batch once; a restart from
    ``checkpoint`` resumes with the files not yet committed.
    """
    stream = stream_source(spark, source, fmt, schema, options, max_files_per_trigger)
    if prepare:
        stream = prepare(stream)
    if predicate:
        stream = stream.where(predicate)
    if select:
        stream = project(stream, select)
    if keys is not None:
        # sizes are not measured in a stream, and many keys must not pass through the driver
        stream = semi_join(stream, keys.hint("merge"), column, key_column)
    if drop_repeats:
        stream = stream.dropDuplicates()
    if source_file is not None:
        stream = stamp_audit(stream, source_file)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_seconds, f"stream into {sink}")
