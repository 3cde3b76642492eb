"""Keep a current table up to date from a stream by merging each micro-batch by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lakeloom.operators.refine import dedup
from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import PartedTable
from lakeloom.streaming.extract import finish


def stream_upsert(
    stream: DataFrame,
    lake: Lake,
    layer: str,
    pipeline: str,
    table: str,
    key: Sequence[str],
    latest_by: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Upsert each micro-batch of ``stream`` into a lake table by ``key``.

    A stored row is replaced only by a strictly later ``latest_by`` copy, so
    late or replayed batches never roll a row back, and the final table is
    the same whatever the arrival order or batching.  The table is kept in
    parts, of which a merge rewrites only those that change; each merge is a new
    version, so readers never see a half-merged table.
    """
    stored = PartedTable(lake, layer, pipeline, table, key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(batch)
        stored.upsert(dedup(batch, key, latest_by), latest_by, ties_win=False)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_seconds, f"upsert stream into {layer}.{pipeline}.{table}")
