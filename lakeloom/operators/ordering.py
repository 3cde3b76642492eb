"""Global positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`with_position` instead range-sorts the rows across all
partitions, takes each row's index inside its partition from
``monotonically_increasing_id`` (whose low 33 bits count rows within a
partition), adds the number of rows in all earlier partitions, and so
numbers rows 1..n in sort order.  The per-partition counts form a table
with one row per partition, a size bound that does not grow with the data,
so it is safe to broadcast.  The sorted rows are checkpointed to the
session's checkpoint folder so the sort runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.workspace import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a bigint ``name`` numbering rows 1..n in ``order`` (make it total)."""
    shared_dir(df.sparkSession)  # make sure a checkpoint folder is configured
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + local + 1).alias(name)
    )
