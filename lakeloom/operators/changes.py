"""Incremental loads: merge by key, change capture between snapshots, version history.

These replace full overwrites when a table is kept current batch by batch.
All are joins or aggregations keyed on the table key, so they shuffle once
on the key and never gather a key's rows beyond its own versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def merge_latest(
    current: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    latest_by: str,
    updates_win_ties: bool = True,
) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``, keeping the later ``latest_by``.

    New keys are inserted, keys absent from ``updates`` are kept, and a
    known key takes the update's row when it is later (or, with
    ``updates_win_ties``, equally late).  Merging the same updates twice
    gives the same table, so replayed batches are harmless.
    """
    key = list(key)
    cols = current.columns
    tagged = current.select(*cols, F.lit(0).alias("_from_update")).unionByName(
        updates.select(*cols, F.lit(1).alias("_from_update"))
    )
    tie = F.col("_from_update") if updates_win_ties else -F.col("_from_update")
    rank = F.struct(F.col(latest_by).isNotNull(), F.col(latest_by), tie)
    rest = [c for c in cols if c not in key]
    merged = tagged.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_row"))
    return merged.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def snapshot_changes(
    previous: DataFrame, current: DataFrame, key: str, values: Sequence[str], change_col: str = "change_type"
) -> DataFrame:
    """Inserted, updated and deleted keys between two snapshots (NULL equals NULL).

    One row per changed key with the current values (NULL for deletes).  A
    full outer join on the key, one shuffle of each side.
    """
    p = previous.select(F.col(key).alias("_key"), *[F.col(v).alias(f"_old_{v}") for v in values], F.lit(True).alias("_in_old"))
    c = current.select(F.col(key).alias("_key"), *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_in_new"))
    both = p.join(c, "_key", "full_outer")
    differs = F.lit(False)
    for v in values:
        differs = differs | ~_same(F.col(f"_old_{v}"), F.col(f"_new_{v}"))
    kind = (
        F.when(F.col("_in_old").isNull(), F.lit(INSERT))
        .when(F.col("_in_new").isNull(), F.lit(DELETE))
        .when(differs, F.lit(UPDATE))
    )
    return (
        both.withColumn(change_col, kind)
        .where(F.col(change_col).isNotNull())
        .select(F.col("_key").alias(key), change_col, *[F.col(f"_new_{v}").alias(v) for v in values])
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: str, values: Sequence[str], change_col: str = "change_type"
) -> DataFrame:
    """``table`` with ``changes`` applied: deletes removed, updates replaced, inserts added."""
    untouched = table.join(changes.select(key), key, "left_anti")
    upserts = changes.where(F.col(change_col) != DELETE).select(key, *values)
    return untouched.select(key, *values).unionByName(upserts)


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Slowly changing history: one row per change of ``tracked`` values per key.

    Copies with equal ``at`` and equal values count once.  A version starts
    at the first observation and at each one whose tracked values differ
    from the previous observation's (NULL equals NULL).  ``valid_from`` is
    the version's ``at``, ``valid_to`` the next version's ``valid_from``
    (NULL for the last) and ``is_current`` marks the last.  Equal copies are
    removed in one shuffle, and both windows share another; a window partition
    holds the observations of one key only.
    """
    keys = list(keys)
    distinct = df.select(*keys, at, *tracked).dropDuplicates()
    order = Window.partitionBy(*keys).orderBy(F.col(at), *[F.col(t) for t in tracked])
    changed = F.lit(False)
    for t in tracked:
        changed = changed | ~_same(F.col(t), F.lag(t).over(order))
    first = F.lag(at).over(order).isNull() & (F.row_number().over(order) == 1)
    starts = distinct.withColumn("_start", first | changed).where("_start")
    nxt = Window.partitionBy(*keys).orderBy(F.col(at), *[F.col(t) for t in tracked])
    return starts.select(
        *keys,
        *tracked,
        F.col(at).alias("valid_from"),
        F.lead(at).over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
