"""Silver refinement: explode, select, rename, cast, where, dedup, drop.

A refine block applies these steps in that fixed order whatever order its
keys were written in; every step is optional.  Each step is also a plain
``DataFrame -> DataFrame`` function.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.casts import lenient_cast


def explode_column(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row per element of array ``column`` as ``alias``; NULL or empty arrays give none."""
    return df.withColumn(alias, F.explode(F.col(column)))


def select_exprs(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Projection by SQL expressions, e.g. ``media.title.romaji AS title_romaji``."""
    return df.selectExpr(*expressions)


def rename_columns(df: DataFrame, renames: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename in declared order, so ``a->b, b->c`` ends as ``c``; missing names are ignored."""
    pairs = renames.items() if isinstance(renames, Mapping) else renames
    for old, new in pairs:
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast columns in place the lenient way (see :mod:`lakeloom.functions.casts`).

    Casting a column that does not exist is an error.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in casts if c not in types]
    if missing:
        raise ValueError(f"cannot cast missing columns {missing}; columns are {df.columns}")
    return df.withColumns({c: lenient_cast(F.col(c), types[c], t) for c, t in casts.items()})


def where(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is true; false or NULL drops the row."""
    return df.where(predicate)


def dedup(
    df: DataFrame,
    keys: Sequence[str],
    latest_by: str | None = None,
) -> DataFrame:
    """One row per key tuple; NULL keys are equal; no keys means no change.

    Without ``latest_by`` any whole row survives.  With it, the survivor is
    a row with the greatest ``latest_by`` (NULL ranks lowest); among rows
    tied on it the greatest row wins, so reruns keep the same survivor.  Both forms are aggregations that
    combine map-side, so a key holding a large share of the rows is reduced
    in every task before the shuffle instead of gathering in one task.
    """
    keys = list(keys)
    if not keys:
        return df
    if latest_by is None:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    tie_break = F.struct(*[F.col(c) for c in rest if _orderable(df.schema[c].dataType)])
    rank = F.struct(F.col(latest_by).isNotNull().alias("present"), F.col(latest_by).alias("value"), tie_break)
    packed = F.max_by(row, rank).alias("_survivor")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_survivor.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def _orderable(kind: T.DataType) -> bool:
    if isinstance(kind, T.MapType):
        return False
    if isinstance(kind, T.ArrayType):
        return _orderable(kind.elementType)
    if isinstance(kind, T.StructType):
        return all(_orderable(f.dataType) for f in kind.fields)
    return True


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns whose name matches exactly (case-sensitive); others are ignored."""
    present = [c for c in df.columns if c in set(names)]
    return df.drop(*present) if present else df


@dataclass(frozen=True)
class RefineBlock:
    """Declared silver steps of one table."""

    explode: tuple[str, str] | None = None  # (array column, alias)
    select: tuple[str, ...] = ()
    rename: tuple[tuple[str, str], ...] = ()
    casts: tuple[tuple[str, str], ...] = ()
    where: str | None = None
    dedup: tuple[str, ...] = ()
    dedup_latest_by: str | None = None
    drop: tuple[str, ...] = field(default=())

    @classmethod
    def from_dict(cls, block: Mapping) -> "RefineBlock":
        """Build from a spec mapping; unknown keys are rejected."""
        known = {"explode", "select", "rename", "casts", "where", "dedup", "drop"}
        unknown = set(block) - known
        if unknown:
            raise ValueError(f"unknown refine steps {sorted(unknown)}; expected {sorted(known)}")
        explode = block.get("explode")
        dedup_spec = block.get("dedup") or ()
        latest = None
        if isinstance(dedup_spec, Mapping):
            latest = dedup_spec.get("latest_by")
            dedup_spec = dedup_spec.get("keys") or ()
        return cls(
            explode=(explode["column"], explode["alias"]) if explode else None,
            select=tuple(block.get("select") or ()),
            rename=tuple((block.get("rename") or {}).items()),
            casts=tuple((block.get("casts") or {}).items()),
            where=block.get("where"),
            dedup=tuple(dedup_spec),
            dedup_latest_by=latest,
            drop=tuple(block.get("drop") or ()),
        )


def refine(df: DataFrame, block: RefineBlock | Mapping) -> DataFrame:
    """Apply a refine block in the fixed order explode, select, rename, cast, where, dedup, drop."""
    if not isinstance(block, RefineBlock):
        block = RefineBlock.from_dict(block)
    if block.explode:
        df = explode_column(df, *block.explode)
    if block.select:
        df = select_exprs(df, block.select)
    if block.rename:
        df = rename_columns(df, block.rename)
    if block.casts:
        df = cast_columns(df, dict(block.casts))
    if block.where:
        df = where(df, block.where)
    if block.dedup:
        df = dedup(df, block.dedup, block.dedup_latest_by)
    if block.drop:
        df = drop_columns(df, block.drop)
    return df
