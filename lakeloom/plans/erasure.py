"""Removing persons from a lake at their request, and keeping them out of later runs.

Tables hold a person as a row of its own (an id column) or as an element of a
delimited list of ids.  The columns to look at are declared once and kept in the
lake with the requests, so that later runs leave the persons out as they read
their sources.  Of a request only the digest of the id is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.lake import Lake

_REQUESTS = ("_erased", "persons", "requests")
#: Column of the stored keys that a streamed table was extracted with.
KEY_COLUMN = "_key"


@dataclass(frozen=True)
class Erased:
    """Digests of erased ids, and the columns that ids are found in."""

    digests: tuple[str, ...] = ()
    id_columns: tuple[str, ...] = ()
    list_columns: tuple[str, ...] = ()

    def concerns(self, columns: Sequence[str]) -> bool:
        return bool(self.digests) and not {*self.id_columns, *self.list_columns}.isdisjoint(columns)

    def _is_erased(self, value: Column) -> Column:
        return F.coalesce(F.sha2(value.cast("string"), 256).isin(*self.digests), F.lit(False))

    def in_row(self, columns: Sequence[str]) -> Column:
        """Whether a row is about an erased person."""
        found = F.lit(False)
        for name in self.id_columns:
            if name in columns:
                found = found | self._is_erased(F.col(name))
        return found

    def in_lists(self, columns: Sequence[str]) -> Column:
        """Whether a list of the row names an erased person."""
        found = F.lit(False)
        for name in self.list_columns:
            if name in columns:
                found = found | F.coalesce(F.exists(F.split(name, ",", -1), self._is_erased), F.lit(False))
        return found

    def named(self, df: DataFrame) -> Column:
        """Whether a row of ``df`` is about an erased person or names one."""
        return self.in_row(df.columns) | self.in_lists(df.columns)

    def leave_out(self, df: DataFrame) -> DataFrame:
        """``df`` without rows about erased persons, and with lists that do not name them.

        Other elements keep their order; a list left without elements becomes ``\\N``.
        """
        if not self.concerns(df.columns):
            return df
        rest = {}
        for name in self.list_columns:
            if name in df.columns:
                ids = F.split(name, ",", -1)
                others = F.filter(ids, lambda value: ~self._is_erased(value))
                rest[name] = (
                    F.when(F.size(others) == F.size(ids), F.col(name))
                    .when(F.size(others) == 0, F.lit("\\N"))
                    .otherwise(F.array_join(others, ","))
                )
        return df.where(~self.in_row(df.columns)).withColumns(rest)


def erased_persons(lake: Lake) -> Erased:
    """Everyone erased from the lake so far (a row per request)."""
    if not lake.exists(*_REQUESTS):
        return Erased()
    rows = lake.read(*_REQUESTS).collect()

    def every(column: str) -> tuple[str, ...]:
        return tuple(sorted({value for row in rows for value in row[column]}))

    return Erased(tuple(sorted({row["digest"] for row in rows})), every("id_columns"), every("list_columns"))


@dataclass(frozen=True)
class ErasureResult:
    """``tables``: a row per table with columns for ids.  ``left``: folders that may still hold the persons."""

    tables: DataFrame
    left: tuple[str, ...]


def erase_persons(
    lake: Lake, persons: Sequence[str], id_columns: Sequence[str], list_columns: Sequence[str] = ()
) -> ErasureResult:
    """Remove ``persons`` from all tables of the lake, old versions included, and from later runs.

    The result has a row per table with one of the columns: ``layer``,
    ``pipeline``, ``table_name``, rows ``removed``, rows ``changed`` (they stay, but
    a list named a person) and ``rows`` that there are now.  Versions keep their
    names and their order; those that do not hold a person keep their files.

    The request is stored first, so an erasure that was stopped can be repeated.
    Ids compare exactly.  Folders written by other processes are not removed:
    the current contents are replaced by a new version, and the old folders are
    returned as ``left``, for the owner of the storage to remove.  A streamed
    table is read afresh by the next run.  Nothing else may write to the lake or
    read old versions meanwhile.
    """
    before = erased_persons(lake)
    digests = [hashlib.sha256(person.encode()).hexdigest() for person in persons]
    if not (set(digests) <= set(before.digests) and set(id_columns) <= set(before.id_columns)
            and set(list_columns) <= set(before.list_columns)):
        requests = lake.spark.createDataFrame(
            [(digest, list(id_columns), list(list_columns)) for digest in digests],
            "digest string, id_columns array<string>, list_columns array<string>",
        )
        if lake.exists(*_REQUESTS):
            requests = lake.read(*_REQUESTS).unionByName(requests)
        lake.write(requests, *_REQUESTS)
    erased = Erased(tuple(digests), (*id_columns, KEY_COLUMN), tuple(list_columns))
    found, left = [], []
    for name in lake.tables():
        current = lake.current(*name)
        if name[0] == _REQUESTS[0] or current is None:
            continue
        table = lake.load(current)
        if not erased.concerns(table.columns):
            continue
        gone, named = erased.in_row(table.columns), erased.in_lists(table.columns)
        removed, changed, rows = table.agg(
            F.count_if(gone), F.count_if(~gone & named), F.count_if(~gone)
        ).first()
        remaining = lake.rewrite_versions(*name, erased.named, erased.leave_out)
        if not set(remaining).isdisjoint(lake.folders(current)):
            lake.write(erased.leave_out(table), *name)
        left += remaining
        if not name[0].startswith("_"):
            found.append((*name, removed, changed, rows))
    result = lake.spark.createDataFrame(
        found, "layer string, pipeline string, table_name string, removed long, changed long, rows long"
    )
    return ErasureResult(result, tuple(left))
