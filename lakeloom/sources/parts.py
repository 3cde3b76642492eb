"""Lake tables kept in parts, of which an update rewrites only those it changes.

A part is the set of rows for which an SQL expression over the key columns has
the same value, e.g. ``pmod(xxhash64(id), 256)``.  Every part lies in a folder of
its own.  A version of the table is a small listing that names the current folder
of each part, so versions share the folders of parts that did not change, and an
update becomes visible as a whole when its listing is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.lake import Lake, TableNotFound, _made_here

LISTING = "part string, folder string, rows long, schema string"


def in_buckets(key: Sequence[str], buckets: int = 32) -> str:
    """Part expression that deals keys into ``buckets`` parts of about the same size."""
    return f"pmod(xxhash64({', '.join(key)}), {buckets})"


@dataclass(frozen=True)
class Part:
    folder: str | None
    rows: int


class PartedTable:
    """A lake table in parts.  ``key`` columns identify a row; ``part`` is an SQL expression over them.

    The number of parts should stay in the thousands: each is a folder and a row
    of the listing that every reader fetches.
    """

    def __init__(self, lake: Lake, layer: str, pipeline: str, table: str, key: Sequence[str], part: str | None = None):
        self.lake = lake
        self.name = (layer, pipeline, table)
        self.key = list(key)
        self.part = F.expr(part or in_buckets(key)).cast("string")

    # -- reading ---------------------------------------------------------------
    def exists(self) -> bool:
        return self.lake.exists(*self.name)

    def read(self) -> DataFrame:
        return self.lake.read(*self.name)

    def parts(self) -> dict[str | None, Part]:
        """Folder and row count of each part of the current version; emptied parts have none."""
        version = self.lake.current(*self.name)
        if version is None:
            raise TableNotFound(f"lake table {'.'.join(self.name)} has never been written")
        listed = self.lake.spark.read.parquet(version.path).collect()
        return {row["part"]: Part(row["folder"], row["rows"]) for row in listed if row["folder"] or row["rows"] == 0}

    # -- writing ---------------------------------------------------------------
    def create(self, df: DataFrame) -> int:
        """Replace the whole table; return its row count."""
        parts = self._store(df)
        self._list(parts, df)
        return sum(part.rows for part in parts.values())

    def upsert(self, rows: DataFrame, latest_by: str, ties_win: bool = True) -> list[str | None]:
        """Insert ``rows`` or replace stored ones by key where theirs is later; return the parts rewritten.

        ``rows`` hold a key at most once.  The table is made if there is none, and
        one that is stored in one piece is split into parts first.
        """
        if not self.exists():
            self.create(rows)
            return list(self.parts())
        if not self.lake.current(*self.name).name.endswith(".parts"):
            self.create(self.read())
        rows = rows.persist()
        try:
            return self.merge(rows, latest_by=latest_by, ties_win=ties_win)
        finally:
            rows.unpersist()

    def merge(
        self, rows: DataFrame, gone: DataFrame | None = None, latest_by: str | None = None, ties_win: bool = True
    ) -> list[str | None]:
        """Insert or replace ``rows`` by key, remove the keys in ``gone``, and return the parts rewritten.

        Both hold a key at most once, and not the same one.  Rows that are stored
        already and keys that are gone already count as no change, so a merge can
        be repeated: parts without a change keep their files.  With ``latest_by``, a
        stored row is replaced only by one that is later in that column (NULL is
        earliest), or equally late with ``ties_win``.
        """
        stored = self.read()
        columns = stored.columns
        wanted = rows.select(*columns, F.lit(True).alias("_stays"))
        if gone is not None:
            wanted = wanted.unionByName(
                gone.select(*self.key, F.lit(False).alias("_stays")), allowMissingColumns=True
            )
        touched = [row[0] for row in wanted.select(self.part).distinct().collect()]  # a row per part
        parts = self.parts()
        old = self._rows_of(parts, touched, stored)
        held = old.select(F.struct(*columns).alias("_old"))
        differs = F.when(F.col("_stays"), ~F.struct(*columns).eqNullSafe(F.col("_old"))).otherwise(F.col("_old").isNotNull())
        if latest_by is not None:
            new, old_time = (F.struct(F.col(c).isNotNull(), F.col(c)) for c in (latest_by, f"_old.{latest_by}"))
            differs = differs & (F.col("_old").isNull() | (new >= old_time if ties_win else new > old_time))
        changes = wanted.join(held, self._same(wanted, "_old."), "left").where(differs).select(*columns, "_stays").persist()
        try:
            changed = [row[0] for row in changes.select(self.part).distinct().collect()]
            if not changed:
                return []
            names = [F.col(k).alias(f"_{k}") for k in self.key]
            keys = changes.select(*names)
            before = self._rows_of(parts, changed, stored)
            kept = before.join(keys, self._same(before, "_"), "left_anti")
            written = self._store(kept.unionByName(changes.where("_stays").select(*columns)))
        finally:
            changes.unpersist()
        emptied = {part: Part(None, 0) for part in changed if part not in written}
        self._list(parts | emptied | written, stored)
        return changed

    def _same(self, df: DataFrame, prefix: str) -> Column:
        same = F.lit(True)
        for k in self.key:
            same = same & df[k].eqNullSafe(F.col(f"{prefix}{k}"))
        return same

    def _rows_of(self, parts: dict[str | None, Part], chosen: list[str | None], stored: DataFrame) -> DataFrame:
        folders = [parts[part].folder for part in chosen if part in parts and parts[part].folder]
        return self.lake.load_parts(folders, stored.schema.json())

    def _store(self, df: DataFrame) -> dict[str | None, Part]:
        """Write rows to one new folder per part."""
        base = f"{self.lake.root}/_parts/{'/'.join(self.name)}/{self.lake.new_version()}"
        # written in hexadecimal digits, since folder names cannot hold every text
        named = df.withColumn("_part", F.coalesce(F.concat(F.lit("x"), F.hex(self.part)), F.lit("none")))
        # large parts are dealt to several tasks, small ones share a task
        named.hint("rebalance", "_part").write.partitionBy("_part").parquet(base)
        found = {}
        counted = self.lake.spark.read.schema(named.schema).parquet(base).groupBy("_part").count().collect()
        for name, rows in counted:
            folder = f"{base}/_part={name}"
            _made_here.add(folder)
            found[None if name == "none" else bytes.fromhex(name[1:]).decode()] = Part(folder, rows)
        return found

    def _list(self, parts: dict[str | None, Part], like: DataFrame) -> None:
        schema = like.schema.json()
        # a table without any part still has a schema
        rows = [(part, at.folder, at.rows, schema) for part, at in parts.items()] or [(None, None, None, schema)]
        listing = self.lake.spark.createDataFrame(rows, LISTING).coalesce(1)
        self.lake.save(listing, f"{self.lake.table_path(*self.name)}/{self.lake.new_version()}.parts")


def write_split(
    lake: Lake, df: DataFrame, aside: Column, kept_name: Sequence[str], aside_name: Sequence[str], mark: str
) -> tuple[int, int]:
    """Write ``df`` once as two tables: rows for which ``aside`` is true, and all others without column ``mark``.

    Names are (layer, pipeline, table).  Returns the row counts (others, aside).
    Since every row is written once, none can be in both tables or in neither.
    """
    kept, other = PartedTable(lake, *kept_name, ["_"], "'all'"), PartedTable(lake, *aside_name, ["_"], "'all'")
    kept.part = F.coalesce(aside, F.lit(False)).cast("string")
    stored = kept._store(df)
    empty = Part(None, 0)
    other._list({"all": stored.get("true", empty)}, df)
    kept._list({"all": stored.get("false", empty)}, df.drop(mark))
    return stored.get("false", empty).rows, stored.get("true", empty).rows


def merge_changes(table: PartedTable, changes: DataFrame, change_col: str = "change_type") -> DataFrame:
    """Apply inserts, updates and deletes (see :mod:`lakeloom.operators.changes`) to a table in parts.

    Returns a row for each part that holds rows before or after: ``part``, the
    numbers of changes ``inserted``, ``updated`` and ``deleted``, its ``rows`` now,
    and whether it was ``rewritten``.
    """
    gone = changes.where(F.col(change_col) == "delete")
    rewritten = set(table.merge(changes.where(F.col(change_col) != "delete"), gone.select(*table.key)))
    kinds = [F.count_if(F.col(change_col) == kind).alias(name)
             for kind, name in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))]
    counted = {row["part"]: row for row in changes.groupBy(table.part.alias("part")).agg(*kinds).collect()}
    rows = [
        (part, *(counted[part][1:] if part in counted else (0, 0, 0)), at.rows, part in rewritten)
        for part, at in table.parts().items()
    ]
    return table.lake.spark.createDataFrame(
        rows, "part string, inserted long, updated long, deleted long, rows long, rewritten boolean"
    )
