"""The lake: one folder per (layer, pipeline, table), replaced in full on each write.

Each write of a table goes to a new version folder
``<root>/<layer>/<pipeline>/<table>/v<time>-<id>/``.  Spark marks a version
complete with ``_SUCCESS`` only after its job commits, and readers always
take the newest complete version.  So a reader never sees a partly written
table, a failed write leaves the previous contents readable, a rerun never
appends, and a write may change the schema.

A version whose name ends in ``.parts`` holds no rows but lists the folders of
the table's parts, see :mod:`lakeloom.sources.parts`.

A table written by a streaming job lives in ``<table>/stream.../``: Spark's
file sink commits each micro-batch to its own log there, and batch readers
of that folder see exactly the committed files.  A name that ends in ``-k3``
stands for the third of the streams that feed the table together.

``mark_current`` makes such streams, or an older version, the table's contents
until the next write.  Old versions stay until :meth:`Lake.clean` removes them.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_STREAM = "stream"
_MARK = "_current-"
_PARTS = ".parts"
_COPY = "_rewritten-"
_NUMBERED = re.compile(r"^(.*-k)(\d+)$")

# Folders that this process has written or failed to write; nothing else is ever removed.
_made_here: set[str] = set()


class TableNotFound(LookupError):
    """Raised when a lake table has never been written."""


@dataclass(frozen=True)
class Version:
    """One stored version of a table; ``at`` orders versions by their commit."""

    at: str
    path: str
    complete: bool = True

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]


@dataclass(frozen=True)
class Cleaned:
    """What a clean-up removed, and what it left because another process wrote it."""

    removed: tuple[str, ...]
    left: tuple[str, ...]


class Lake:
    """A lake rooted at ``root`` (any URI Spark can write, e.g. a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # -- paths -----------------------------------------------------------------
    def table_path(self, layer: str, pipeline: str, table: str) -> str:
        return f"{self.root}/{layer}/{pipeline}/{table}"

    def stream_path(self, layer: str, pipeline: str, table: str, tag: str = "") -> str:
        """Folder of a table that a streaming job appends to; another ``tag`` starts the table afresh."""
        return f"{self.table_path(layer, pipeline, table)}/{_STREAM}{tag}"

    def checkpoint_path(self, layer: str, pipeline: str, table: str, tag: str = "") -> str:
        """Checkpoint folder of the streaming job that feeds a table."""
        return f"{self.root}/_checkpoints/{layer}/{pipeline}/{table}{tag and '-'}{tag}"

    def mark_current(self, layer: str, pipeline: str, table: str, folder: str) -> None:
        """Make a streamed or an older folder of the table its current contents, until the next write or mark."""
        fs, path, jvm = self._fs(self.table_path(layer, pipeline, table))
        fs.create(jvm.org.apache.hadoop.fs.Path(path, f"{_MARK}{time.time_ns():020d}-{folder}")).close()

    # -- file system -----------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath, jvm

    def versions(self, layer: str, pipeline: str, table: str) -> list[Version]:
        """All versions of a table by time; the last complete one is current.

        An incomplete one is being written or is what a failed write left.
        """
        base = self.table_path(layer, pipeline, table)
        fs, folder, jvm = self._fs(base)
        if not fs.exists(folder):
            return []

        def holds(path, *marks: str) -> bool:
            return any(fs.exists(jvm.org.apache.hadoop.fs.Path(path, mark)) for mark in marks)

        found = []
        for status in fs.listStatus(folder):
            path, name = status.getPath(), status.getPath().getName()
            if name.startswith(_MARK):
                at, chosen = name.removeprefix(_MARK).split("-", 1)
                found.append(Version(at, f"{base}/{chosen}"))
            elif name.startswith(_STREAM) and not _NUMBERED.match(name) and holds(path, "_spark_metadata"):
                found.append(Version("", f"{base}/{name}"))  # streamed but never marked: older than any write
            elif name.startswith("v"):
                found.append(Version(name[1:], f"{base}/{name}", holds(path, "_SUCCESS", "_delta_log")))
        return sorted(found, key=lambda version: (version.at, version.path))

    def current(self, layer: str, pipeline: str, table: str) -> Version | None:
        """The version that readers get, None if the table was never written."""
        return next((v for v in reversed(self.versions(layer, pipeline, table)) if v.complete), None)

    # -- reads and writes ------------------------------------------------------
    def exists(self, layer: str, pipeline: str, table: str) -> bool:
        return self.current(layer, pipeline, table) is not None

    def read(self, layer: str, pipeline: str, table: str) -> DataFrame:
        """Current contents of a table; an error if it was never written."""
        version = self.current(layer, pipeline, table)
        if version is None:
            raise TableNotFound(f"lake table {layer}.{pipeline}.{table} has never been written")
        return self.load(version)

    def load(self, version: Version) -> DataFrame:
        """Contents of one version."""
        if version.name.endswith(_PARTS):
            listed = self.spark.read.parquet(version.path).collect()  # a row per part
            return self.load_parts([row["folder"] for row in listed if row["folder"]], listed[0]["schema"])
        if _NUMBERED.match(version.path):
            return reduce(DataFrame.unionByName, [self.spark.read.parquet(stream) for stream in self.folders(version)])
        return self.spark.read.format(self.fmt).load(version.path)

    def folders(self, version: Version) -> list[str]:
        """The folders that hold the rows of a version."""
        numbered = _NUMBERED.match(version.path)
        if numbered:
            return [f"{numbered[1]}{k}" for k in range(1, int(numbered[2]) + 1)]
        return self._part_folders(version) if version.name.endswith(_PARTS) else [version.path]

    def tables(self) -> list[tuple[str, str, str]]:
        """Layer, pipeline and name of every table, the stored keys of streamed tables (layer ``_keys``) included."""
        def inside(path: str) -> list[str]:
            fs, folder, _ = self._fs(path)
            listed = fs.listStatus(folder) if fs.exists(folder) else []
            return sorted(status.getPath().getName() for status in listed if status.isDirectory())

        layers = [layer for layer in inside(self.root) if layer == "_keys" or not layer.startswith("_")]
        return [
            (layer, pipeline, table)
            for layer in layers
            for pipeline in inside(f"{self.root}/{layer}")
            for table in inside(f"{self.root}/{layer}/{pipeline}")
        ]

    def load_parts(self, folders: list[str], schema: str) -> DataFrame:
        """Rows of some part folders of a table."""
        fields = T.StructType.fromJson(json.loads(schema))
        if not folders:
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(*folders)

    def note_new(self, *paths: str) -> None:
        """Note that this process is about to make those of the folders that do not exist."""
        for path in paths:
            fs, folder, _ = self._fs(path)
            if not fs.exists(folder):
                _made_here.add(path)

    def new_version(self) -> str:
        """A name that sorts after those of all earlier versions."""
        return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, and note that this process made it."""
        try:
            df.write.format(self.fmt).mode("errorifexists").save(path)
        finally:
            _made_here.add(path)

    def write(self, df: DataFrame, layer: str, pipeline: str, table: str) -> int:
        """Replace a table in full with ``df``; return the stored row count."""
        path = f"{self.table_path(layer, pipeline, table)}/{self.new_version()}"
        self.save(df, path)
        return self.spark.read.format(self.fmt).load(path).count()

    def clean(self, layer: str, pipeline: str, table: str, keep: int) -> Cleaned:
        """Remove all but the ``keep`` newest versions of a table, and what its failed writes left.

        The current version always stays.  Only folders that this process wrote
        are removed; older ones are returned as ``left``, for the owner of the
        storage to remove.  Run it when nobody still reads the old versions.
        """
        if keep < 1:
            raise ValueError(f"keep must be 1 or more, not {keep}")
        versions = self.versions(layer, pipeline, table)
        complete = [v for v in versions if v.complete]
        stay = {v.path for v in complete[-keep:]}
        needed = {folder for v in complete[-keep:] for folder in self._part_folders(v)}
        newest = complete[-1].at if complete else ""
        doomed = []
        for version in versions:
            # an unfinished write is a leftover only if this process saw it fail
            if version.path in stay or version.name.startswith(_STREAM):
                continue
            if version.complete or version.path in _made_here or version.at < newest:
                doomed += [f for f in self._part_folders(version) if f not in needed] if version.complete else []
                doomed.append(version.path)
        removed, left = [], []
        for path in dict.fromkeys(doomed):
            fs, folder, _ = self._fs(path)
            if path in _made_here:
                fs.delete(folder, True)
                removed.append(path)
            elif fs.exists(folder):
                left.append(path)
        return Cleaned(tuple(removed), tuple(left))

    def rewrite_versions(
        self, layer: str, pipeline: str, table: str,
        affected: Callable[[DataFrame], Column], change: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Apply ``change`` to all versions of a table that hold ``affected`` rows; they keep their names.

        Only folders that this process wrote are replaced; the other affected ones
        are returned.  A streamed folder becomes a plain one, and its checkpoint,
        which may hold rows, too, is removed: its stream must not be resumed.
        """
        base = self.table_path(layer, pipeline, table)
        self._finish_rewrite(base)
        left, counts = [], {}
        versions = self.versions(layer, pipeline, table)
        folders = dict.fromkeys(f for v in versions if v.complete for f in self.folders(v))
        for parent in {path.rsplit("/", 1)[0] for path in folders} - {base}:
            self._finish_rewrite(parent)
        for path in folders:
            rows = self.spark.read.format(self.fmt).load(path)
            if rows.where(affected(rows)).isEmpty():
                continue
            name = path.rsplit("/", 1)[1]
            doomed = [path]
            if name.startswith(_STREAM):
                doomed.append(self.checkpoint_path(layer, pipeline, table, name.removeprefix(_STREAM)))
            if not _made_here.issuperset(doomed):
                left += doomed
                continue
            self._replace(path, change(rows))
            counts[path] = self.spark.read.format(self.fmt).load(path).count()
            for checkpoint in doomed[1:]:
                fs, folder, _ = self._fs(checkpoint)
                fs.delete(folder, True)
        for version in versions:
            if not version.complete and version.path in _made_here:  # what a failed write left
                fs, folder, _ = self._fs(version.path)
                fs.delete(folder, True)
            elif not version.complete:
                left.append(version.path)
            elif version.name.endswith(_PARTS) and not counts.keys().isdisjoint(self.folders(version)):
                listed = self.spark.read.parquet(version.path)
                now = [row.asDict() | {"rows": counts.get(row["folder"], row["rows"])} for row in listed.collect()]
                self._replace(version.path, self.spark.createDataFrame(now, listed.schema).coalesce(1))
        return left

    def _replace(self, path: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of a folder that this process made; they may be read from it."""
        parent, name = path.rsplit("/", 1)
        copy = f"{parent}/{_COPY}{uuid.uuid4().hex[:8]}-{name}"
        self.save(rows, copy)
        fs, folder, jvm = self._fs(path)
        fs.delete(folder, True)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(copy), folder):
            raise OSError(f"{copy} could not be renamed to {name}")

    def _finish_rewrite(self, base: str) -> None:
        """Put complete copies in place whose original was removed just before a process ended."""
        fs, folder, jvm = self._fs(base)
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            copy = status.getPath()
            if copy.getName().startswith(_COPY):
                original = jvm.org.apache.hadoop.fs.Path(folder, copy.getName().removeprefix(_COPY).split("-", 1)[1])
                if not fs.exists(original) and fs.exists(jvm.org.apache.hadoop.fs.Path(copy, "_SUCCESS")):
                    fs.rename(copy, original)

    def _part_folders(self, version: Version) -> list[str]:
        if not version.name.endswith(_PARTS):
            return []
        return [row["folder"] for row in self.spark.read.parquet(version.path).collect() if row["folder"]]
