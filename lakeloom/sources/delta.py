"""Reading tables that other tools stored in the open Delta format.

A Delta table is a folder of Parquet files and a commit log, ``_delta_log``: one
JSON file per commit, each line an action such as ``add`` or ``remove`` of a data
file, and now and then a Parquet checkpoint that sums up all commits before it.
Spark replays the log; the data files that are left are read as plain Parquet.
"""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.sources.lake import Lake, TableNotFound

LOG = "_delta_log"
_COMMIT = re.compile(r"^(\d{20})\.json$")
_CHECKPOINT = re.compile(r"^(\d{20})\.checkpoint(?:\.\d{10}\.(\d{10}))?\.parquet$")
#: The actions that decide what a table holds.  Fields that a log lacks are NULL.
ACTIONS = """
add struct<path: string, deletionVector: struct<storageType: string>>,
remove struct<path: string>,
metaData struct<schemaString: string, partitionColumns: array<string>, configuration: map<string, string>>
"""


class UnsupportedTable(ValueError):
    """The table uses a feature without which its files would be misread."""


def _log_files(spark: SparkSession, path: str) -> tuple[int, list[str], list[str]]:
    """The newest complete checkpoint (-1: none), its files, and the commits after it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{LOG}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    commits = {int(m[1]): m[0] for m in map(_COMMIT.match, names) if m}
    checkpoints: dict[int, list[re.Match]] = {}
    for found in filter(None, map(_CHECKPOINT.match, names)):
        checkpoints.setdefault(int(found[1]), []).append(found)
    whole = [at for at, parts in checkpoints.items() if len(parts) >= int(parts[0][2] or 1)]
    start = max(whole, default=-1)
    later = [at for at in sorted(commits) if at > start]
    if start < 0 and not later:
        raise TableNotFound(f"no Delta table at {path}")
    if later and later != list(range(start + 1, later[-1] + 1)):
        raise UnsupportedTable(f"the log of {path} lacks commits between {start} and {later[-1]}")
    return start, [m[0] for m in checkpoints.get(start, [])], [commits[at] for at in later]


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed contents of the Delta table in folder ``path``.

    Files that a commit replaced, and files that no commit names, are not read.
    Raises :class:`~lakeloom.sources.lake.TableNotFound` where there is no table,
    and :class:`UnsupportedTable` for deletion vectors and mapped column names.
    """
    path = path.rstrip("/")
    start, checkpoint, commits = _log_files(spark, path)
    parts = []
    if checkpoint:
        reader = spark.read.schema(ACTIONS)
        parts.append(reader.parquet(*(f"{path}/{LOG}/{name}" for name in checkpoint)).withColumn("at", F.lit(start)))
    if commits:
        logged = spark.read.schema(ACTIONS).json([f"{path}/{LOG}/{name}" for name in commits])
        number = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)", 1).cast("long")
        parts.append(logged.withColumn("at", number))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    # of a file's actions the last one counts; a commit that does both adds it
    file = log.where("add is not null or remove is not null").select(
        F.coalesce("add.path", "remove.path").alias("path"),
        F.struct("at", F.col("add").isNotNull().alias("added"), F.col("add.deletionVector").isNotNull().alias("masked")).alias("last"),
    )
    live = file.groupBy("path").agg(F.max("last").alias("last")).where("last.added").collect()  # names of files only
    if any(row["last"]["masked"] for row in live):
        raise UnsupportedTable(f"{path} has deletion vectors")
    about = log.where("metaData is not null").agg(F.max_by("metaData", "at").alias("m")).first()["m"]
    if (about["configuration"] or {}).get("delta.columnMapping.mode", "none") != "none":
        raise UnsupportedTable(f"{path} maps column names")
    schema = T.StructType.fromJson(json.loads(about["schemaString"]))
    if not live:
        return spark.createDataFrame([], schema)
    names = [unquote(row["path"]) for row in live]
    files = [name if ":/" in name or name.startswith("/") else f"{path}/{name}" for name in names]
    reader = spark.read.schema(schema)
    if about["partitionColumns"]:
        reader = reader.option("basePath", path)
    return reader.parquet(*files)


def take_over(lake: Lake, path: str, layer: str, pipeline: str, table: str) -> int:
    """Store the contents of a Delta table as a lake table, and return its row count.

    The old table is only read.  Taking it over again replaces the lake table.
    """
    return lake.write(read_delta(lake.spark, path), layer, pipeline, table)
