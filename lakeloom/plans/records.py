"""What runs did: one event per table they built and one per check they evaluated.

An event is opened before its table is built and closed with the outcome, so a
table that could not be built leaves a ``failed`` row too, with the reason.
Events are kept in folders under ``<lake root>/_runs/``, in a subfolder per
run: runs that end at the same time never write to one folder.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.operators.checks import RESULT_SCHEMA

_NUMBERS = {"rows": T.LongType(), "seconds": T.DoubleType()}


def _fields(*names: str) -> list[T.StructField]:
    return [T.StructField(name, _NUMBERS.get(name, T.StringType())) for name in names]


LAYER_EVENT_SCHEMA = T.StructType(
    _fields("pipeline", "run_id", "layer", "table_name", "rows", "seconds", "status", "note", "run_status")
)
VERSION_SCHEMA = T.StructType(_fields("pipeline", "run_id", "layer", "table_name", "version", "ended", "run_status"))
CHECK_EVENT_SCHEMA = T.StructType([*_fields("pipeline", "run_id"), *RESULT_SCHEMA, *_fields("run_status")])


def new_run_id() -> str:
    """UTC time of the run plus a random suffix, so two runs never share an id."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:6]


@dataclass
class TableEvent:
    """The building of one lake table; the builder sets ``rows``."""

    layer: str
    table: str
    rows: int | None = None
    seconds: float = 0.0
    status: str = "ok"
    note: str | None = None


class RunLog:
    """Events of one run, held in memory (a few per table) until :meth:`store`."""

    def __init__(self, pipeline: str, run_id: str):
        self.run = (pipeline, run_id)
        self.tables: list[TableEvent] = []
        self.verdicts: list[tuple] = []
        self.versions: list[tuple[str, str, str]] = []  # layer, table and version that is current as the run ends

    @contextmanager
    def building(self, layer: str, table: str):
        """Time a table's build; an error in it is noted and goes on."""
        event = TableEvent(layer, table)
        self.tables.append(event)
        started = time.perf_counter()
        try:
            yield event
        except BaseException as error:
            event.status, event.note = "failed", f"{type(error).__name__}: {error}"[:500]
            raise
        finally:
            event.seconds = round(time.perf_counter() - started, 2)

    def skipped(self, layer: str, table: str, why: str) -> None:
        """Note a table that was not built because of others."""
        self.tables.append(TableEvent(layer, table, status="skipped", note=why))

    def store(self, spark: SparkSession, lake_root: str, run_status: str) -> None:
        tables = [(e.layer, e.table, e.rows, e.seconds, e.status, e.note) for e in self.tables]
        ended = f"{time.time_ns():020d}"
        versions = [(*version, ended) for version in self.versions]
        for kind, events, schema in (
            ("table_versions", versions, VERSION_SCHEMA),
            ("layer_events", tables, LAYER_EVENT_SCHEMA),
            ("check_results", self.verdicts, CHECK_EVENT_SCHEMA),
        ):
            if events:
                rows = spark.createDataFrame([(*self.run, *e, run_status) for e in events], schema)
                rows.drop("run_id").coalesce(1).write.parquet(f"{_folder(lake_root, kind)}/run_id={self.run[1]}")


def _folder(lake_root: str, kind: str) -> str:
    return f"{lake_root.rstrip('/')}/_runs/{kind}"


def _events(spark: SparkSession, lake_root: str, kind: str, schema: T.StructType) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folder(lake_root, kind))
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder.toString()).select(*schema.names)


def layer_events(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored table event of the runs under ``lake_root``."""
    return _events(spark, lake_root, "layer_events", LAYER_EVENT_SCHEMA)


def table_versions(spark: SparkSession, lake_root: str) -> DataFrame:
    """The version of each table that was current at the end of each run."""
    return _events(spark, lake_root, "table_versions", VERSION_SCHEMA)


def check_events(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored check result of the runs under ``lake_root``."""
    return _events(spark, lake_root, "check_results", CHECK_EVENT_SCHEMA)
