"""The layer runner: bronze -> gate -> silver -> gate -> gold -> gate.

:func:`run` executes a :class:`~lakeloom.plans.spec.RunSpec` against a
lake.  Every layer is written whole, table by table, and then gated: all
its tables are checked before the verdict, the results are recorded, and a
failed gate stops the run before the next layer when ``abort_on_fail`` is
set.  Layer events and check results are appended to the run records at
the end, also when the run stops or fails.

The run works in its own session (``spark.newSession()``): the spec's
settings and the gold layer's temporary views never reach the caller's
session.  Layers exchange data only through stored lake tables, which is
what lets a run rebuild a subset of layers from what is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators.checks import run_checks
from lakeloom.operators.extract import keep_rows, project, semi_join, split_keys, stamp_audit
from lakeloom.operators.quarantine import BROKEN, mark_broken
from lakeloom.operators.refine import refine
from lakeloom.plans.erasure import erased_persons
from lakeloom.plans.records import RunLog, new_run_id
from lakeloom.plans.spec import LAYERS, RunSpec, TableSpec, check_layers
from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import write_split
from lakeloom.sources.readers import read_source
from lakeloom.streaming.extract import definition_tag, keys_tag, stream_extract

#: Layer of the rows that broke a check.
QUARANTINE = "quarantine"
#: Tables of a layer that are built at the same time; Spark shares the executors among them.
BUILT_AT_ONCE = 8

SourceOverride = Callable[[SparkSession], DataFrame]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("checks_passed", T.BooleanType()),
    ]
)


class GateFailed(RuntimeError):
    """A quality gate failed with ``abort_on_fail`` set; later layers were not built."""

    def __init__(self, layer: str, failures: Sequence[tuple[str, int, str]], result: "RunResult"):
        self.layer = layer
        self.failures = list(failures)
        self.result = result
        listed = ", ".join(f"{t}#{p} {r}" for t, p, r in self.failures)
        super().__init__(f"quality gate of layer {layer} failed: {listed}")


@dataclass
class RunResult:
    pipeline: str
    run_id: str
    status: str = "ok"
    tables: list[tuple[str, str, int, bool | None]] = field(default_factory=list)
    checks: list = field(default_factory=list)
    #: (layer, table) -> ok, failed or skipped, for every table the run was to build
    outcomes: dict[tuple[str, str], str] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per table written: layer, table_name, rows, checks_passed."""
        return spark.createDataFrame(self.tables, RESULT_SCHEMA)

    def outcome_frame(self, spark: SparkSession, spec: RunSpec) -> DataFrame:
        """One row per table to be built: layer, table_name, needs, status (ok, failed or skipped), rows."""
        rows = {(layer, table): count for layer, table, count, _ in self.tables}
        found = [
            (layer, table, [".".join(name) for name in spec.needs(layer, table)], status, rows.get((layer, table)))
            for (layer, table), status in self.outcomes.items()
        ]
        return spark.createDataFrame(
            found, "layer string, table_name string, needs array<string>, status string, rows long"
        )


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A session with the spec's settings that broadcasts a table only once its size is measured.

    Stored keys are well compressed.  By the size of their files, Spark would send
    the ids of millions of titles through the driver.
    """
    session = spark.newSession()
    most = session.conf.get("spark.sql.autoBroadcastJoinThreshold")
    measured = session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", measured or most)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for key, value in settings.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _source_path(spec: RunSpec, table: TableSpec, source_base: str | None) -> str:
    base = spec.source_base if source_base is None else source_base
    if not base or "://" in table.file or table.file.startswith("/"):
        return table.file
    return f"{base.rstrip('/')}/{table.file}"


def _all_keys(streams: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [keys for _, keys in streams])


class _Run:
    def __init__(
        self,
        spark: SparkSession,
        spec: RunSpec,
        lake: Lake,
        run_id: str,
        abort_on_fail: bool,
        source_base: str | None,
        sources: Mapping[str, SourceOverride],
        ingested_at: datetime | None,
        gate: bool,
        stream_timeout: float | None,
        only: Sequence[str] | None,
        set_aside: bool,
        skip_failed: bool,
    ):
        self.set_aside = set_aside
        self.skip_failed = skip_failed
        self.aside: dict[str, int] = {}  # rows set aside per silver table
        self.only = None if only is None else set(only)
        self.session = new_session(spark, spec.settings)
        self.spec = spec
        self.lake = Lake(self.session, lake.root, lake.fmt)
        self.abort = abort_on_fail
        self.erased = erased_persons(self.lake)
        self.source_base = source_base
        self.sources = sources
        self.ingested_at = ingested_at
        self.gate_enabled = gate
        self.stream_timeout = stream_timeout
        self.result = RunResult(spec.name, run_id)
        self.log = RunLog(spec.name, run_id)
        self.rows: dict[tuple[str, str], int] = {}
        self.outcomes = self.result.outcomes

    # -- bronze ----------------------------------------------------------------
    def _keys(self, table: TableSpec) -> DataFrame:
        parts = []
        for k in table.join_filter.keys:
            stored = self.lake.read(k.layer, k.pipeline or self.spec.name, k.table)
            if k.split:
                part = split_keys(stored.select(F.col(k.column)), k.column, k.split, k.none_marker)
            else:
                part = stored.select(k.column)
            parts.append(part.select(F.col(k.column).alias("_key")))
        keys = parts[0]
        for p in parts[1:]:
            keys = keys.unionByName(p)
        return keys

    def _scan(self, table: TableSpec) -> DataFrame:
        if table.name in self.sources:
            return self.sources[table.name](self.session)
        return read_source(
            self.session, _source_path(self.spec, table, self.source_base), table.format, table.options, table.schema
        )

    def _stream_table(self, table: TableSpec) -> int:
        """Bring a streamed table up to date, old rows of newly wanted keys included.

        Files already read are not read again.  So another definition (source,
        filter, projection ...) starts the table afresh, and keys that are added
        get a stream of their own, which reads the old files for them alone.  The
        streams of a table are numbered; each keeps the keys it was started with.
        Keys that are no longer wanted start the table afresh, too.
        """
        path = _source_path(self.spec, table, self.source_base)
        schema = table.schema
        if schema is None:
            schema = read_source(self.session, path, table.format, table.options).schema
        columns = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
        join = table.join_filter
        tag = definition_tag(
            path, table.format, sorted(table.options.items()), str(schema), table.filter, table.select,
            join and join.column, table.stream.drop_repeats,
            *([self.erased] if self.erased.concerns(columns) else []),
        )
        if join is None:
            streams = [(f"{tag}-k1", None)]
        else:
            streams = self._keyed_streams(table.name, tag, self._keys(table).where("_key is not null").distinct())
        for name, keys in streams:
            sink = self.lake.stream_path("bronze", self.spec.name, table.name, name)
            checkpoint = self.lake.checkpoint_path("bronze", self.spec.name, table.name, name)
            self.lake.note_new(sink, checkpoint)
            stream_extract(
                self.session,
                path,
                table.format,
                schema,
                sink,
                checkpoint,
                prepare=self.erased.leave_out,
                options=table.options,
                predicate=table.filter,
                select=table.select,
                keys=keys,
                column=join.column if join else None,
                key_column="_key",
                drop_repeats=table.stream.drop_repeats,
                source_file=table.source_name,
                max_files_per_trigger=table.stream.max_files_per_trigger,
                timeout_seconds=self.stream_timeout,
            )
        self.lake.mark_current("bronze", self.spec.name, table.name, f"stream{streams[-1][0]}")
        return self.lake.read("bronze", self.spec.name, table.name).count()

    def _keyed_streams(self, table: str, tag: str, keys: DataFrame) -> list[tuple[str, DataFrame]]:
        """The streams that together extract ``keys``, each with its share of them."""
        def stored(chain: str) -> list[tuple[str, DataFrame]]:
            found = []
            while self.lake.exists("_keys", self.spec.name, f"{table}-{chain}-k{len(found) + 1}"):
                name = f"{chain}-k{len(found) + 1}"
                found.append((name, self.lake.read("_keys", self.spec.name, f"{table}-{name}")))
            return found

        current = self.lake.current("bronze", self.spec.name, table)
        chain = current.name.removeprefix("stream").rsplit("-k", 1)[0] if current else ""
        streams = stored(chain) if chain.startswith(tag) else []
        if not streams or not _all_keys(streams).join(keys, "_key", "left_anti").isEmpty():
            chain = f"{tag}{keys_tag(keys)}"
            streams = stored(chain)
        added = keys.join(_all_keys(streams), "_key", "left_anti") if streams else keys
        if not streams or not added.isEmpty():
            name = f"{chain}-k{len(streams) + 1}"
            self.lake.write(added, "_keys", self.spec.name, f"{table}-{name}")
            streams.append((name, self.lake.read("_keys", self.spec.name, f"{table}-{name}")))
        return streams

    def bronze(self) -> None:
        def build(name: str) -> int:
            table = self.spec.table(name)
            if table.stream is not None and name not in self.sources:
                return self._stream_table(table)
            return self.lake.write(self._extracted(table), "bronze", self.spec.name, name)

        self._build("bronze", build)

    def _extracted(self, table: TableSpec) -> DataFrame:
        df = self.erased.leave_out(self._scan(table))
        if table.filter:
            df = keep_rows(df, table.filter)
        if table.select:
            df = project(df, table.select)
        if table.join_filter:
            df = semi_join(df, self._keys(table), table.join_filter.column, "_key")
        return stamp_audit(df, table.source_name, self.ingested_at)

    # -- silver and gold -------------------------------------------------------
    def silver(self) -> None:
        def build(name: str) -> int:
            df = refine(self.lake.read("bronze", self.spec.name, name), self.spec.table(name).silver)
            if not self.set_aside:
                return self.lake.write(df, "silver", self.spec.name, name)
            marked = mark_broken(df, self.spec.rules_for("silver", name))
            kept, self.aside[name] = write_split(
                self.lake, marked, F.size(BROKEN) > 0,
                ("silver", self.spec.name, name), (QUARANTINE, self.spec.name, name), BROKEN,
            )
            return kept

        self._build("silver", build)

    def gold(self) -> None:
        views = new_session(self.session, self.spec.settings)
        gold_lake = Lake(views, self.lake.root, self.lake.fmt)
        partial = self.only is not None or self.skip_failed
        for table in self.spec.tables:
            if table.silver is not None and (not partial or gold_lake.exists("silver", self.spec.name, table.name)):
                gold_lake.read("silver", self.spec.name, table.name).createOrReplaceTempView(table.name)
        for imp in self.spec.imports:
            gold_lake.read(imp.layer, imp.pipeline, imp.table).createOrReplaceTempView(imp.name)
        stored = {t.name for t in views.catalog.listTables()}
        for view in self.spec.views:
            if not partial or stored.issuperset(view.reads):
                rows = views.sql(view.sql)
                if view.stored:
                    gold_lake.write(rows, "views", self.spec.name, view.name)
                    rows = gold_lake.read("views", self.spec.name, view.name)
                rows.createOrReplaceTempView(view.name)
        queries = {g.name: g.sql for g in self.spec.gold}
        self._build("gold", lambda name: gold_lake.write(views.sql(queries[name]), "gold", self.spec.name, name))

    def _build(self, layer: str, build: Callable[[str], int]) -> None:
        """Build a layer's tables, those that do not need each other at the same time.

        A table starts when all it needs in its layer is built, and is skipped when
        something it needs failed.  The first error is raised once all others are
        done, unless failed tables are to be passed over.
        """
        def attempt(name: str, waits: list[Future]) -> None:
            for other in waits:
                other.exception()
            missing = [f"{t[0]}.{t[1]}" for t in self.spec.needs(layer, name) if self.outcomes.get(t, "ok") != "ok"]
            if missing:
                self.outcomes[layer, name] = "skipped"
                self.log.skipped(layer, name, f"needs {', '.join(missing)}")
                return
            self.outcomes[layer, name] = "failed"
            with self.log.building(layer, name) as event:
                event.rows = build(name)
            self.outcomes[layer, name] = "ok"
            self.rows[(layer, name)] = event.rows

        chosen = [name for name in self.spec.layer_tables(layer) if self.only is None or name in self.only]
        running: dict[str, Future] = {}
        with ThreadPoolExecutor(max_workers=BUILT_AT_ONCE) as pool:
            # a table is declared after those it needs, so it never holds a thread that they wait for
            for name in chosen:
                waits = [running[t] for at, t in self.spec.needs(layer, name) if at == layer and t in running]
                running[name] = pool.submit(attempt, name, waits)
        errors = [error for name in chosen if (error := running[name].exception())]
        if errors and not self.skip_failed:
            raise errors[0]

    # -- gates -----------------------------------------------------------------
    def gate(self, layer: str) -> list[tuple[str, int, str]]:
        failures = []
        built = [table for table in self.spec.layer_tables(layer) if (layer, table) in self.rows]
        rules = {table: self.spec.rules_for(layer, table) if self.gate_enabled else [] for table in built}

        def check(table: str) -> list:
            return run_checks(self.lake.read(layer, self.spec.name, table), rules[table], table, layer).collect()

        with ThreadPoolExecutor(max_workers=BUILT_AT_ONCE) as pool:
            checked = dict(zip(built, pool.map(lambda table: check(table) if rules[table] else [], built)))
        for table, results in checked.items():
            self.log.verdicts.extend(tuple(r) for r in results)
            self.result.checks.extend(results)
            failed = [(table, r["position"], r["rule"]) for r in results if not r["passed"]]
            failures.extend(f for f in failed if not self._explained(layer, table, f[2]))
            self.result.tables.append((layer, table, self.rows[(layer, table)], not failed if results else None))
        return failures

    def _explained(self, layer: str, table: str, rule: str) -> bool:
        """Whether a check fails only because bad rows were set aside, so that too few are left."""
        if layer == "silver":
            return self.aside.get(table, 0) > 0 and rule in ("range", "not_empty", "max_null_fraction")
        return any(self.aside.values()) and rule == "not_empty" and self.rows[(layer, table)] == 0

    def execute(self, layers: Sequence[str]) -> RunResult:
        try:
            for layer in layers:
                getattr(self, layer)()
                failures = self.gate(layer)
                if failures and self.abort:
                    self.result.status = "failed"
                    raise GateFailed(layer, failures, self.result)
            return self.result
        except BaseException:
            self.result.status = "failed"
            raise
        finally:
            for layer in LAYERS:
                for table in self.spec.layer_tables(layer):
                    version = self.lake.current(layer, self.spec.name, table)
                    if version is not None:
                        self.log.versions.append((layer, table, version.name))
            self.log.store(self.session, self.lake.root, self.result.status)


def run(
    spark: SparkSession,
    spec: RunSpec,
    lake: Lake | str,
    *,
    layers: Sequence[str] = LAYERS,
    run_id: str | None = None,
    abort_on_fail: bool | None = None,
    source_base: str | None = None,
    sources: Mapping[str, SourceOverride] | None = None,
    ingested_at: datetime | None = None,
    gate: bool = True,
    stream_timeout: float | None = None,
    tables: Sequence[str] | None = None,
    set_aside: bool = False,
    skip_failed: bool = False,
) -> RunResult:
    """Run the chosen ``layers`` of ``spec`` (always in bronze, silver, gold order).

    ``sources`` replaces the file scan of named tables by a function of the
    run's session, e.g. to read tables that are already in a columnar
    store.  Unknown layer names are rejected before any work.  Raises
    :class:`GateFailed` when a gate fails and ``abort_on_fail`` (default:
    the spec's) is set; the records of the run are stored either way.
    ``tables`` restricts every layer to the named tables (source and gold names).
    Persons erased from the lake (see :mod:`lakeloom.plans.erasure`) are left out of all sources.

    With ``set_aside``, silver rows that break a declared check go to a table of
    the same name in the layer ``quarantine``, with the broken rules in column
    ``_broken_rules``, and the run goes on with the others.  With ``skip_failed``,
    a table that cannot be built, e.g. for want of its source, holds up only those
    that need it; ``outcomes`` of the result says what became of each.
    """
    chosen = check_layers(layers)
    if not isinstance(lake, Lake):
        lake = Lake(spark, lake)
    job = _Run(
        spark,
        spec,
        lake,
        run_id or new_run_id(),
        spec.abort_on_fail if abort_on_fail is None else abort_on_fail,
        source_base,
        sources or {},
        ingested_at,
        gate,
        stream_timeout,
        tables,
        set_aside,
        skip_failed,
    )
    return job.execute(chosen)
