"""Run specs: the declarative description of one domain's lakehouse run.

A spec is a mapping (usually YAML) with these keys::

    pipeline: media                 # lake namespace
    description: free text
    source_base: /data/raw          # prefix of every table's file; a run argument overrides it
    spark: {spark.sql.shuffle.partitions: "64"}   # session settings of the run
    quality: {abort_on_fail: true}
    imports:                        # lake tables of other runs, visible to gold SQL
      - {name: episode, pipeline: titles, layer: silver, table: episode}
    tables:
      - name: anime
        file: anime/year_*.json     # file, folder or glob under source_base
        format: json                # tsv_gz (default), csv or json
        options: {}                 # reader options over the format's preset
        schema: "fonte string, ..."  # optional declared schema (no inference pass)
        filter: "<SQL predicate>"   # bronze: rows to keep
        select: ["<SQL expr>", ...] # bronze: projection
        join_filter:                # bronze: keep rows whose key an earlier table holds
          column: tconst
          keys: [{table: episode, column: tconst}]
        stream: {max_files_per_trigger: 4, drop_repeats: true}   # extract as a restartable stream
        silver: {explode, select, rename, casts, where, dedup, drop}
    views:                          # named queries that gold SQL can read; stored: true computes it once
      - {name: rated, reads: [episode, ratings], sql: "SELECT ..."}
    gold:                           # a query, or a summary block (see lakeloom.plans.summaries)
      - {name: genre_stats, sql: "SELECT ...", reads: [anime]}   # reads: default all tables named in the text
    checks:
      - {layer: silver, table: anime, checks: [{type: not_null, column: id}, ...]}

:func:`validate_spec` lists every problem before any work is done, and
:meth:`RunSpec.from_dict` raises :class:`SpecError` carrying all of them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import yaml

from lakeloom.operators.checks import RULES
from lakeloom.operators.refine import RefineBlock
from lakeloom.plans.summaries import problems as summary_problems
from lakeloom.plans.summaries import summary_sql
from lakeloom.sources.readers import FORMATS

LAYERS = ("bronze", "silver", "gold")
_TABLE_KEYS = {"name", "file", "format", "options", "schema", "filter", "select", "join_filter", "silver", "stream"}
_TOP_KEYS = {"pipeline", "description", "source_base", "spark", "quality", "imports", "tables", "views", "gold", "checks"}
_RULE_NEEDS = {
    "not_empty": (),
    "not_null": ("column",),
    "unique": ("columns",),
    "range": ("column",),
    "max_null_fraction": ("column", "limit"),
}


class SpecError(ValueError):
    """A spec that cannot run; ``problems`` lists every reason."""

    def __init__(self, problems: Sequence[tuple[str, str]]):
        self.problems = list(problems)
        super().__init__("; ".join(f"{where}: {what}" for where, what in self.problems))


@dataclass(frozen=True)
class KeySource:
    """Where wanted keys of a semi-join come from."""

    table: str
    column: str
    pipeline: str | None = None  # None: an earlier table of this run's bronze layer
    layer: str = "bronze"
    split: str | None = None  # delimiter when the column holds id lists
    none_marker: str | None = "\\N"


@dataclass(frozen=True)
class SemiJoin:
    column: str
    keys: tuple[KeySource, ...]


@dataclass(frozen=True)
class StreamSettings:
    max_files_per_trigger: int | None = None
    drop_repeats: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    file: str
    format: str = "tsv_gz"
    options: Mapping[str, object] = field(default_factory=dict)
    schema: str | None = None
    filter: str | None = None
    select: tuple[str, ...] = ()
    join_filter: SemiJoin | None = None
    silver: RefineBlock | None = None
    stream: StreamSettings | None = None

    @property
    def source_name(self) -> str:
        """The file, folder or glob, with the pattern that chooses files of the folder."""
        pattern = self.options.get("pathGlobFilter")
        return f"{self.file}/{pattern}" if pattern else self.file


@dataclass(frozen=True)
class ViewSpec:
    """A query over silver tables (those in ``reads``) that gold queries can read by name."""

    name: str
    sql: str
    reads: tuple[str, ...]
    stored: bool = False  # computed once and kept in the lake, for views that several gold tables read


@dataclass(frozen=True)
class GoldSpec:
    """A gold query; ``reads`` names the views and silver tables it uses, by default all that its text mentions."""

    name: str
    sql: str
    reads: tuple[str, ...] | None = None


@dataclass(frozen=True)
class ImportSpec:
    name: str
    pipeline: str
    layer: str
    table: str


@dataclass(frozen=True)
class CheckBlock:
    layer: str
    table: str
    rules: tuple[Mapping, ...]


@dataclass(frozen=True)
class RunSpec:
    name: str
    description: str = ""
    source_base: str = ""
    settings: Mapping[str, str] = field(default_factory=dict)
    abort_on_fail: bool = True
    tables: tuple[TableSpec, ...] = ()
    gold: tuple[GoldSpec, ...] = ()
    views: tuple[ViewSpec, ...] = ()
    checks: tuple[CheckBlock, ...] = ()
    imports: tuple[ImportSpec, ...] = ()

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    def layer_tables(self, layer: str) -> list[str]:
        """Names of the tables a layer writes, in declared order."""
        if layer == "bronze":
            return [t.name for t in self.tables]
        if layer == "silver":
            return [t.name for t in self.tables if t.silver is not None]
        return [g.name for g in self.gold]

    def needs(self, layer: str, table: str) -> list[tuple[str, str]]:
        """The lake tables of this run that a table is made from, as (layer, table) in that order."""
        if layer == "bronze":
            join = self.table(table).join_filter
            found = {(k.layer, k.table) for k in (join.keys if join else ()) if k.pipeline in (None, self.name)}
        elif layer == "silver":
            found = {("bronze", table)}
        else:
            query = next(g for g in self.gold if g.name == table)
            reads = set(query.reads if query.reads is not None else re.findall(r"\w+", query.sql))
            for view in reversed(self.views):
                if view.name in reads:
                    reads |= set(view.reads)
            found = {("silver", name) for name in reads & set(self.layer_tables("silver"))}
        return sorted(found)

    def rules_for(self, layer: str, table: str) -> list[Mapping]:
        """Every rule declared for (layer, table), across all blocks, in order."""
        out: list[Mapping] = []
        for block in self.checks:
            if block.layer == layer and block.table == table:
                out.extend(block.rules)
        return out

    def with_options(self, **changes: object) -> "RunSpec":
        from dataclasses import replace

        return replace(self, **changes)

    @classmethod
    def from_dict(cls, raw: Mapping, default_name: str | None = None) -> "RunSpec":
        problems = validate_spec(raw, default_name)
        if problems:
            raise SpecError(problems)
        return _build(raw, default_name)

    @classmethod
    def from_yaml(cls, text: str) -> "RunSpec":
        """Spec from YAML text."""
        return cls.from_dict(yaml.safe_load(text))

    @classmethod
    def load(cls, path: str | Path) -> "RunSpec":
        """Spec from a YAML file; the file stem is the default pipeline name."""
        path = Path(path)
        return cls.from_dict(yaml.safe_load(path.read_text(encoding="utf-8")), path.stem)


def _keys(raw: Mapping) -> tuple[KeySource, ...]:
    listed = raw.get("keys")
    if listed is None:
        listed = [{"table": raw.get("table"), "column": raw.get("key", raw.get("column"))}]
    return tuple(
        KeySource(
            table=k["table"],
            column=k.get("column", raw["column"]),
            pipeline=k.get("pipeline"),
            layer=k.get("layer", "bronze"),
            split=k.get("split"),
            none_marker=k.get("none_marker", "\\N"),
        )
        for k in listed
    )


def _gold(raw: Mapping) -> GoldSpec:
    if raw.get("summary"):
        return GoldSpec(raw["name"], summary_sql(raw["summary"]), (raw["summary"]["of"],))
    return GoldSpec(raw["name"], raw["sql"], tuple(raw["reads"]) if "reads" in raw else None)


def _build(raw: Mapping, default_name: str | None) -> RunSpec:
    tables = []
    for t in raw.get("tables") or []:
        jf = t.get("join_filter")
        st = t.get("stream")
        tables.append(
            TableSpec(
                name=t["name"],
                file=t["file"],
                format=t.get("format", "tsv_gz"),
                options=dict(t.get("options") or {}),
                schema=t.get("schema"),
                filter=t.get("filter"),
                select=tuple(t.get("select") or ()),
                join_filter=SemiJoin(jf["column"], _keys(jf)) if jf else None,
                silver=RefineBlock.from_dict(t["silver"]) if t.get("silver") else None,
                stream=StreamSettings(st.get("max_files_per_trigger"), bool(st.get("drop_repeats", False)))
                if isinstance(st, Mapping)
                else (StreamSettings() if st else None),
            )
        )
    return RunSpec(
        name=raw.get("pipeline") or default_name,
        description=raw.get("description", "") or "",
        source_base=raw.get("source_base", "") or "",
        settings={str(k): str(v) for k, v in (raw.get("spark") or {}).items()},
        abort_on_fail=bool((raw.get("quality") or {}).get("abort_on_fail", True)),
        tables=tuple(tables),
        gold=tuple(_gold(g) for g in raw.get("gold") or []),
        views=tuple(ViewSpec(v["name"], v["sql"], tuple(v["reads"]), bool(v.get("stored"))) for v in raw.get("views") or []),
        checks=tuple(
            CheckBlock(c["layer"], c["table"], tuple(c.get("checks") or ())) for c in raw.get("checks") or []
        ),
        imports=tuple(
            ImportSpec(i["name"], i["pipeline"], i.get("layer", "silver"), i.get("table", i["name"]))
            for i in raw.get("imports") or []
        ),
    )


def validate_spec(raw: Mapping, default_name: str | None = None) -> list[tuple[str, str]]:
    """Every problem of a raw spec as ``(where, what)``; empty when it can run."""
    problems: list[tuple[str, str]] = []
    if not isinstance(raw, Mapping):
        return [("spec", "must be a mapping")]
    for key in sorted(set(raw) - _TOP_KEYS):
        problems.append((key, "unknown key"))
    if not (raw.get("pipeline") or default_name):
        problems.append(("pipeline", "missing name"))
    seen: list[str] = []
    silver_names: set[str] = set()
    for i, t in enumerate(raw.get("tables") or []):
        where = f"tables[{i}]"
        if not isinstance(t, Mapping):
            problems.append((where, "must be a mapping"))
            continue
        for key in sorted(set(t) - _TABLE_KEYS):
            problems.append((f"{where}.{key}", "unknown key"))
        name = t.get("name")
        if not name:
            problems.append((f"{where}.name", "missing"))
        elif name in seen:
            problems.append((f"{where}.name", f"duplicate table {name!r}"))
        if not t.get("file"):
            problems.append((f"{where}.file", "missing"))
        fmt = t.get("format", "tsv_gz")
        if fmt not in FORMATS:
            problems.append((f"{where}.format", f"unknown format {fmt!r}; expected one of {sorted(FORMATS)}"))
        jf = t.get("join_filter")
        if jf is not None:
            if not isinstance(jf, Mapping) or not jf.get("column"):
                problems.append((f"{where}.join_filter", "needs a column"))
            else:
                try:
                    for k in _keys(jf):
                        if k.pipeline is None and k.table not in seen:
                            problems.append(
                                (f"{where}.join_filter", f"key table {k.table!r} is not an earlier table")
                            )
                except (KeyError, TypeError) as exc:
                    problems.append((f"{where}.join_filter", f"malformed keys ({exc})"))
        if t.get("silver"):
            try:
                RefineBlock.from_dict(t["silver"])
                silver_names.add(name)
            except (ValueError, KeyError, TypeError, AttributeError) as exc:
                problems.append((f"{where}.silver", str(exc)))
        if name:
            seen.append(name)
    if not seen:
        problems.append(("tables", "no tables declared"))
    for i, v in enumerate(raw.get("views") or []):
        if not (isinstance(v, Mapping) and v.get("name") and v.get("sql") and v.get("reads")):
            problems.append((f"views[{i}]", "needs name, sql and reads"))
    gold_names: list[str] = []
    for i, g in enumerate(raw.get("gold") or []):
        if not isinstance(g, Mapping) or not g.get("name") or not (g.get("sql") or g.get("summary")):
            problems.append((f"gold[{i}]", "needs name and sql or summary"))
        elif g.get("summary") and summary_problems(g["summary"]):
            problems.extend((f"gold[{i}].summary", what) for what in summary_problems(g["summary"]))
        elif g["name"] in gold_names:
            problems.append((f"gold[{i}].name", f"duplicate gold table {g['name']!r}"))
        else:
            gold_names.append(g["name"])
    for i, c in enumerate(raw.get("checks") or []):
        where = f"checks[{i}]"
        layer, table = c.get("layer"), c.get("table")
        if layer not in LAYERS:
            problems.append((f"{where}.layer", f"unknown layer {layer!r}"))
        known = {"bronze": set(seen), "silver": silver_names, "gold": set(gold_names)}.get(layer, set())
        if layer in LAYERS and table not in known:
            problems.append((f"{where}.table", f"unknown {layer} table {table!r}"))
        for j, rule in enumerate(c.get("checks") or []):
            kind = rule.get("type") if isinstance(rule, Mapping) else None
            if kind not in RULES:
                problems.append((f"{where}.checks[{j}]", f"unknown check type {kind!r}"))
                continue
            for need in _RULE_NEEDS[kind]:
                if need not in rule:
                    problems.append((f"{where}.checks[{j}]", f"{kind} needs {need!r}"))
    quality = raw.get("quality") or {}
    if not isinstance(quality.get("abort_on_fail", True), bool):
        problems.append(("quality.abort_on_fail", "must be true or false"))
    return problems


def check_layers(layers: Sequence[str]) -> list[str]:
    """The chosen layers in run order; unknown names are an error."""
    unknown = [layer for layer in layers if layer not in LAYERS]
    if unknown:
        raise SpecError([("layers", f"unknown layers {unknown}; expected some of {list(LAYERS)}")])
    return [layer for layer in LAYERS if layer in layers]
