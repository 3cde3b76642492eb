"""Single-layer jobs of the media spec, and spec validation against the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.jobs.common import MEDIA_SOURCES, TITLE_SOURCES, CREW_SOURCES, fresh_lake, parquet_sources, read_table
from lakeloom.operators.extract import stamp_audit
from lakeloom.plans.records import layer_events
from lakeloom.plans.runner import run
from lakeloom.plans.spec import validate_spec
from lakeloom.specs import SPEC_DIR, load_spec

import yaml


def _layer_rows(spark: SparkSession, lake_root: str, run_id: str, layer: str) -> DataFrame:
    return (
        layer_events(spark, lake_root)
        .where((F.col("run_id") == run_id) & (F.col("layer") == layer))
        .select("table_name", "rows")
    )


def bronze_pages_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anime pages as bronze stores them: every page column plus audit columns."""
    lake = fresh_lake(spark, "media")
    sources = parquet_sources(tables_dir, MEDIA_SOURCES)
    run(spark, load_spec("media"), lake, layers=["bronze"], sources=sources, tables=["anime"], gate=False)
    return lake.read("bronze", "media", "anime")


def silver_layer_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver layer alone: refine the stored bronze pages of each table with a silver block."""
    lake = fresh_lake(spark, "media")
    spec = load_spec("media")
    run(spark, spec, lake, layers=["bronze"], gate=False, sources=parquet_sources(tables_dir, MEDIA_SOURCES))
    result = run(spark, spec, lake, layers=["silver"], gate=False)
    return _layer_rows(spark, lake.root, result.run_id, "silver")


def gold_layer_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold layer alone: the spec's SQL over the stored silver tables, one row per gold table."""
    lake = fresh_lake(spark, "media")
    spec = load_spec("media")
    run(
        spark, spec, lake, layers=["bronze", "silver"], gate=False, sources=parquet_sources(tables_dir, MEDIA_SOURCES)
    )
    result = run(spark, spec, lake, layers=["gold"], gate=False)
    return _layer_rows(spark, lake.root, result.run_id, "gold")


PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("spec", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)

# Source table of each spec table, for checking expressions against real columns.
_SOURCES = {**TITLE_SOURCES, **MEDIA_SOURCES, **CREW_SOURCES}


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the shipped specs and of a deliberately broken one, found before any work.

    Structure is checked first (unknown keys and layers, missing names,
    bad formats, checks naming unknown tables).  Then each table's row
    filter and projection is analysed, without running a job, against the
    schema of its stored source table, so an expression naming a missing
    column is reported too.
    """
    specs = {p.stem: yaml.safe_load(p.read_text(encoding="utf-8")) for p in sorted(SPEC_DIR.glob("*.yaml"))}
    broken = yaml.safe_load((SPEC_DIR / "titles.yaml").read_text(encoding="utf-8"))
    broken["pipeline"] = "titles_broken"
    broken["tables"][0]["format"] = "xlsx"
    broken["tables"][1]["filter"] = "no_such_column > 1"
    broken["tables"][2].pop("file")
    broken["checks"].append({"layer": "platinum", "table": "episode", "checks": [{"type": "not_null"}]})
    broken["checks"].append({"layer": "silver", "table": "missing_table", "checks": [{"type": "not_empty"}]})
    specs["titles_broken"] = broken
    problems = []
    for name, raw in specs.items():
        problems.extend((name, where, what) for where, what in validate_spec(raw, name))
        for i, table in enumerate(raw.get("tables") or []):
            source = _SOURCES.get(table.get("name"))
            if source is None:
                continue
            df = stamp_audit(read_table(spark, tables_dir, source), str(table.get("file")))
            try:
                if table.get("filter"):
                    df = df.where(table["filter"])
                if table.get("select"):
                    df = df.selectExpr(*table["select"])
                df.schema
            except Exception as exc:  # an expression that cannot be analysed
                problems.append((name, f"tables[{i}]", f"{type(exc).__name__}: {str(exc).splitlines()[0]}"))
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)
