"""Incremental-load jobs: daily merges, version history and stream upserts over media pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import fresh_lake, stream_pattern, table_path
from lakeloom.operators.changes import version_history
from lakeloom.operators.refine import RefineBlock, dedup, refine
from lakeloom.plans import marts
from lakeloom.sources.parts import PartedTable, in_buckets
from lakeloom.specs import load_spec
from lakeloom.streaming.upsert import stream_upsert

WORK_FIELDS = ["id", "average_score", "popularity", "start_year", "genres", "coletado_utc"]


def typed_works(spec_table: str) -> RefineBlock:
    """The media spec's refine block of a table without its dedup step."""
    block = load_spec("media").table(spec_table).silver
    return replace(block, dedup=(), dedup_latest_by=None)


def _pages(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    # Pages as bronze holds them; the audit time is not part of these results.
    return spark.read.parquet(table_path(tables_dir, source)).withColumn("_ingested_at", F.current_timestamp())


def media_works_merge(spark: SparkSession, tables_dir: str, parts: int = 8) -> DataFrame:
    """Merge manga pages into a works table one fetch day at a time, in date order.

    Each day's pages are typed and filtered like the silver layer, reduced
    to the latest copy per id and merged by id; a known id takes the day's
    copy unless it is older.  The days are few (one per fetch date); each
    reads that day's pages only and rewrites only those of the table's ``parts`` that change.
    """
    pages = _pages(spark, tables_dir, "manga_pages")
    days = sorted(r[0] for r in pages.select(F.substring("coletado_utc", 1, 10)).distinct().collect())
    works = PartedTable(fresh_lake(spark, "media_merge"), "silver", "media", "manga_works", ["id"], in_buckets(["id"], parts))
    block = typed_works("manga")
    for day in days:
        batch = refine(pages.where(F.col("coletado_utc").startswith(day)), block).select(*WORK_FIELDS)
        works.upsert(dedup(batch, ["id"], "coletado_utc"), "coletado_utc")
    return works.read()


def media_popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each work's (popularity, score) across fetches, with validity intervals."""
    anime = refine(_pages(spark, tables_dir, "anime_pages"), typed_works("anime"))
    manga = refine(_pages(spark, tables_dir, "manga_pages"), typed_works("manga"))
    observed = marts.union_tagged_columns(anime, manga, ["id", "popularity", "average_score", "coletado_utc"])
    history = version_history(observed, ["kind", "id"], "coletado_utc", ["popularity", "average_score"])
    return history.select("kind", "id", "popularity", "average_score", "valid_from", "valid_to", "is_current")


def works_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream anime pages and upsert each work by id, keeping its latest fetch."""
    lake = fresh_lake(spark, "media_stream")
    schema = spark.read.parquet(table_path(tables_dir, "anime_pages")).schema
    stream = spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{stream_pattern('anime_pages')}")
    block = typed_works("anime")
    stream_upsert(
        stream.withColumn("_ingested_at", F.current_timestamp()),
        lake,
        "silver",
        "media",
        "anime_works",
        ["id"],
        "coletado_utc",
        lake.checkpoint_path("silver", "media", "anime_works"),
        transform=lambda batch: refine(batch, block).select(*WORK_FIELDS),
    )
    return lake.read("silver", "media", "anime_works")
