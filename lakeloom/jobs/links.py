"""Jobs that bring the media listing and the title catalog together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.common import MEDIA_SOURCES, TITLE_SOURCES, fresh_lake, parquet_sources
from lakeloom.plans.runner import run
from lakeloom.specs import load_spec


def anime_catalog_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per anime work: its entry in the title catalog, with the rating there, if exactly one fits.

    ``status`` is ``none`` if no entry fits, ``matched`` if one does and fits no
    other work, and ``ambiguous`` otherwise.
    """
    lake = fresh_lake(spark, "links")
    for spec, table, sources in (("media", "anime", MEDIA_SOURCES), ("titles", "ratings", TITLE_SOURCES)):
        run(spark, load_spec(spec), lake, layers=["bronze", "silver"], gate=False, tables=[table],
            sources=parquet_sources(tables_dir, sources))
    run(spark, load_spec("catalog_links"), lake, sources=parquet_sources(tables_dir, {"entries": "title_basics"}))
    return lake.read("gold", "catalog_links", "anime_links")
