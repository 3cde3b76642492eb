"""Helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.lake import Lake
from lakeloom.workspace import new_work_dir

# Spec table name -> source table name, for the two shipped domains.
TITLE_SOURCES = {
    "episode": "title_episode",
    "ratings": "title_ratings",
    "basics": "title_basics",
    "crew": "title_crew",
}
MEDIA_SOURCES = {"anime": "anime_pages", "manga": "manga_pages"}
CREW_SOURCES = {"principals": "title_principals", "names": "name_basics"}

SERIES = "tt0000000042"  # the series the titles spec extracts


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_sources(tables_dir: str, mapping: Mapping[str, str]) -> dict:
    """Source overrides that read each spec table from its stored parquet table."""
    return {
        spec_table: (lambda session, path=table_path(tables_dir, source): session.read.parquet(path))
        for spec_table, source in mapping.items()
    }


def fresh_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, new_work_dir(spark, label))


def stream_pattern(name: str) -> str:
    """What a file stream reads below a tables folder to get one table, be it a file or a folder of files.

    A stream takes a single file only by a pattern, so the name is written as one.
    """
    return f"{{{name}.parquet}}"
