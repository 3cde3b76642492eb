"""Quality-check jobs: single rules, a whole declared suite, and a layer gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs import media, titles
from lakeloom.jobs.common import MEDIA_SOURCES, TITLE_SOURCES, fresh_lake, parquet_sources, read_table
from lakeloom.operators.checks import run_checks
from lakeloom.plans.records import check_events
from lakeloom.plans.runner import GateFailed, run
from lakeloom.specs import load_spec

SUITE_COLUMNS = [
    "layer",
    "table_name",
    "position",
    "rule",
    "passed",
    "row_count",
    "null_count",
    "distinct_count",
    "min_value",
    "max_value",
    "null_fraction",
]


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the bronze episode extract and whether it is non-empty."""
    episode = titles.bronze_series_extract(spark, tables_dir)
    return run_checks(episode, [{"type": "not_empty"}], "episode", "bronze").select("row_count", "passed")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of the typed season column of the silver episodes."""
    episode = titles.silver_episode(spark, tables_dir)
    return run_checks(episode, [{"type": "not_null", "column": "season"}], "episode", "silver").select(
        "column_name", "null_count", "passed", "error"
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct keys of the silver ratings."""
    ratings = titles.silver_ratings(spark, tables_dir)
    return run_checks(ratings, [{"type": "unique", "columns": ["tconst"]}], "ratings", "silver").select(
        "row_count", "distinct_count", "passed"
    )


def check_unique_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of (tconst, ordering) on the raw cast listing, which holds exact repeats."""
    principals = read_table(spark, tables_dir, "title_principals")
    rule = {"type": "unique", "columns": ["tconst", "ordering"]}
    return run_checks(principals, [rule], "principals", "bronze").select("row_count", "distinct_count", "passed")


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed extremes of the silver ratings' averageRating against 0..10."""
    ratings = titles.silver_ratings(spark, tables_dir)
    rule = {"type": "range", "column": "averageRating", "min": 0, "max": 10}
    return run_checks(ratings, [rule], "ratings", "silver").select("min_value", "max_value", "passed")


def check_max_null_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of anime works without a score, against a limit of 0.1."""
    anime = media.silver_anime(spark, tables_dir)
    rule = {"type": "max_null_fraction", "column": "average_score", "limit": 0.1}
    return run_checks(anime, [rule], "anime", "silver").select("null_fraction", "limit", "passed")


def check_suite_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check of the titles spec, one row each, from a run that never stops."""
    lake = fresh_lake(spark, "titles")
    result = run(
        spark,
        load_spec("titles"),
        lake,
        abort_on_fail=False,
        sources=parquet_sources(tables_dir, TITLE_SOURCES),
    )
    return check_events(spark, lake.root).where(F.col("run_id") == result.run_id).select(*SUITE_COLUMNS)


def quality_gate_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver gate of the media spec: every check of both tables and the gate verdict.

    The run aborts on a failed gate, so no gold table is built then; the
    stored results are returned either way.
    """
    lake = fresh_lake(spark, "media")
    try:
        result = run(
            spark,
            load_spec("media"),
            lake,
            layers=["bronze", "silver", "gold"],
            abort_on_fail=True,
            sources=parquet_sources(tables_dir, MEDIA_SOURCES),
        )
    except GateFailed as failed:
        result = failed.result
    silver = [r for r in result.checks if r["layer"] == "silver"]
    verdict = all(r["passed"] for r in silver)
    return (
        check_events(spark, lake.root)
        .where((F.col("run_id") == result.run_id) & (F.col("layer") == "silver"))
        .select(*SUITE_COLUMNS, F.lit(verdict).alias("gate_passed"))
    )


# -- DuckDB reference SQL over the source tables (views named like the tables) --
SERIES_NOT_EMPTY_SQL = """
SELECT count(*) AS row_count, count(*) > 0 AS passed FROM title_episode WHERE parentTconst = 'tt0000000042'
"""

RATINGS_KEY_UNIQUE_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT tconst FROM title_ratings)) AS distinct_count,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT tconst FROM title_ratings)) AS passed
FROM title_ratings
"""

CAST_LISTING_KEY_UNIQUE_SQL = """
WITH k AS (SELECT count(*) AS n FROM (SELECT DISTINCT tconst, ordering FROM title_principals))
SELECT count(*) AS row_count, (SELECT n FROM k) AS distinct_count, count(*) = (SELECT n FROM k) AS passed
FROM title_principals
"""
