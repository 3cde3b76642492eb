"""Cast and crew jobs: streaming extraction of the large listings and the crew marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs import titles
from lakeloom.jobs.common import SERIES, fresh_lake, stream_pattern, table_path
from lakeloom.operators.extract import split_keys
from lakeloom.plans import marts
from lakeloom.plans.runner import run
from lakeloom.plans.spec import RunSpec
from lakeloom.sources.lake import Lake
from lakeloom.streaming.extract import stream_extract

PIPELINE = "crew_names"


def _stream(
    spark: SparkSession,
    lake: Lake,
    tables_dir: str,
    source: str,
    table: str,
    keys: DataFrame,
    column: str,
    key_column: str,
    drop_repeats: bool,
) -> DataFrame:
    stream_extract(
        spark,
        f"{tables_dir.rstrip('/')}/{stream_pattern(source)}",
        "parquet",
        spark.read.parquet(table_path(tables_dir, source)).schema,
        lake.stream_path("bronze", PIPELINE, table),
        lake.checkpoint_path("bronze", PIPELINE, table),
        keys=keys,
        column=column,
        key_column=key_column,
        drop_repeats=drop_repeats,
    )
    return lake.read("bronze", PIPELINE, table)


def _series_lake(spark: SparkSession, tables_dir: str) -> Lake:
    return titles.build_titles(spark, tables_dir, ["bronze", "silver"], ["episode", "ratings", "crew"])


def _principals(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    episodes = lake.read("silver", titles.PIPELINE, "episode").select("episode_id")
    return _stream(spark, lake, tables_dir, "title_principals", "principals", episodes, "tconst", "episode_id", True)


def _names(spark: SparkSession, tables_dir: str, lake: Lake, principals: DataFrame) -> DataFrame:
    crew = lake.read("silver", titles.PIPELINE, "crew")
    wanted = (
        principals.select(F.col("nconst").alias("_id"))
        .unionByName(split_keys(crew.select("directors"), "directors").select(F.col("directors").alias("_id")))
        .unionByName(split_keys(crew.select("writers"), "writers").select(F.col("writers").alias("_id")))
    )
    return _stream(spark, lake, tables_dir, "name_basics", "names", wanted, "nconst", "_id", False)


def principals_stream_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits of the series' episodes from the cast listing, streamed, exact repeats dropped."""
    lake = _series_lake(spark, tables_dir)
    return _principals(spark, tables_dir, lake).select(
        "tconst", "ordering", "nconst", "category", "job", "characters"
    )


def names_stream_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows named by the series' credits or crew lists, streamed from the name listing."""
    lake = _series_lake(spark, tables_dir)
    return _names(spark, tables_dir, lake, _principals(spark, tables_dir, lake))


def series_cast_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and credit category in the series: distinct episodes and credits, with the name."""
    lake = _series_lake(spark, tables_dir)
    principals = _principals(spark, tables_dir, lake)
    return marts.series_cast_credits(principals, _names(spark, tables_dir, lake, principals))


def director_episode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director of the series: rated episodes directed and their mean rating, with the name."""
    lake = _series_lake(spark, tables_dir)
    principals = _principals(spark, tables_dir, lake)
    names = _names(spark, tables_dir, lake, principals)
    return marts.director_episode_ratings(
        lake.read("silver", titles.PIPELINE, "crew"), lake.read("silver", titles.PIPELINE, "ratings"), names
    )


def series_cast_spec(spark: SparkSession, tables_dir: str, series: Sequence[str]) -> RunSpec:
    """Cast of the given series: the large cast listing is read as a stream, so added series are backfilled."""
    wanted = ", ".join("'" + name.replace("'", "\\'") + "'" for name in series)
    credits = spark.read.parquet(table_path(tables_dir, "title_principals")).schema
    return RunSpec.from_dict({
        "pipeline": "series_cast",
        "source_base": tables_dir,
        "tables": [
            {"name": "episode", "file": "title_episode.parquet", "format": "parquet",
             "filter": f"parentTconst IN ({wanted})",
             "silver": {"select": ["tconst AS episode_id", "parentTconst AS series_id"]}},
            {"name": "principals", "file": stream_pattern("title_principals"), "format": "parquet",
             "stream": {"drop_repeats": True},
             "schema": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in credits),
             "join_filter": {"column": "tconst", "keys": [{"table": "episode", "column": "tconst"}]},
             "silver": {"select": ["tconst AS episode_id", "nconst", "category"]}},
            {"name": "names", "file": "name_basics.parquet", "format": "parquet",
             "join_filter": {"column": "nconst", "keys": [{"table": "principals", "column": "nconst"}]},
             "silver": {"select": ["nconst", "primaryName AS name"]}},
        ],
        "gold": [{
            "name": "cast",
            "reads": ["episode", "principals", "names"],
            "sql": """
                SELECT series_id, nconst, category, name, episodes
                FROM (SELECT series_id, nconst, category, count(DISTINCT episode_id) AS episodes
                      FROM principals JOIN episode USING (episode_id)
                      GROUP BY series_id, nconst, category)
                LEFT JOIN names USING (nconst)""",
        }],
    })


def series_added_run(
    spark: SparkSession, tables_dir: str, first: str = SERIES, added: str = "tt0000000077"
) -> DataFrame:
    """Extract the cast of one series, add another one to the same lake, and return the cast of both."""
    lake = fresh_lake(spark, "series_cast")
    run(spark, series_cast_spec(spark, tables_dir, [first]), lake)
    run(spark, series_cast_spec(spark, tables_dir, [first, added]), lake)
    return lake.read("gold", "series_cast", "cast")
