"""Lake store jobs: full replacement and reads by layer, pipeline and table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import fresh_lake, read_table
from lakeloom.sources.lake import Lake


def _write_twice(spark: SparkSession, tables_dir: str) -> tuple[Lake, int]:
    episode = read_table(spark, tables_dir, "title_episode")
    lake = fresh_lake(spark, "demo")
    lake.write(episode.where(F.col("seasonNumber") == "1"), "bronze", "demo", "episode")
    rows = lake.write(episode.where(F.col("seasonNumber") == "2"), "bronze", "demo", "episode")
    return lake, rows


def lake_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write season-1 episodes, then season-2 episodes, to one table; the second replaces the first."""
    _, rows = _write_twice(spark, tables_dir)
    return spark.createDataFrame([(rows,)], "rows bigint")


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored contents after the two writes of :func:`lake_overwrite`."""
    lake, _ = _write_twice(spark, tables_dir)
    return lake.read("bronze", "demo", "episode")


# -- DuckDB reference SQL over the source tables (views named like the tables) --
SEASON_TWO_EPISODES_SQL = "SELECT * FROM title_episode WHERE seasonNumber = '2'"
SEASON_TWO_COUNT_SQL = "SELECT count(*) AS rows FROM title_episode WHERE seasonNumber = '2'"
