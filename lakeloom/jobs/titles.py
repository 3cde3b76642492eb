"""Jobs of the title-catalog domain: extraction, refinement and gold marts.

The bronze and silver steps run the shipped ``titles`` spec over the stored
dumps, so the extraction rules live in one place.  Gold tables come from
the spec's SQL; the variants the spec does not declare (exact medians,
every series at once, a ranked listing) use the DataFrame marts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.casts import lenient_cast
from lakeloom.jobs.common import TITLE_SOURCES, fresh_lake, parquet_sources, read_table
from lakeloom.operators.extract import stamp_audit
from lakeloom.operators.quarantine import BROKEN
from lakeloom.operators.refine import cast_columns, dedup, drop_columns, rename_columns
from lakeloom.plans import marts
from lakeloom.plans.runner import QUARANTINE, run
from lakeloom.plans.spec import RunSpec
from lakeloom.sources.lake import Lake
from lakeloom.specs import load_spec

PIPELINE = "titles"


def build_titles(
    spark: SparkSession,
    tables_dir: str,
    layers: Sequence[str] = ("bronze", "silver"),
    tables: Sequence[str] | None = None,
) -> Lake:
    """Run layers of the titles spec over the stored dumps, without gates, into a fresh lake."""
    lake = fresh_lake(spark, PIPELINE)
    run(
        spark,
        load_spec(PIPELINE),
        lake,
        layers=layers,
        abort_on_fail=False,
        gate=False,
        sources=parquet_sources(tables_dir, TITLE_SOURCES),
        tables=tables,
    )
    return lake


def bronze_series_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode rows of the series, stamped with audit columns (bronze ``episode``)."""
    return build_titles(spark, tables_dir, ["bronze"], ["episode"]).read("bronze", PIPELINE, "episode")


def bronze_title_semijoin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of the series' episodes, by a semi-join on the title id (bronze ``basics``)."""
    return build_titles(spark, tables_dir, ["bronze"], ["episode", "basics"]).read("bronze", PIPELINE, "basics")


def bronze_select_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings rows with known votes, projected by SQL expressions during extraction."""
    spec = RunSpec.from_dict(
        {
            "pipeline": "ratings_text",
            "tables": [
                {
                    "name": "ratings",
                    "file": "title.ratings.tsv.gz",
                    "filter": "numVotes <> '\\\\N'",
                    "select": ["tconst", "trim(averageRating) AS rating_text"],
                }
            ],
        }
    )
    lake = fresh_lake(spark, "ratings_text")
    run(spark, spec, lake, layers=["bronze"], sources=parquet_sources(tables_dir, {"ratings": "title_ratings"}))
    return lake.read("bronze", "ratings_text", "ratings")


#: Silver table -> the column that names its rows.
ROW_IDS = {"episode": "episode_id", "ratings": "tconst", "basics": "title_id", "crew": "episode_id"}


def titles_quarantine_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the titles spec to gold with bad silver rows set aside, and list those with the checks they break."""
    lake = fresh_lake(spark, PIPELINE)
    run(spark, load_spec(PIPELINE), lake, sources=parquet_sources(tables_dir, TITLE_SOURCES), set_aside=True)
    return set_aside_rows(lake)


def set_aside_rows(lake: Lake) -> DataFrame:
    """Table, id and broken checks of every silver row of the titles domain that was set aside."""
    return reduce(DataFrame.unionByName, [
        lake.read(QUARANTINE, PIPELINE, table).select(
            F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.col(BROKEN).alias("rules")
        )
        for table, row_id in ROW_IDS.items()
    ])


def _silver(spark: SparkSession, tables_dir: str, table: str, needs: Sequence[str]) -> DataFrame:
    return build_titles(spark, tables_dir, ["bronze", "silver"], needs).read("silver", PIPELINE, table)


def silver_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed episodes of the series: renamed keys, lenient int season and episode."""
    return _silver(spark, tables_dir, "episode", ["episode"])


def silver_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ratings dump typed: rating as double, votes as int."""
    return _silver(spark, tables_dir, "ratings", ["ratings"])


def silver_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of the series' episodes with the key renamed."""
    return _silver(spark, tables_dir, "basics", ["episode", "basics"])


def silver_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew rows of the series' episodes with the key renamed, lists kept as text."""
    return _silver(spark, tables_dir, "crew", ["episode", "crew"])


GOLD_ORDER = {"episode_ratings": ["season", "episode"], "season_summary": ["season"]}


def _gold(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    needs = ["episode", "ratings", *(["basics"] if table == "episode_ratings" else []), table]
    stored = build_titles(spark, tables_dir, ["bronze", "silver", "gold"], needs).read("gold", PIPELINE, table)
    return stored.orderBy(*GOLD_ORDER[table])  # files keep no order, so it is made on return


def episode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated episodes of the series with season, number, title, rating and votes."""
    return _gold(spark, tables_dir, "episode_ratings")


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: rated episodes, mean and median rating, total votes."""
    return _gold(spark, tables_dir, "season_summary")


def _silver_pair(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame, DataFrame]:
    lake = build_titles(spark, tables_dir, ["bronze", "silver"], ["episode", "ratings", "basics"])
    return lake, lake.read("silver", PIPELINE, "episode"), lake.read("silver", PIPELINE, "ratings")


def season_summary_exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season summary with exact lower medians."""
    _, episode, ratings = _silver_pair(spark, tables_dir)
    return marts.season_summary(episode, ratings, exact=True)


def all_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, series and season of every episode, typed like the silver episodes."""
    raw = read_table(spark, tables_dir, "title_episode")
    return raw.select(
        F.col("tconst").alias("episode_id"),
        F.col("parentTconst").alias("series_id"),
        lenient_cast(F.col("seasonNumber"), raw.schema["seasonNumber"].dataType, "int").alias("season"),
    )


def all_series_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season summary of every series in the episode dump, typed like the silver episodes."""
    episode = all_episodes(spark, tables_dir)
    lake = build_titles(spark, tables_dir, ["bronze", "silver"], ["ratings"])
    ratings = lake.read("silver", PIPELINE, "ratings")
    return marts.season_summary(episode, ratings, by=("series_id", "season"))


def episode_rank_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated episodes by season and rating (best first) with a gap-free position."""
    lake, episode, ratings = _silver_pair(spark, tables_dir)
    rated = marts.episode_ratings(episode, ratings, lake.read("silver", PIPELINE, "basics"))
    return marts.episode_rank_listing(rated)


# -- single refinement steps on the dumps --------------------------------------
def silver_rename_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew rows renamed in declared order: tconst -> title_id -> episode_id; a missing name is ignored."""
    crew = read_table(spark, tables_dir, "title_crew")
    return rename_columns(crew, [("tconst", "title_id"), ("title_id", "episode_id"), ("absent_col", "x")])


def silver_cast_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with votes and rating cast leniently; bad values become NULL."""
    ratings = read_table(spark, tables_dir, "title_ratings")
    return cast_columns(ratings, {"numVotes": "int", "averageRating": "double"}).select(
        "tconst", "averageRating", "numVotes"
    )


def silver_dedup_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cast-listing row per (tconst, ordering), any whole row surviving."""
    return dedup(read_table(spark, tables_dir, "title_principals"), ["tconst", "ordering"])


def silver_drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped catalog rows with columns dropped by exact, case-sensitive name."""
    basics = stamp_audit(read_table(spark, tables_dir, "title_basics"), "title.basics.tsv.gz")
    return drop_columns(basics, ["_source_file", "ORIGINALTITLE", "no_such"])


# -- DuckDB reference SQL over the source tables (views named like the tables) --
# Lenient integer text: optional sign, digits with at most one point, truncated.
_INT_TEXT = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$'"
_DOUBLE_TEXT = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"


def _duck_int(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_INT_TEXT}) THEN TRY_CAST("
        f"regexp_extract({col}, '^\\s*([+-]?)', 1) || coalesce(nullif(regexp_extract({col}, '^\\s*[+-]?(\\d*)', 1), ''), '0')"
        f" AS INTEGER) END"
    )


def _duck_double(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_DOUBLE_TEXT}) THEN CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
        f" WHEN regexp_matches({col}, '^\\s*NaN\\s*$') THEN CAST('NaN' AS DOUBLE) END"
    )


CAST_RATINGS_LENIENT_SQL = f"""
SELECT tconst, {_duck_double('averageRating')} AS averageRating, {_duck_int('numVotes')} AS numVotes
FROM title_ratings
"""

RENAME_CREW_KEY_SQL = "SELECT tconst AS episode_id, directors, writers FROM title_crew"

DISTINCT_CAST_LISTING_SQL = "SELECT DISTINCT * FROM title_principals"

SERIES_SEASON_SUMMARY_EXACT_SQL = f"""
WITH ep AS (
  SELECT tconst AS episode_id, {_duck_int('seasonNumber')} AS season
  FROM title_episode WHERE parentTconst = 'tt0000000042'
), rt AS (
  SELECT tconst, {_duck_double('averageRating')} AS rating, {_duck_int('numVotes')} AS votes FROM title_ratings
)
SELECT season, count(*) AS episodes, CASE WHEN bool_or(isnan(rating)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(avg(TRY_CAST(rating AS DECIMAL(30, 10))), 3) AS DOUBLE) END AS avg_rating,
       round(quantile_disc(rating, 0.5), 3) AS median_rating, CAST(sum(votes) AS BIGINT) AS total_votes
FROM ep JOIN rt ON rt.tconst = ep.episode_id
GROUP BY season
"""

ALL_SERIES_SEASON_SUMMARY_SQL = f"""
WITH ep AS (
  SELECT tconst AS episode_id, parentTconst AS series_id, {_duck_int('seasonNumber')} AS season FROM title_episode
), rt AS (
  SELECT tconst, {_duck_double('averageRating')} AS rating, {_duck_int('numVotes')} AS votes FROM title_ratings
)
SELECT series_id, season, count(*) AS episodes, CASE WHEN bool_or(isnan(rating)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(avg(TRY_CAST(rating AS DECIMAL(30, 10))), 3) AS DOUBLE) END AS avg_rating,
       round(quantile_disc(rating, 0.5), 3) AS median_rating, CAST(sum(votes) AS BIGINT) AS total_votes
FROM ep JOIN rt ON rt.tconst = ep.episode_id
GROUP BY series_id, season
"""

SERIES_EPISODE_RATINGS_SQL = f"""
WITH ep AS (
  SELECT tconst AS episode_id, {_duck_int('seasonNumber')} AS season, {_duck_int('episodeNumber')} AS episode
  FROM title_episode WHERE parentTconst = 'tt0000000042'
), rt AS (
  SELECT tconst, {_duck_double('averageRating')} AS averageRating, {_duck_int('numVotes')} AS numVotes FROM title_ratings
), cat AS (
  SELECT b.tconst, b.primaryTitle FROM title_basics AS b WHERE b.tconst IN (SELECT episode_id FROM ep)
)
SELECT ep.episode_id, ep.season, ep.episode, cat.primaryTitle AS title, rt.averageRating, rt.numVotes
FROM ep JOIN rt ON rt.tconst = ep.episode_id LEFT JOIN cat ON cat.tconst = ep.episode_id
"""
