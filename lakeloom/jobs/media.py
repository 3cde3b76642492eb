"""Jobs of the media-listing domain: page refinement, work shapes and gold marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.casts import lenient_cast
from lakeloom.jobs.common import MEDIA_SOURCES, fresh_lake, parquet_sources, read_table
from lakeloom.operators.extract import stamp_audit
from lakeloom.operators.refine import dedup, explode_column, refine, select_exprs, where
from lakeloom.plans import marts
from lakeloom.plans.runner import run
from lakeloom.sources.lake import Lake
from lakeloom.specs import load_spec

PIPELINE = "media"
EXCLUDE_ADULT = (
    "NOT array_contains(coalesce(genres, CAST(array() AS ARRAY<STRING>)), 'Hentai') "
    "AND id IS NOT NULL AND start_year IS NOT NULL"
)


def build_media(
    spark: SparkSession,
    tables_dir: str,
    layers: Sequence[str] = ("bronze", "silver"),
    tables: Sequence[str] | None = None,
) -> Lake:
    """Run layers of the media spec over the stored page tables, without gates, into a fresh lake."""
    lake = fresh_lake(spark, PIPELINE)
    run(
        spark,
        load_spec(PIPELINE),
        lake,
        layers=layers,
        abort_on_fail=False,
        gate=False,
        sources=parquet_sources(tables_dir, MEDIA_SOURCES),
        tables=tables,
    )
    return lake


def silver_anime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, filtered row per anime work, from its latest fetch."""
    return build_media(spark, tables_dir, tables=["anime"]).read("silver", PIPELINE, "anime")


def silver_manga(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, filtered row per manga work, from its latest fetch."""
    return build_media(spark, tables_dir, tables=["manga"]).read("silver", PIPELINE, "manga")


def _silver_works(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lake = build_media(spark, tables_dir)
    return lake.read("silver", PIPELINE, "anime"), lake.read("silver", PIPELINE, "manga")


GOLD_ORDER = {
    "genre_stats": ["kind", "works", "genre"],
    "genre_pair_stats": ["kind", "works", "genre_a", "genre_b"],
    "decade_stats": ["kind", "decade"],
    "format_stats": ["kind", "works", "format"],
    "episode_bucket_stats": ["position"],
}


def _gold(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    needs = ["anime", "manga", table]
    stored = build_media(spark, tables_dir, ["bronze", "silver", "gold"], needs).read("gold", PIPELINE, table)
    # files keep no order, so it is made on return, frequent groups first
    order = GOLD_ORDER[table]
    return stored.orderBy(*order, ascending=[name != "works" for name in order])


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and genre: works, mean and median score, median popularity, popular works."""
    return _gold(spark, tables_dir, "genre_stats")


def genre_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and genre pair within works: count and median score."""
    return _gold(spark, tables_dir, "genre_pair_stats")


def decade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and start decade: works, mean and median score, median popularity."""
    return _gold(spark, tables_dir, "decade_stats")


def format_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and format, the missing format as its own group."""
    return _gold(spark, tables_dir, "format_stats")


def episode_bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anime per episode-count bucket, with the bucket's position in the report order."""
    return _gold(spark, tables_dir, "episode_bucket_stats")


def genre_stats_exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre statistics with exact lower medians (as doubles)."""
    anime, manga = _silver_works(spark, tables_dir)
    return marts.genre_stats_exact(marts.works(anime, manga))


def episode_bucket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anime with its episode-count bucket and start decade."""
    anime = build_media(spark, tables_dir, tables=["anime"]).read("silver", PIPELINE, "anime")
    return marts.episode_bucket_labels(anime)


def works_union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anime and manga works stacked with a kind tag."""
    return marts.works(*_silver_works(spark, tables_dir))


def work_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per work and genre element."""
    return marts.work_genre_rows(marts.works(*_silver_works(spark, tables_dir)))


def work_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unordered pair of different genres within a work."""
    return marts.work_genre_pairs(marts.works(*_silver_works(spark, tables_dir)))


# -- single refinement steps on the page tables --------------------------------
def explode_pages(spark: SparkSession, tables_dir: str, source: str = "anime_pages") -> DataFrame:
    """Pages stamped like bronze and exploded to one row per work (alias ``media``)."""
    pages = stamp_audit(read_table(spark, tables_dir, source), "anime/year_*.json")
    return explode_column(pages, "data", "media")


FLATTEN = [
    "media.id AS id",
    "media.title.romaji AS title_romaji",
    "media.title.native AS title_native",
    "media.startDate.year AS start_year",
    "media.genres AS genres",
    "coletado_utc",
]


def silver_select_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested work fields flattened into top-level columns by declared expressions."""
    return select_exprs(explode_pages(spark, tables_dir), FLATTEN)


def silver_where_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened works with start_year typed, filtered by the adult-content predicate."""
    flat = select_exprs(explode_pages(spark, tables_dir), FLATTEN)
    typed = flat.withColumn("start_year", lenient_cast(F.col("start_year"), flat.schema["start_year"].dataType, "int"))
    return where(typed, EXCLUDE_ADULT)


def silver_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One manga row per id, the copy of the latest fetch."""
    pages = read_table(spark, tables_dir, "manga_pages")
    flat = select_exprs(
        explode_column(pages, "data", "media"),
        ["media.id AS id", "media.popularity AS popularity", "media.averageScore AS average_score", "coletado_utc"],
    )
    return dedup(flat, ["id"], latest_by="coletado_utc")


def silver_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refine block written in scrambled key order still applies in the fixed order."""
    block = {
        "dedup": {"keys": ["id"], "latest_by": "coletado_utc"},
        "where": "score >= 60",
        "casts": {"score": "int"},
        "rename": {"average_score": "score"},
        "select": ["media.id AS id", "media.averageScore AS average_score", "coletado_utc"],
        "explode": {"column": "data", "alias": "media"},
    }
    return refine(read_table(spark, tables_dir, "anime_pages"), block)


# -- DuckDB reference SQL over the source tables (views named like the tables) --
def _duck_works(pages: str, extra: str) -> str:
    """Silver works of a page table: exploded, typed, filtered, latest fetch per id."""
    return f"""
    SELECT w.*
    FROM (
      SELECT arg_max(struct_pack(id := e.id, format := e.format, average_score := TRY_CAST(e.averageScore AS INTEGER),
                                 popularity := TRY_CAST(e.popularity AS INTEGER),
                                 start_year := TRY_CAST(e.startDate.year AS INTEGER), genres := e.genres,
                                 episodes := {extra}), struct_pack(at := coletado_utc, row := e)) AS w
      FROM (SELECT unnest(data) AS e, coletado_utc FROM {pages})
      WHERE e.id IS NOT NULL AND TRY_CAST(e.startDate.year AS INTEGER) IS NOT NULL
        AND NOT list_contains(coalesce(e.genres, []), 'Hentai')
        AND len(list_filter(coalesce(e.genres, []), lambda x: x IS NULL)) = 0
      GROUP BY e.id
    )
    """


ANIME_WORKS_SQL = _duck_works("anime_pages", "TRY_CAST(e.episodes AS INTEGER)")
MANGA_WORKS_SQL = _duck_works("manga_pages", "NULL")

LATEST_MANGA_COPY_SQL = """
SELECT e.id AS id, arg_max(e.popularity, struct_pack(at := coletado_utc, p := e.popularity, s := e.averageScore)) AS popularity,
       arg_max(e.averageScore, struct_pack(at := coletado_utc, p := e.popularity, s := e.averageScore)) AS average_score,
       max(coletado_utc) AS coletado_utc
FROM (SELECT unnest(data) AS e, coletado_utc FROM manga_pages)
GROUP BY e.id
"""

WORKS_TAGGED_SQL = f"""
SELECT 'anime' AS kind, id, format, average_score, popularity, start_year, genres FROM ({ANIME_WORKS_SQL}) a
UNION ALL
SELECT 'manga' AS kind, id, format, average_score, popularity, start_year, genres FROM ({MANGA_WORKS_SQL}) m
"""

WORK_GENRE_ROWS_SQL = f"""
SELECT kind, id, unnest(genres) AS genre, average_score, popularity FROM ({WORKS_TAGGED_SQL}) w
"""

GENRE_STATS_EXACT_SQL = f"""
SELECT kind, genre, count(*) AS works, round(avg(average_score), 2) AS avg_score,
       CAST(quantile_disc(average_score, 0.5) AS DOUBLE) AS median_score,
       CAST(quantile_disc(popularity, 0.5) AS DOUBLE) AS median_popularity,
       count(*) FILTER (WHERE popularity >= 1000) AS popular_works
FROM ({WORK_GENRE_ROWS_SQL}) g
GROUP BY kind, genre
"""

EPISODE_BUCKET_LABELS_SQL = f"""
SELECT id, episodes,
       CASE WHEN episodes IS NULL THEN 'unknown' WHEN episodes = 1 THEN '1'
            WHEN episodes BETWEEN 2 AND 12 THEN '2-12' WHEN episodes BETWEEN 13 AND 24 THEN '13-24'
            WHEN episodes BETWEEN 25 AND 52 THEN '25-52' ELSE '53+' END AS bucket,
       CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade
FROM ({ANIME_WORKS_SQL}) a
"""

GENRE_PAIR_STATS_SQL = f"""
SELECT kind, genre_a, genre_b, count(*) AS works, quantile_disc(average_score, 0.5) AS median_score
FROM ({WORKS_TAGGED_SQL}) w, unnest(w.genres) AS a(genre_a), unnest(w.genres) AS b(genre_b)
WHERE genre_a < genre_b
GROUP BY ALL
"""

DECADE_STATS_SQL = f"""
SELECT kind, CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, count(*) AS works,
       round(avg(average_score), 2) AS avg_score, quantile_disc(average_score, 0.5) AS median_score,
       quantile_disc(popularity, 0.5) AS median_popularity
FROM ({WORKS_TAGGED_SQL}) w
GROUP BY ALL
"""

FORMAT_STATS_SQL = f"""
SELECT kind, format, count(*) AS works, round(avg(average_score), 2) AS avg_score,
       quantile_disc(average_score, 0.5) AS median_score
FROM ({WORKS_TAGGED_SQL}) w
GROUP BY ALL
"""

EPISODE_BUCKET_STATS_SQL = f"""
SELECT bucket, list_position(['1', '2-12', '13-24', '25-52', '53+', 'unknown'], bucket) AS position, count(*) AS works,
       round(avg(average_score), 2) AS avg_score, quantile_disc(average_score, 0.5) AS median_score
FROM ({EPISODE_BUCKET_LABELS_SQL}) l JOIN ({ANIME_WORKS_SQL}) a USING (id)
GROUP BY ALL
"""
