"""Jobs over the test tables, compared with the reference SQL kept beside them."""

import math

import duckdb
import pytest

from lakeloom.jobs import lake, media, quality, titles

TABLES = ["title_episode", "title_basics", "title_ratings", "title_crew", "title_principals", "name_basics",
          "anime_pages", "manga_pages"]

CASES = [
    (titles.silver_cast_lenient, titles.CAST_RATINGS_LENIENT_SQL),
    (titles.silver_rename_chain, titles.RENAME_CREW_KEY_SQL),
    (titles.silver_dedup_any, titles.DISTINCT_CAST_LISTING_SQL),
    (titles.season_summary, titles.SERIES_SEASON_SUMMARY_EXACT_SQL),
    (titles.season_summary_exact_median, titles.SERIES_SEASON_SUMMARY_EXACT_SQL),
    (titles.all_series_season_summary, titles.ALL_SERIES_SEASON_SUMMARY_SQL),
    (titles.episode_ratings, titles.SERIES_EPISODE_RATINGS_SQL),
    (quality.check_not_empty, quality.SERIES_NOT_EMPTY_SQL),
    (quality.check_unique, quality.RATINGS_KEY_UNIQUE_SQL),
    (quality.check_unique_composite, quality.CAST_LISTING_KEY_UNIQUE_SQL),
    (lake.lake_scan, lake.SEASON_TWO_EPISODES_SQL),
    (lake.lake_overwrite, lake.SEASON_TWO_COUNT_SQL),
    (media.silver_dedup_latest, media.LATEST_MANGA_COPY_SQL),
    (media.works_union_tagged, media.WORKS_TAGGED_SQL),
    (media.work_genre_rows, media.WORK_GENRE_ROWS_SQL),
    (media.genre_stats_exact_median, media.GENRE_STATS_EXACT_SQL),
    (media.genre_stats, media.GENRE_STATS_EXACT_SQL),
    (media.genre_pair_stats, media.GENRE_PAIR_STATS_SQL),
    (media.decade_stats, media.DECADE_STATS_SQL),
    (media.format_stats, media.FORMAT_STATS_SQL),
    (media.episode_bucket_stats, media.EPISODE_BUCKET_STATS_SQL),
    (media.episode_bucket_labels, media.EPISODE_BUCKET_LABELS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sorted(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, scale, job, sql):
    folder, con = scale
    assert _sorted(job(spark, folder).collect()) == _sorted(con.execute(sql).fetchall())


def test_all_series_contains_the_extracted_series(spark, small_dir):
    whole = titles.all_series_season_summary(spark, small_dir).where("series_id = 'tt0000000042'").drop("series_id")
    one = titles.season_summary(spark, small_dir)
    assert _sorted(whole.collect()) == _sorted(one.collect())


def test_rank_listing_positions(spark, small_dir):
    rows = titles.episode_rank_listing(spark, small_dir).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))


def test_plans_have_no_python_udfs(spark, small_dir):
    for job in (media.genre_pair_stats, titles.season_summary, quality.check_suite_results):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
