"""Jobs that keep stored tables up to date as new snapshots of the ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.changes import DELETE, snapshot_changes
from lakeloom.operators.refine import refine
from lakeloom.plans import marts
from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import PartedTable, in_buckets
from lakeloom.specs import load_spec

PIPELINE = "titles"
VALUES = ["averageRating", "numVotes"]
GROUP = ["series_id", "season"]


def ratings_snapshot(lake: Lake, buckets: int = 32) -> PartedTable:
    """The ratings as last delivered, in buckets of titles."""
    return PartedTable(lake, "bronze", PIPELINE, "ratings_snapshot", ["tconst"], in_buckets(["tconst"], buckets))


def stored_summaries(lake: Lake, buckets: int = 32) -> PartedTable:
    """Season summaries of all series, in buckets of series."""
    return PartedTable(lake, "gold", PIPELINE, "all_series_season_summary", GROUP, in_buckets(GROUP[:1], buckets))


def _summaries(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    return marts.season_summary(episode, refine(ratings, load_spec(PIPELINE).table("ratings").silver), by=GROUP)


def refresh_season_summaries(lake: Lake, episode: DataFrame, ratings: DataFrame, buckets: int = 32) -> DataFrame:
    """Bring the stored season summaries up to date with a new snapshot of ``ratings`` (raw strings).

    The first call stores summaries of all seasons and touches none.  Later ones find the titles
    that changed since the last snapshot, work out only the seasons these belong
    to, and rewrite only the buckets in which a summary differs.  ``episode`` has
    ``episode_id``, ``series_id`` and ``season``.  ``buckets`` must stay the same from
    call to call; take so many that one is read and written in seconds.

    Returns a row per season touched: the number of ``changed_episodes``, and the
    new ``episodes``, ``avg_rating`` and ``total_votes``.  A season without rated
    episodes leaves the table and has 0 episodes.  The snapshot is replaced last,
    so a refresh that stopped midway is repeated by the next one.
    """
    snapshot, summaries = ratings_snapshot(lake, buckets), stored_summaries(lake, buckets)
    ratings = ratings.select("tconst", *VALUES)
    if not snapshot.exists():
        summaries.create(_summaries(episode, ratings))
        snapshot.create(ratings)
        return summaries.read().select(
            *GROUP, F.lit(0).cast("long").alias("changed_episodes"), "episodes", "avg_rating", "total_votes"
        ).limit(0)
    names = ("bronze", PIPELINE, "ratings_changes")
    lake.write(snapshot_changes(snapshot.read(), ratings, "tconst", VALUES), *names)
    changes = lake.read(*names)

    named = changes.select(F.col("tconst").alias("episode_id"))
    names = ("gold", PIPELINE, "touched_seasons")
    lake.write(episode.join(named, "episode_id").groupBy(*GROUP).agg(F.count("*").alias("changed_episodes")), *names)
    touched = lake.read(*names)

    keys = touched.select(F.col("series_id").alias("_series"), F.col("season").alias("_season"))
    in_touched = F.col("series_id").eqNullSafe(F.col("_series")) & F.col("season").eqNullSafe(F.col("_season"))
    fresh = _summaries(episode.join(keys, in_touched, "left_semi"), ratings)
    names = ("gold", PIPELINE, "fresh_summaries")
    lake.write(fresh, *names)
    fresh = lake.read(*names)
    present = fresh.select(F.col("series_id").alias("_series"), F.col("season").alias("_season"))
    summaries.merge(fresh, gone=touched.select(*GROUP).join(present, in_touched, "left_anti"))
    snapshot.merge(changes.where(F.col("change_type") != DELETE), changes.where(F.col("change_type") == DELETE).select("tconst"))

    values = fresh.select(
        F.col("series_id").alias("_series"), F.col("season").alias("_season"), "episodes", "avg_rating", "total_votes"
    )
    return touched.join(values, in_touched, "left").select(
        *GROUP, "changed_episodes", F.coalesce("episodes", F.lit(0)).alias("episodes"), "avg_rating", "total_votes"
    )
