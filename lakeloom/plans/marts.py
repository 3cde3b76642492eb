"""Gold marts as DataFrame functions.

Each mart takes silver DataFrames and returns a DataFrame sorted the way
the report reads.  A stored copy promises no order; where the position
matters it is an explicit column.  The summaries of media works by genre
pair, decade, format and length are declared as SQL in the shipped spec.

Scale notes: every aggregate here is mergeable (counts, sums, averages,
quantile sketches, per-value counts for exact medians), so groups that
hold a large share of the rows -- a long-running show, a popular genre --
are pre-aggregated in every task before the shuffle.  Joins carry no
hints; adaptive execution broadcasts a side only once its measured size is
under the broadcast threshold and uses sort-merge otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.buckets import label_ranges
from lakeloom.functions.stats import exact_lower_median, exact_medians, lower_median, mean_rounded
from lakeloom.operators.ordering import with_position
from lakeloom.operators.tags import explode_tags, tag_pairs, union_tagged

WORK_COLUMNS = ("id", "format", "average_score", "popularity", "start_year", "genres")
POPULAR_AT = 1000  # popularity from which a work counts as popular

# Episode-count buckets of the anime report: (label, first, last), inclusive.
EPISODE_BUCKETS = [("1", 1, 1), ("2-12", 2, 12), ("13-24", 13, 24), ("25-52", 25, 52)]
EPISODE_BUCKET_OTHER = "53+"
EPISODE_BUCKET_MISSING = "unknown"


# -- title catalog -------------------------------------------------------------
def episode_ratings(episode: DataFrame, ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Rated episodes with their title; unrated episodes are left out."""
    e = episode.select("episode_id", "season", "episode")
    r = ratings.select("tconst", "averageRating", "numVotes")
    b = basics.select(F.col("title_id"), F.col("primaryTitle").alias("title"))
    rated = e.join(r, e["episode_id"] == r["tconst"], "inner")
    return (
        rated.join(b, rated["episode_id"] == b["title_id"], "left")
        .select("episode_id", "season", "episode", "title", "averageRating", "numVotes")
        .orderBy(F.col("season").asc_nulls_first(), F.col("episode").asc_nulls_first())
    )


def season_summary(
    episode: DataFrame,
    ratings: DataFrame,
    by: Sequence[str] = ("season",),
    exact: bool = False,
) -> DataFrame:
    """Per group of ``by``: rated episodes, mean and median rating, total votes."""
    e = episode.select(*by, "episode_id")
    r = ratings.select("tconst", "averageRating", "numVotes")
    joined = e.join(r, e["episode_id"] == r["tconst"], "inner")
    median = exact_lower_median("averageRating") if exact else lower_median("averageRating", floating=True)
    return (
        joined.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            mean_rounded("averageRating", 3, floating=True).alias("avg_rating"),
            F.round(median, 3).cast("double").alias("median_rating"),
            F.sum("numVotes").cast("bigint").alias("total_votes"),
        )
        .orderBy(*[F.col(c).asc_nulls_first() for c in by])
    )


def episode_rank_listing(rated: DataFrame) -> DataFrame:
    """Rated episodes by season, then rating (best first, NULL last), with a position 1..n."""
    order = [
        F.col("season").asc_nulls_first(),
        F.col("averageRating").desc_nulls_last(),
        F.col("episode_id").asc_nulls_last(),
    ]
    return with_position(rated.select("episode_id", "season", "averageRating"), order)


def series_cast_credits(credits: DataFrame, names: DataFrame) -> DataFrame:
    """Per person and credit category: distinct episodes and credit rows, with the name."""
    per = credits.groupBy("nconst", "category").agg(
        F.count_distinct("tconst").alias("episodes"), F.count(F.lit(1)).alias("credits")
    )
    n = names.select(F.col("nconst").alias("_nconst"), F.col("primaryName").alias("name"))
    return per.join(n, per["nconst"] == n["_nconst"], "left").select(
        "nconst", "category", "name", "episodes", "credits"
    )


def director_episode_ratings(crew: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Per director: rated episodes directed and their mean rating, with the name."""
    pairs = crew.select(
        "episode_id", F.explode(F.array_distinct(F.split("directors", ",", -1))).alias("nconst")
    ).where((F.col("nconst") != "") & (F.col("nconst") != "\\N"))
    r = ratings.select("tconst", "averageRating")
    rated = pairs.join(r, pairs["episode_id"] == r["tconst"], "inner")
    per = rated.groupBy("nconst").agg(
        F.count_distinct("episode_id").alias("episodes"),
        mean_rounded("averageRating", 3, floating=True).alias("avg_rating"),
    )
    n = names.select(F.col("nconst").alias("_nconst"), F.col("primaryName").alias("name"))
    return per.join(n, per["nconst"] == n["_nconst"], "left").select("nconst", "name", "episodes", "avg_rating")


# -- media works ---------------------------------------------------------------
def works(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """Anime and manga works stacked with a ``kind`` tag; repeats are kept."""
    return union_tagged({"anime": anime, "manga": manga}, WORK_COLUMNS)


def union_tagged_columns(anime: DataFrame, manga: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Anime and manga rows on the given shared columns, tagged with ``kind``."""
    return union_tagged({"anime": anime, "manga": manga}, columns)


def work_genre_rows(stacked: DataFrame) -> DataFrame:
    """One row per work and genre element."""
    return stacked.select("kind", "id", F.explode("genres").alias("genre"), "average_score", "popularity")


def work_genre_pairs(stacked: DataFrame) -> DataFrame:
    """One row per unordered pair of different genres within a work."""
    return tag_pairs(stacked, "genres", ["kind", "id", "average_score"], "genre_a", "genre_b").select(
        "kind", "id", "genre_a", "genre_b", "average_score"
    )


def genre_stats_exact(stacked: DataFrame) -> DataFrame:
    """Per kind and genre: works, mean score, popular works, and exact medians of score and popularity."""
    rows = explode_tags(stacked, "genres", "genre", ["kind", "average_score", "popularity"])
    found = rows.groupBy("kind", "genre").agg(
        F.count(F.lit(1)).alias("works"),
        mean_rounded("average_score", 2).alias("avg_score"),
        F.count_if(F.col("popularity") >= POPULAR_AT).alias("popular_works"),
    )
    for column, name in (("average_score", "median_score"), ("popularity", "median_popularity")):
        middle = exact_medians(rows, ["kind", "genre"], column, name).alias("m")
        same = F.col("f.kind").eqNullSafe(F.col("m.kind")) & F.col("f.genre").eqNullSafe(F.col("m.genre"))
        found = found.alias("f").join(middle, same, "left").select("f.*", f"m.{name}")
    return found.select(
        "kind", "genre", "works", "avg_score", "median_score", "median_popularity", "popular_works"
    ).orderBy("kind", F.col("works").desc(), "genre")


def decade_of(column: str) -> object:
    """Start of the decade of a year, e.g. 1999 -> 1990."""
    return (F.floor(F.col(column) / 10) * 10).cast("int")


def episode_bucket(column: str = "episodes") -> object:
    """Bucket label of an episode count; NULL is ``unknown``, 0 and negatives ``53+``."""
    return label_ranges(column, EPISODE_BUCKETS, EPISODE_BUCKET_OTHER, EPISODE_BUCKET_MISSING)


def episode_bucket_labels(anime: DataFrame) -> DataFrame:
    """Each anime with its episode bucket and start decade."""
    return anime.select(
        "id", "episodes", episode_bucket().alias("bucket"), decade_of("start_year").alias("decade")
    )
