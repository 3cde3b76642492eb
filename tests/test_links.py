"""Links between the media listing and the title catalog."""

from collections import defaultdict

import pytest

from lakeloom.jobs import media, titles
from lakeloom.jobs.common import read_table
from lakeloom.jobs.links import anime_catalog_links
from lakeloom.plans.runner import run
from lakeloom.sources.lake import Lake
from lakeloom.specs import load_spec
from lakeloom.workspace import new_work_dir

# Made up for the test: id, year, three titles, score.
WORKS = [
    (1, 2001, "Blue  Harbor ", None, "\\N", 70),      # one entry, found by spacing and case
    (2, 2001, "Twins", None, None, 60),               # two entries
    (3, 2002, "Shared", "Other", None, None),         # its entry fits work 4, too
    (4, 2002, None, "SHARED", "", 50),
    (5, 2003, "Blue Harbor", None, None, 40),         # another year
    (6, 2004, "Both", "Names", None, 30),             # one entry by two titles, without a rating
    (7, 2005, " ", "\\N", None, 20),                  # no title at all
]
ENTRIES = [
    ("t1", "movie", "blue harbor", "\\N", "2001"), ("t2", "movie", "Twins", "Twins", "2001"),
    ("t3", None, "x", "twins", "2001"), ("t4", "movie", "Shared", "Shared", "2002"),
    ("t5", "tvSeries", "Names", "Both", " 2004"), ("t6", "tvEpisode", "Blue Harbor", None, "2003"),
    ("t7", "movie", " ", "\\N", "2005"), ("t8", "movie", None, None, "\\N"),
]


def test_only_unambiguous_entries_are_linked(spark):
    lake = Lake(spark, new_work_dir(spark, "test-links"))
    lake.write(spark.createDataFrame(WORKS, "id long, start_year int, title_romaji string, title_english string, "
                                            "title_native string, average_score int"), "silver", "media", "anime")
    lake.write(spark.createDataFrame([("t1", 8.5, 10), ("t2", 1.0, 1)], "tconst string, averageRating double, numVotes int"),
               "silver", "titles", "ratings")
    entries = (ENTRIES, "tconst string, titleType string, primaryTitle string, originalTitle string, startYear string")
    run(spark, load_spec("catalog_links"), lake, sources={"entries": lambda session: session.createDataFrame(*entries)})
    assert sorted(map(tuple, lake.read("gold", "catalog_links", "anime_links").collect())) == [
        (1, 70, "matched", "t1", 8.5, 10), (2, 60, "ambiguous", None, None, None), (3, None, "ambiguous", None, None, None),
        (4, 50, "ambiguous", None, None, None), (5, 40, "none", None, None, None), (6, 30, "matched", "t5", None, None),
        (7, 20, "none", None, None, None),
    ]


def _plain(title):
    words = [word for word in (title or "").lower().split(" ") if word]
    return None if words in ([], ["\\n"]) else " ".join(words)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_equal_a_comparison_of_all_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    by_title = defaultdict(set)
    entries = read_table(spark, tables, "title_basics").where("NOT titleType <=> 'tvEpisode'")
    for row in entries.selectExpr("tconst", "try_cast(startYear AS int) AS year", "primaryTitle", "originalTitle").collect():
        for title in {_plain(row[2]), _plain(row[3])} - {None}:
            by_title[row["year"], title].add(row["tconst"])
    works = media.silver_anime(spark, tables).collect()
    fits = {w["id"]: set().union(*(by_title.get((w["start_year"], _plain(w[c])), set())
                                   for c in ("title_romaji", "title_english", "title_native"))) for w in works}
    uses = defaultdict(int)
    for found in fits.values():
        for tconst in found:
            uses[tconst] += 1
    ratings = {r["tconst"]: (r["averageRating"], r["numVotes"]) for r in titles.silver_ratings(spark, tables).collect()}
    expected = {}
    for work in works:
        found = fits[work["id"]]
        if len(found) == 1 and uses[min(found)] == 1:
            expected[work["id"]] = (work["average_score"], "matched", min(found), *ratings.get(min(found), (None, None)))
        else:
            expected[work["id"]] = (work["average_score"], "ambiguous" if found else "none", None, None, None)
    rows = anime_catalog_links(spark, tables).collect()
    assert len(rows) == len(works)
    assert {row["id"]: str(tuple(row)[1:]) for row in rows} == {k: str(v) for k, v in expected.items()}
