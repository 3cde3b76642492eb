"""Column profiles and references between tables, on rows built here."""

from lakeloom.jobs.catalog import PORTION, reference_integrity, source_profile
from lakeloom.operators.profile import Reference, profile_columns
from lakeloom.workspace import new_work_dir


def test_profile_tells_numbers_from_markers_and_blanks(spark):
    values = [" 42", "-3", "12.5", "1e3", "NaN", "7,4", "5.", "\\N", "", "  ", None, "-3", "8\n"]
    rows = spark.createDataFrame([(v,) for v in values], "`odd name` string")
    assert [tuple(r) for r in profile_columns(rows).collect()] == [
        ("odd name", 13, 1, 1, 2, 11, 4, -3.0, 42.0)
    ]
    assert [tuple(r) for r in profile_columns(rows.limit(0)).collect()] == [("odd name", 0, 0, 0, 0, 0, 0, None, None)]


def _store(spark, tables):
    folder = new_work_dir(spark, "test-catalog")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_references_count_every_use_of_a_missing_id(spark):
    folder = _store(spark, {
        "title_basics": ("tconst string", [("t1",), ("t2",), ("t2",), (None,)]),
        "name_basics": ("nconst string, knownForTitles string", [("n1", "t1,t9,t9"), ("n2", "\\N"), (None, ",t2")]),
        "title_episode": ("tconst string, parentTconst string", [("t1", "t8"), ("t2", "t8"), ("t1 ", None)]),
        "title_ratings": ("tconst string", [("t1",), ("t1",)]),
        "title_crew": ("tconst string, directors string, writers string", [("t2", "n1,n3", "\\N"), ("", "n4", None)]),
        "title_principals": ("tconst string, nconst string", [("t1", "n2"), ("t7", "N1")]),
    })
    assert {r[0]: tuple(r)[1:] for r in reference_integrity(spark, folder).collect()} == {
        "title_episode.tconst": (3, 1, 1, False),
        "title_episode.parentTconst": (2, 2, 1, False),
        "title_ratings.tconst": (2, 0, 0, True),
        "title_crew.tconst": (1, 0, 0, True),
        "title_principals.tconst": (2, 1, 1, False),
        "name_basics.knownForTitles": (4, 2, 1, False),
        "title_principals.nconst": (2, 1, 1, False),
        "title_crew.directors": (3, 2, 2, False),
        "title_crew.writers": (0, 0, 0, True),
    }


def test_references_are_counted_in_small_portions(spark, small_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session = reference_integrity(spark, small_dir).sparkSession
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == PORTION
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_profile_covers_every_column_of_the_catalog(spark, small_dir):
    rows = source_profile(spark, small_dir).collect()
    assert len({(r["table_name"], r["column_name"]) for r in rows}) == len(rows) > 20
    assert all(r["nulls"] + r["markers"] + r["blanks"] + r["numbers"] <= r["rows"] for r in rows)


def test_reference_name():
    assert Reference("crew", "writers", "names", "id", ",").name == "crew.writers"
