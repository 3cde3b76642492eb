"""Jobs over the whole title and name catalog: column profiles and references between its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import fresh_lake, read_table
from lakeloom.operators.profile import Reference, id_uses, missing_ids, profile_columns, reference_summary
from lakeloom.plans.runner import new_session

CATALOG_TABLES = ["title_episode", "title_basics", "title_ratings", "title_crew", "title_principals", "name_basics"]

#: Bytes of stored ids that one task counts; in memory they take many times as much.
PORTION = "16m"

TITLE_KEY, PERSON_KEY = ("title_basics", "tconst"), ("name_basics", "nconst")
REFERENCES = [
    Reference("title_episode", "tconst", *TITLE_KEY),
    Reference("title_episode", "parentTconst", *TITLE_KEY),
    Reference("title_ratings", "tconst", *TITLE_KEY),
    Reference("title_crew", "tconst", *TITLE_KEY),
    Reference("title_principals", "tconst", *TITLE_KEY),
    Reference("name_basics", "knownForTitles", *TITLE_KEY, separator=","),
    Reference("title_principals", "nconst", *PERSON_KEY),
    Reference("title_crew", "directors", *PERSON_KEY, separator=","),
    Reference("title_crew", "writers", *PERSON_KEY, separator=","),
]


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the raw dumps with its NULLs, markers, blanks, distinct values and numbers.

    Whoever writes a spec reads casts, null markers and check bounds off it.
    """
    profiles = [
        profile_columns(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in CATALOG_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every title and person id that a table names has a row in the table that defines it.

    The missing ids themselves are stored as ``silver.catalog.missing_ids``
    of the job's lake, with their reference and number of uses.  A task counts
    the different ids of its input in memory, so tables are read in small portions.
    """
    spark = new_session(spark, {"spark.sql.files.maxPartitionBytes": PORTION})
    uses, missing = [], []
    for defined_in, key in (TITLE_KEY, PERSON_KEY):
        named = [id_uses(read_table(spark, tables_dir, r.table), r) for r in REFERENCES if r.defined_in == defined_in]
        uses.append(reduce(DataFrame.unionByName, named))
        missing.append(missing_ids(uses[-1], read_table(spark, tables_dir, defined_in), key))
    lake = fresh_lake(spark, "catalog")
    lake.write(reduce(DataFrame.unionByName, missing), "silver", "catalog", "missing_ids")
    stored = lake.read("silver", "catalog", "missing_ids")
    return reference_summary(reduce(DataFrame.unionByName, uses), stored, REFERENCES)
