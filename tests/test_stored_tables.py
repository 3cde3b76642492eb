"""Jobs find stored tables whether they are single files or folders of files."""

import pytest

from lakeloom.jobs import crew, incremental
from lakeloom.jobs.common import CREW_SOURCES, MEDIA_SOURCES, TITLE_SOURCES
from lakeloom.workspace import new_work_dir


@pytest.fixture(scope="module")
def in_folders(spark, small_dir):
    """The small tables, each in a folder of two files."""
    folder = new_work_dir(spark, "test-folders")
    for name in {**TITLE_SOURCES, **CREW_SOURCES, **MEDIA_SOURCES}.values():
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.drop("_ingested_at").collect()))


@pytest.mark.parametrize("job", [
    crew.director_episode_ratings,
    crew.names_stream_extract,
    crew.principals_stream_extract,
    crew.series_added_run,
    crew.series_cast_credits,
    incremental.works_stream_upsert,
])
def test_streams_read_tables_in_folders(spark, small_dir, in_folders, job):
    found = _rows(job(spark, in_folders))
    assert found and found == _rows(job(spark, small_dir))
