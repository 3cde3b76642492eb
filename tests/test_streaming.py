from pyspark.sql import functions as F

from lakeloom.jobs import incremental, media
from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import PartedTable
from lakeloom.streaming.extract import stream_extract
from lakeloom.streaming.upsert import stream_upsert
from lakeloom.workspace import new_work_dir

SCHEMA = "id string, v string"


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.option("header", True).csv(f"{folder}/{name}")


def test_extract_resumes_without_loss_or_repeats(spark):
    base = new_work_dir(spark, "test-stream")
    src, lake = f"{base}/src", Lake(spark, f"{base}/lake")
    keys = spark.createDataFrame([("1",), ("2",)], "id string")
    args = dict(keys=keys, column="id", drop_repeats=True, source_file="x.csv", max_files_per_trigger=1)
    sink, ck = lake.stream_path("bronze", "p", "t"), lake.checkpoint_path("bronze", "p", "t")
    _drop(spark, src, "b1", [("1", "a"), ("1", "a"), ("3", "z")])
    stream_extract(spark, f"{src}/*", "csv", SCHEMA, sink, ck, **args)
    assert lake.read("bronze", "p", "t").count() == 1
    _drop(spark, src, "b2", [("1", "a"), ("2", "b"), ("2", "c")])
    stream_extract(spark, f"{src}/*", "csv", SCHEMA, sink, ck, **args)
    stream_extract(spark, f"{src}/*", "csv", SCHEMA, sink, ck, **args)
    rows = sorted((r["id"], r["v"]) for r in lake.read("bronze", "p", "t").collect())
    assert rows == [("1", "a"), ("2", "b"), ("2", "c")]


def test_upsert_keeps_latest_whatever_the_order(spark):
    base = new_work_dir(spark, "test-upsert")
    src, lake = f"{base}/src", Lake(spark, f"{base}/lake")
    schema = "id string, v string, at string"
    for i, rows in enumerate([[("1", "late", "d5"), ("2", "b", "d1")], [("1", "early", "d2"), ("3", "c", "d3")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.option("header", True).csv(f"{src}/f{i}")
        stream = spark.readStream.schema(schema).option("header", True).option("maxFilesPerTrigger", 1).csv(f"{src}/*")
        stream_upsert(stream, lake, "silver", "p", "works", ["id"], "at", lake.checkpoint_path("silver", "p", "works"))
    got = sorted(tuple(r) for r in lake.read("silver", "p", "works").collect())
    assert got == [("1", "late", "d5"), ("2", "b", "d1"), ("3", "c", "d3")]


def test_upsert_leaves_other_parts_alone(spark):
    base = new_work_dir(spark, "test-upsert-parts")
    table = PartedTable(Lake(spark, f"{base}/lake"), "silver", "p", "works", ["id"], "pmod(id, 4)")
    schema = "id int, v string, at string"
    # a table in one piece is split first
    table.lake.write(spark.createDataFrame([(k, "old", "d3") for k in range(8)], schema), *table.name)
    assert table.upsert(spark.createDataFrame([(0, "early", "d2"), (1, "tie", "d3")], schema), "at", ties_win=False) == []
    before = table.parts()
    changes = [(1, "tie", "d3"), (2, "early", "d1"), (3, None, None), (9, "new", None)]
    assert table.upsert(spark.createDataFrame(changes, schema), "at") == ["1"]
    after = table.parts()
    assert [part for part in before if before[part] != after[part]] == ["1"]
    assert {r["id"]: r["v"] for r in table.read().where("v != 'old'").collect()} == {1: "tie", 9: "new"}
    assert table.read().count() == 9


def test_works_tables_equal_a_full_refinement(spark, data_root):
    tables = f"{data_root}/odd"
    for job, whole in ((incremental.works_stream_upsert, media.silver_anime), (incremental.media_works_merge, media.silver_manga)):
        rows, expected = job(spark, tables), whole(spark, tables).select(*incremental.WORK_FIELDS)
        assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
