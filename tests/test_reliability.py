"""Cases in which data could be lost or reordered without an error."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.stats import lower_median, mean_rounded
from lakeloom.jobs import media
from lakeloom.operators.extract import semi_join
from lakeloom.plans.records import layer_events
from lakeloom.plans.runner import run
from lakeloom.plans.spec import RunSpec, StreamSettings
from lakeloom.sources.lake import Lake
from lakeloom.sources.readers import read_source
from lakeloom.streaming.extract import StreamUnfinished, stream_extract
from lakeloom.workspace import new_work_dir


def test_large_values_stay_in_the_mean(spark):
    row = spark.createDataFrame([(1.0,), (3e25,)], "x double").agg(mean_rounded("x", 3, floating=True)).first()
    assert row[0] == pytest.approx(1.5e25)


def test_median_of_unequal_partitions(spark):
    values = spark.range(0, 7000, 1, 1).union(spark.range(7000, 9000, 1, 1))
    assert values.agg(lower_median("id")).first()[0] == 4499
    shifted = values.select((F.col("id") + 1).alias("id"))
    assert shifted.agg(lower_median("id")).first()[0] == 4500


def test_stream_out_of_time_is_an_error(spark):
    folder = new_work_dir(spark, "test-slow")
    spark.range(400).repartition(40).write.parquet(f"{folder}/in")
    with pytest.raises(StreamUnfinished):
        stream_extract(spark, f"{folder}/in", "parquet", "id long", f"{folder}/out", f"{folder}/state",
                       max_files_per_trigger=1, timeout_seconds=0.5)


def _streamed(keys):
    return RunSpec.from_dict({
        "pipeline": "p",
        "tables": [
            {"name": "keys", "file": "keys", "format": "parquet", "filter": f"id <= {keys}"},
            {"name": "rows", "file": "rows", "format": "parquet", "stream": {},
             "join_filter": {"column": "id", "keys": [{"table": "keys", "column": "id"}]}},
        ],
    })


def test_new_keys_see_files_already_read(spark):
    folder = new_work_dir(spark, "test-keys")
    lake = Lake(spark, f"{folder}/lake")
    for name in ("keys", "rows"):
        spark.range(1, 4).write.parquet(f"{folder}/{name}")
    for keys in (1, 2):
        run(spark, _streamed(keys), lake, source_base=folder)
        assert lake.read("bronze", "p", "rows").count() == keys
    # a batch write after a stream is what the next read returns
    lake.write(spark.range(10), "bronze", "p", "rows")
    assert lake.read("bronze", "p", "rows").count() == 10


def test_added_keys_leave_the_first_stream_alone(spark):
    folder = new_work_dir(spark, "test-added")
    lake = Lake(spark, f"{folder}/lake")
    spark.range(1, 9).write.parquet(f"{folder}/keys")
    spark.range(1, 9).write.parquet(f"{folder}/rows")
    for keys, streams in ((2, 1), (3, 2), (3, 2), (1, 1), (4, 2)):
        run(spark, _streamed(keys), lake, source_base=folder)
        assert sorted(r["id"] for r in lake.read("bronze", "p", "rows").collect()) == [*range(1, keys + 1)]
        assert lake.current("bronze", "p", "rows").name.endswith(f"-k{streams}")
    # a new file reaches every stream
    spark.range(0, 6).write.mode("append").parquet(f"{folder}/rows")
    run(spark, _streamed(4), lake, source_base=folder)
    assert lake.read("bronze", "p", "rows").count() == 8


def test_backfill_stopped_midway_is_finished_by_the_next_run(spark):
    folder = new_work_dir(spark, "test-stopped")
    lake = Lake(spark, f"{folder}/lake")
    spark.range(1, 9).write.parquet(f"{folder}/keys")
    spark.range(1, 9).repartition(8).write.parquet(f"{folder}/rows")
    run(spark, _streamed(2), lake, source_base=folder)
    slow = _streamed(6)
    tables = tuple(replace(t, stream=t.stream and StreamSettings(1)) for t in slow.tables)
    with pytest.raises(StreamUnfinished):
        run(spark, replace(slow, tables=tables), lake, source_base=folder, stream_timeout=0.5)
    assert lake.read("bronze", "p", "rows").count() == 2
    run(spark, replace(slow, tables=tables), lake, source_base=folder)
    assert sorted(r["id"] for r in lake.read("bronze", "p", "rows").collect()) == [*range(1, 7)]


def test_changed_filter_applies_to_files_already_read(spark):
    folder = new_work_dir(spark, "test-filter")
    lake = Lake(spark, f"{folder}/lake")
    spark.range(1, 9).write.parquet(f"{folder}/rows")
    for last in (1, 4, 2):
        spec = RunSpec.from_dict({"pipeline": "p", "tables": [
            {"name": "rows", "file": "rows", "format": "parquet", "stream": {}, "filter": f"id <= {last}"}]})
        run(spark, spec, lake, source_base=folder)
        assert lake.read("bronze", "p", "rows").count() == last


def test_run_without_its_source_leaves_a_failed_event(spark):
    lake = Lake(spark, new_work_dir(spark, "test-failed"))
    with pytest.raises(Exception):
        run(spark, _streamed(1), lake, source_base=f"{lake.root}/nowhere", run_id="r")
    event = layer_events(spark, lake.root).first()
    assert (event["table_name"], event["status"], event["run_status"]) == ("keys", "failed", "failed")
    assert event["note"] and event["rows"] is None


def test_delimited_text_round_trip(spark):
    rows = [("1", ""), ("2", None), ("3", "\\N"), ("4", 'a "quoted"\tfield'), ("5", "two\nlines")]
    folder = new_work_dir(spark, "test-text")
    writer = spark.createDataFrame(rows, "id string, text string").coalesce(1).write
    writer.options(header=True, sep="\t", escape='"', compression="gzip").csv(folder)
    assert sorted(read_source(spark, folder, options={"multiLine": True}).collect()) == rows


def test_gold_comes_back_in_order(spark, small_dir):
    rows = [(r["kind"], -r["works"], r["genre"]) for r in media.genre_stats(spark, small_dir).collect()]
    assert rows == sorted(rows)


def test_stored_keys_are_broadcast_only_once_measured(spark):
    base, plans = new_work_dir(spark, "test-keys"), []
    spark.range(1000).write.parquet(f"{base}/rows")

    def source(session):
        rows, keys = (session.read.parquet(f"{base}/rows") for _ in range(2))
        wanted = semi_join(rows, keys, "id")
        plans.append(wanted._jdf.queryExecution().executedPlan().toString())
        return wanted

    spec = RunSpec.from_dict({"pipeline": "keys", "tables": [{"name": "t", "file": "rows", "format": "parquet"}]})
    result = run(spark, spec, f"{base}/lake", layers=["bronze"], sources={"t": source})
    # the files are tiny, but that says little about the rows in them
    assert result.tables[0][2] == 1000 and "BroadcastHashJoin" not in plans[0]
