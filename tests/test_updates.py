"""Stored tables that follow their sources: refreshes, added series, bad rows, failed runs, old lakes."""

import json

import pytest
from pyspark.sql import functions as F

from lakeloom.jobs import titles
from lakeloom.jobs.crew import series_cast_spec
from lakeloom.jobs.snapshots import refresh_season_summaries, stored_summaries
from lakeloom.operators.quarantine import BROKEN, mark_broken
from lakeloom.plans.records import check_events, layer_events
from lakeloom.plans.rollback import NoGoodRun, roll_back
from lakeloom.plans.runner import GateFailed, run
from lakeloom.plans.spec import RunSpec
from lakeloom.sources.delta import read_delta, take_over
from lakeloom.sources.lake import Lake, TableNotFound
from lakeloom.workspace import new_work_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def lake(spark):
    return Lake(spark, new_work_dir(spark, "test-updates"))


# -- season summaries ----------------------------------------------------------
EPISODES = [("e1", "s1", 1), ("e2", "s1", 1), ("e3", "s1", 2), ("e4", "s2", None), ("e5", "s2", None), ("e6", "s3", 1)]


def _ratings(spark, **values):
    return spark.createDataFrame(list((k, *v) for k, v in values.items()), "tconst string, averageRating string, numVotes string")


def test_refresh_touches_only_seasons_with_changes(spark, lake):
    episode = spark.createDataFrame(EPISODES, "episode_id string, series_id string, season int")
    first = _ratings(spark, e1=("7.0", "10"), e2=("8.0", "10"), e4=("5.0", "1"), e6=("9.1", "3"), x=("1.0", "1"))
    second = _ratings(spark, e1=("7.0", "10"), e2=("9.0", "10"), e3=("6.5", "\\N"), e6=("9.1", "3"), x=("2.0", "1"))
    assert refresh_season_summaries(lake, episode, first).count() == 0
    assert not lake.exists("bronze", "titles", "ratings_changes")  # the first snapshot is not compared with itself
    before = stored_summaries(lake).parts()
    touched = refresh_season_summaries(lake, episode, second)
    assert _rows(touched) == sorted(
        [("s1", 1, 1, 2, 8.0, 20), ("s1", 2, 1, 1, 6.5, None), ("s2", None, 1, 0, None, None)], key=str
    )
    fresh = Lake(spark, new_work_dir(spark, "test-fresh"))
    refresh_season_summaries(fresh, episode, second)
    assert _rows(stored_summaries(lake).read()) == _rows(stored_summaries(fresh).read())
    after = stored_summaries(lake).parts()
    same = [part for part in before if before[part] == after[part]]
    assert [r["series_id"] for r in stored_summaries(lake).read().where(
        F.expr("pmod(xxhash64(series_id), 32)").cast("string").isin(same)).collect()] == ["s3"]
    assert refresh_season_summaries(lake, episode, second).count() == 0 and stored_summaries(lake).parts() == after


# -- rows that break checks ----------------------------------------------------
RULES = [
    {"type": "not_null", "column": "n"}, {"type": "unique", "columns": ["id"]},
    {"type": "range", "column": "n", "min": 0, "max": 9.5}, {"type": "not_empty"}, {"type": "range", "column": "id", "min": 1},
]


def test_rows_are_marked_with_every_broken_rule(spark):
    rows = [("a", 1.0), ("b", 12.0), ("b", None), (None, 3.0), (None, float("nan")), ("c", 9.5), ("d", -1.0)]
    marked = mark_broken(spark.createDataFrame(rows, "id string, n double"), RULES)
    assert sorted((str(r["id"]), str(r["n"]), r[BROKEN]) for r in marked.collect()) == [
        ("None", "3.0", ["unique id"]), ("None", "nan", ["unique id", "range n"]), ("a", "1.0", []),
        ("b", "12.0", ["unique id", "range n"]), ("b", "None", ["not_null n", "unique id"]), ("c", "9.5", []),
        ("d", "-1.0", ["range n"]),
    ]


def test_run_goes_on_with_the_rows_that_are_left(spark, data_root):
    tables = f"{data_root}/odd"
    silver = titles.build_titles(spark, tables, ["bronze", "silver"])
    aside = titles.titles_quarantine_run(spark, tables)
    season, episode = F.col("season"), F.col("episode")
    expected = silver.read("silver", "titles", "episode").select("episode_id", F.array_compact(F.array(
        F.when(season.isNull(), F.lit("not_null season")), F.when(episode.isNull(), F.lit("not_null episode")),
        F.when(~season.between(1, 50), F.lit("range season")), F.when(~episode.between(1, 100), F.lit("range episode")),
    )).alias("rules")).where("size(rules) > 0")
    assert expected.count() > 0
    assert _rows(aside.where("table_name = 'episode'").drop("table_name")) == _rows(expected)


def _with_bad_rows(spark, folder, rows):
    spark.createDataFrame(rows, "id string, n string").write.parquet(f"{folder}/items")
    return RunSpec.from_dict({
        "pipeline": "tiny",
        "tables": [{"name": "items", "file": "items", "format": "parquet", "silver": {"casts": {"n": "int"}}}],
        "gold": [{"name": "total", "sql": "SELECT sum(n) AS total FROM items HAVING count(*) > 0"}],
        "checks": [{"layer": "silver", "table": "items", "checks": [{"type": "range", "column": "n", "min": 1}, {"type": "not_null", "column": "n"}]},
                   {"layer": "gold", "table": "total", "checks": [{"type": "not_empty"}]}],
    })


def test_every_row_is_kept_or_set_aside(spark, lake):
    spec = _with_bad_rows(spark, lake.root, [("a", "1"), ("b", "-1"), ("c", "x"), ("d", "4")])
    with pytest.raises(GateFailed):
        run(spark, spec, lake, source_base=lake.root)
    for _ in range(2):
        run(spark, spec, lake, source_base=lake.root, set_aside=True)
        assert _rows(lake.read("silver", "tiny", "items").select("id", "n")) == [("a", 1), ("d", 4)]
        assert BROKEN not in lake.read("silver", "tiny", "items").columns
        assert _rows(lake.read("quarantine", "tiny", "items").select("id", BROKEN)) == [
            ("b", ["range n"]), ("c", ["not_null n"])]
        assert _rows(lake.read("gold", "tiny", "total")) == [(5,)]
    assert check_events(spark, lake.root).where("rule = 'range' and not passed").count() == 1


def test_no_gate_stops_a_run_that_set_all_rows_aside(spark, lake):
    spec = _with_bad_rows(spark, lake.root, [("b", "-1")])
    result = run(spark, spec, lake, source_base=lake.root, set_aside=True)
    assert result.status == "ok" and lake.read("silver", "tiny", "items").count() == 0


# -- added series --------------------------------------------------------------
def test_added_series_equals_a_fresh_lake(spark, data_root, lake):
    tables = f"{data_root}/odd"
    both = [r[0] for r in spark.read.parquet(f"{tables}/title_episode.parquet").join(
        spark.read.parquet(f"{tables}/title_principals.parquet"), "tconst").groupBy("parentTconst").count().orderBy(
        F.desc("count"), "parentTconst").limit(2).collect()]
    for series in (both[:1], both, both):
        run(spark, series_cast_spec(spark, tables, series), lake)
    fresh = Lake(spark, new_work_dir(spark, "test-series"))
    run(spark, series_cast_spec(spark, tables, both), fresh)
    found = lake.read("gold", "series_cast", "cast")
    assert _rows(found) == _rows(fresh.read("gold", "series_cast", "cast"))
    assert found.select("series_id").distinct().count() == 2
    assert lake.current("bronze", "series_cast", "principals").name.endswith("-k2")


# -- failed runs and missing sources -------------------------------------------
def _two_tables(spark, folder, rows):
    spark.range(rows).write.parquet(f"{folder}/a")
    return RunSpec.from_dict({
        "pipeline": "two",
        "tables": [{"name": "a", "file": "a", "format": "parquet", "silver": {"select": ["id"]}},
                   {"name": "b", "file": "b", "format": "parquet", "silver": {"select": ["id"]}},
                   {"name": "c", "file": "a", "format": "parquet", "join_filter": {"column": "id", "keys": [{"table": "b", "column": "id"}]}}],
        "gold": [{"name": "only_a", "sql": "SELECT * FROM a"}, {"name": "both", "sql": "SELECT a.id FROM a JOIN b USING (id)"}],
        "checks": [{"layer": "bronze", "table": "a", "checks": [{"type": "not_empty"}]}],
    })


def test_missing_source_holds_up_only_what_needs_it(spark, lake):
    folder = new_work_dir(spark, "test-two")
    spec = _two_tables(spark, folder, 3)
    result = run(spark, spec, lake, source_base=folder, skip_failed=True, run_id="r1")
    assert result.outcomes == {
        ("bronze", "a"): "ok", ("bronze", "b"): "failed", ("bronze", "c"): "skipped", ("silver", "a"): "ok",
        ("silver", "b"): "skipped", ("gold", "only_a"): "ok", ("gold", "both"): "skipped",
    }
    listed = {(r["layer"], r["table_name"]): r for r in result.outcome_frame(spark, spec).collect()}
    assert listed["gold", "both"]["needs"] == ["silver.a", "silver.b"] and listed["gold", "only_a"]["rows"] == 3
    assert {r["status"] for r in layer_events(spark, lake.root).collect()} == {"ok", "failed", "skipped"}
    spark.range(2).write.parquet(f"{folder}/b")
    assert set(run(spark, spec, lake, source_base=folder, skip_failed=True).outcomes.values()) == {"ok"}


def test_rollback_restores_the_last_good_run(spark, lake):
    good, bad = new_work_dir(spark, "test-good"), new_work_dir(spark, "test-bad")
    for folder, rows in ((good, 3), (bad, 0)):
        spec = _two_tables(spark, folder, rows)
        spark.range(2).write.parquet(f"{folder}/b")
    with pytest.raises(GateFailed):
        run(spark, spec, lake, source_base=bad, run_id="r0")
    with pytest.raises(NoGoodRun):
        roll_back(spark, lake, "two")
    run(spark, spec, lake, source_base=good, run_id="r1")
    stored = _rows(lake.read("bronze", "two", "a"))
    with pytest.raises(GateFailed):
        run(spark, spec, lake, source_base=bad, run_id="r2")
    assert lake.read("bronze", "two", "a").count() == 0
    found = {(r["layer"], r["table_name"]): r["restored"] for r in roll_back(spark, lake, "two").collect()}
    assert {name for name, restored in found.items() if restored} == {("bronze", "a"), ("bronze", "b"), ("bronze", "c")}
    assert _rows(lake.read("bronze", "two", "a")) == stored
    assert not any(r["restored"] for r in roll_back(spark, lake, "two").collect())


# -- Delta tables --------------------------------------------------------------
def _delta(spark, folder, *commits):
    """A made-up commit log over Parquet folders; each commit lists what it adds and removes."""
    schema = spark.range(1).schema.json()
    lines = []
    for number, (added, removed) in enumerate(commits):
        for name in added:
            spark.range(number * 10, number * 10 + 2).coalesce(1).write.parquet(f"{folder}/{name}")
        actions = [{"metaData": {"schemaString": schema, "partitionColumns": [], "configuration": {}}}]
        actions += [{"add": {"path": name.replace(" ", "%20"), "dataChange": True}} for name in added]
        actions += [{"remove": {"path": name.replace(" ", "%20")}} for name in removed]
        lines.append([json.dumps(action) for action in actions])
    jvm = spark.sparkContext._jvm
    for number, texts in enumerate(lines):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_delta_log/{number:020d}.json")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write("\n".join(texts).encode())
        out.close()


def test_delta_takeover_follows_the_log(spark, lake):
    folder = new_work_dir(spark, "test-delta")
    _delta(spark, folder, (["one", "two x"], []), (["three"], ["one"]), (["four"], ["four", "three"]))
    spark.range(99, 100).write.parquet(f"{folder}/unnamed")
    for _ in range(2):
        assert take_over(lake, folder, "bronze", "old", "t") == 4
    assert _rows(lake.read("bronze", "old", "t")) == [(0,), (1,), (20,), (21,)]

    # a checkpoint stands for all commits up to its own
    log = spark.read.json(f"{folder}/_delta_log/00000000000000000001.json")
    live = spark.createDataFrame([({"path": "three"}, None)], "add map<string,string>, x int")
    live = live.select(F.struct(F.col("add")["path"].alias("path")).alias("add")).unionByName(
        log.where("metaData is not null").select("metaData"), allowMissingColumns=True)
    whole = new_work_dir(spark, "test-checkpoint")
    _delta(spark, whole, (["three"], []), ([], []), (["five"], []))
    live.coalesce(1).write.parquet(f"{whole}/_delta_log/00000000000000000001.checkpoint.parquet")
    assert _rows(read_delta(spark, whole)) == [(0,), (1,), (20,), (21,)]


def test_places_without_a_readable_delta_table(spark, lake):
    with pytest.raises(TableNotFound):
        read_delta(spark, f"{lake.root}/nowhere")
    folder = new_work_dir(spark, "test-plain")
    spark.range(3).write.parquet(folder)
    with pytest.raises(TableNotFound):
        take_over(lake, folder, "bronze", "old", "t")
    assert not lake.exists("bronze", "old", "t")


# -- old versions --------------------------------------------------------------
def test_clean_up_removes_old_versions_and_leftovers(spark, lake):
    name = ("bronze", "p", "t")
    for rows in (1, 2, 3):
        lake.write(spark.range(rows), *name)
    with pytest.raises(Exception):
        lake.write(spark.range(5).withColumn("x", F.expr("raise_error('made up')")), *name)
    with pytest.raises(ValueError):
        lake.clean(*name, keep=0)
    assert len(lake.versions(*name)) == 4
    assert len(lake.clean(*name, keep=2).removed) == 2
    assert [lake.load(v).count() for v in lake.versions(*name)] == [2, 3]
    assert lake.clean(*name, keep=2).removed == () and lake.read(*name).count() == 3


