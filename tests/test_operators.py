from pyspark.sql import functions as F

from lakeloom.operators.changes import apply_changes, merge_latest, snapshot_changes, version_history
from lakeloom.operators.extract import semi_join, split_keys, stamp_audit
from lakeloom.operators.ordering import with_position
from lakeloom.operators.refine import dedup, drop_columns, explode_column, refine, rename_columns
from lakeloom.operators.tags import tag_pairs


def test_semi_join_never_multiplies_and_drops_null_keys(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c")], "k string, v string")
    keys = spark.createDataFrame([("1",), ("1",), (None,)], "k string")
    out = semi_join(left, keys, "k")
    assert out.columns == ["k", "v"] and out.collect() == [("1", "a")]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_split_keys_skips_marker_and_blanks(spark):
    df = spark.createDataFrame([("a,b,a",), ("\\N",), ("",), (None,)], "ids string")
    assert sorted(r[0] for r in split_keys(df, "ids").collect()) == ["a", "a", "b"]


def test_explode_drops_empty_and_null(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "tags array<string>")
    assert explode_column(df, "tags", "t").count() == 2


def test_rename_chain_and_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, z int")
    out = rename_columns(df, [("a", "b"), ("b", "c"), ("missing", "x")])
    assert out.columns == ["c", "z"]


def test_dedup_null_keys_equal_and_empty_keys(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "p"), (None, "q")], "k int, v string")
    assert dedup(df, ["k"]).count() == 2
    assert dedup(df, []).count() == 4


def test_dedup_latest_keeps_latest_whole_row(spark):
    df = spark.createDataFrame(
        [(1, "old", "2026-09-01"), (1, "new", "2026-09-05"), (2, "only", None), (None, "n", "2026-09-02")],
        "id int, v string, at string",
    )
    got = {r["id"]: (r["v"], r["at"]) for r in dedup(df, ["id"], "at").collect()}
    assert got == {1: ("new", "2026-09-05"), 2: ("only", None), None: ("n", "2026-09-02")}


def test_drop_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, originalTitle int, _source_file int")
    assert drop_columns(df, ["_source_file", "ORIGINALTITLE", "nope"]).columns == ["a", "originalTitle"]


def test_refine_applies_fixed_order(spark):
    pages = spark.createDataFrame(
        [([(1, 70), (1, 50), (2, None)], "2026-09-01"), ([(1, 65)], "2026-09-03")],
        "data array<struct<id: bigint, averageScore: bigint>>, coletado_utc string",
    )
    block = {
        "dedup": {"keys": ["id"], "latest_by": "coletado_utc"},
        "where": "score >= 60",
        "casts": {"score": "int"},
        "rename": {"average_score": "score"},
        "select": ["media.id AS id", "media.averageScore AS average_score", "coletado_utc"],
        "explode": {"column": "data", "alias": "media"},
    }
    out = refine(pages, block)
    assert out.columns == ["id", "score", "coletado_utc"]
    assert out.collect() == [(1, 65, "2026-09-03")]


def test_array_exclusion_predicate(spark):
    rows = [(1, None), (2, []), (3, ["x"]), (4, ["a", None]), (5, ["hentai"]), (6, ["Hentai", "b"])]
    df = spark.createDataFrame(rows, "id int, genres array<string>")
    kept = df.where("NOT array_contains(coalesce(genres, CAST(array() AS ARRAY<STRING>)), 'Hentai')")
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 5]
    excluded = df.where("NOT array_contains(coalesce(genres, CAST(array() AS ARRAY<STRING>)), 'x')")
    assert sorted(r["id"] for r in excluded.collect()) == [1, 2, 5, 6]


def test_tag_pairs_positions(spark):
    df = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "b", "b"]), (3, ["a"]), (4, None)], "id int, g array<string>")
    got = sorted((r["id"], r["tag_a"], r["tag_b"]) for r in tag_pairs(df, "g", ["id"]).collect())
    assert got == [(1, "a", "b"), (1, "a", "c"), (1, "b", "c"), (2, "a", "b"), (2, "a", "b")]


def test_stamp_audit_one_time_per_write(spark):
    df = stamp_audit(spark.range(50).repartition(5), "f.tsv.gz")
    assert df.select("_ingested_at").distinct().count() == 1
    assert {r[0] for r in df.select("_source_file").collect()} == {"f.tsv.gz"}


def test_with_position_is_gap_free(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "g int, v int").repartition(6)
    out = with_position(df, [F.col("g"), F.col("v").desc()])
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 201))
    assert [(r["g"], r["v"]) for r in rows] == sorted(((r["g"], r["v"]) for r in rows), key=lambda t: (t[0], -t[1]))


def test_merge_latest_and_replay(spark):
    current = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], "id int, v string, at string")
    updates = spark.createDataFrame([(1, "a2", "d2"), (2, "old", "d0"), (3, "c", "d1")], "id int, v string, at string")
    once = merge_latest(current, updates, ["id"], "at")
    twice = merge_latest(once, updates, ["id"], "at")
    expected = [(1, "a2", "d2"), (2, "b", "d1"), (3, "c", "d1")]
    assert sorted(once.collect()) == expected and sorted(twice.collect()) == expected


def test_snapshot_changes_round_trip(spark):
    prev = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "k string, v string")
    curr = spark.createDataFrame([("a", "1"), ("b", "3"), ("c", None), ("d", "4")], "k string, v string")
    prev = prev.unionByName(spark.createDataFrame([("e", "5")], "k string, v string"))
    changes = snapshot_changes(prev, curr, "k", ["v"])
    assert sorted(changes.collect()) == [("b", "update", "3"), ("d", "insert", "4"), ("e", "delete", None)]
    assert sorted(apply_changes(prev, changes, "k", ["v"]).collect()) == sorted(curr.collect())


def test_version_history(spark):
    obs = spark.createDataFrame(
        [(1, 10, None, "t1"), (1, 10, None, "t1"), (1, 10, None, "t2"), (1, 12, None, "t3"), (1, 10, None, "t4"), (2, 5, 7, "t2")],
        "id int, pop int, score int, at string",
    )
    out = sorted(version_history(obs, ["id"], "at", ["pop", "score"]).collect())
    assert out == [
        (1, 10, None, "t1", "t3", False),
        (1, 10, None, "t4", None, True),
        (1, 12, None, "t3", "t4", False),
        (2, 5, 7, "t2", None, True),
    ]
