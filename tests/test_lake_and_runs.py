import pytest
from pyspark.sql import functions as F

from lakeloom.plans.records import check_events, layer_events
from lakeloom.plans.runner import GateFailed, run
from lakeloom.plans.spec import RunSpec, SpecError, validate_spec
from lakeloom.sources.lake import Lake, TableNotFound
from lakeloom.sources.readers import read_source
from lakeloom.specs import load_spec, spec_names
from lakeloom.workspace import new_work_dir


def test_overwrite_replaces_and_failed_write_keeps_old(spark):
    lake = Lake(spark, new_work_dir(spark, "test-lake"))
    with pytest.raises(TableNotFound):
        lake.read("bronze", "p", "t")
    assert lake.write(spark.range(10), "bronze", "p", "t") == 10
    assert lake.write(spark.range(3).withColumn("extra", F.lit("x")), "bronze", "p", "t") == 3
    assert lake.read("bronze", "p", "t").columns == ["id", "extra"]
    failing = spark.range(5).withColumn("boom", F.expr("raise_error('write fails')"))
    with pytest.raises(Exception):
        lake.write(failing, "bronze", "p", "t")
    assert lake.read("bronze", "p", "t").count() == 3


def test_shipped_specs_are_valid():
    assert spec_names() == ["catalog_links", "crew_names", "media", "orders", "titles"]
    for name in spec_names():
        spec = load_spec(name)
        assert spec.name == name and spec.abort_on_fail


def test_spec_validation_reports_everything():
    raw = {
        "pipeline": "x",
        "tables": [
            {"name": "a", "file": "a.tsv", "format": "xlsx"},
            {"name": "b", "join_filter": {"column": "k", "keys": [{"table": "later", "column": "k"}]}},
        ],
        "checks": [
            {"layer": "silver", "table": "a", "checks": [{"type": "not_null"}]},
            {"layer": "platinum", "table": "a", "checks": []},
        ],
    }
    problems = dict(validate_spec(raw))
    assert "tables[0].format" in problems and "tables[1].file" in problems
    assert "tables[1].join_filter" in problems and "checks[0].table" in problems
    assert "checks[1].layer" in problems
    with pytest.raises(SpecError):
        RunSpec.from_dict(raw)


def _spec(abort=True):
    # made-up rows written as a tiny spec for the runner
    return RunSpec.from_dict(
        {
            "pipeline": "tiny",
            "quality": {"abort_on_fail": abort},
            "tables": [
                {"name": "items", "file": "items.tsv", "filter": "kind <> 'skip'",
                 "silver": {"casts": {"n": "int"}, "drop": ["_source_file"]}},
                {"name": "notes", "file": "notes.tsv", "join_filter": {"column": "id", "keys": [{"table": "items", "column": "id"}]}},
            ],
            "gold": [{"name": "totals", "sql": "SELECT kind, sum(n) AS total FROM items GROUP BY kind"}],
            "checks": [
                {"layer": "silver", "table": "items", "checks": [{"type": "range", "column": "n", "min": 0, "max": 5}]},
                {"layer": "gold", "table": "totals", "checks": [{"type": "not_empty"}]},
            ],
        }
    )


def _write_sources(spark, folder):
    items = spark.createDataFrame([("1", "a", "3"), ("2", "a", "9"), ("3", "skip", "1"), ("4", "b", "x")], "id string, kind string, n string")
    notes = spark.createDataFrame([("1", "n1"), ("1", "n1b"), ("3", "n3"), (None, "n0")], "id string, note string")
    for name, df in (("items.tsv", items), ("notes.tsv", notes)):
        df.coalesce(1).write.option("header", True).option("sep", "\t").csv(f"{folder}/{name}")


def test_run_gates_aborts_and_records(spark):
    src = new_work_dir(spark, "test-src")
    _write_sources(spark, src)
    lake = Lake(spark, new_work_dir(spark, "test-run"))
    with pytest.raises(GateFailed) as failed:
        run(spark, _spec(True), lake, source_base=src, run_id="a1")
    result = failed.value.result
    assert [(t[0], t[1], t[2]) for t in result.tables] == [
        ("bronze", "items", 3), ("bronze", "notes", 2), ("silver", "items", 3)
    ]
    assert not lake.exists("gold", "tiny", "totals")
    events = layer_events(spark, lake.root).where("run_id = 'a1'").collect()
    assert {e["run_status"] for e in events} == {"failed"} and len(events) == 3
    assert check_events(spark, lake.root).where("run_id = 'a1'").count() == 1
    # the gate does not stop a run that does not abort; rebuilding gold from stored silver works
    ok = run(spark, _spec(False), lake, layers=["gold"], run_id="a2")
    assert ok.tables == [("gold", "totals", 2, True)]
    assert sorted(lake.read("gold", "tiny", "totals").collect()) == [("a", 12), ("b", None)]
    assert "items" not in [t.name for t in spark.catalog.listTables()]
    with pytest.raises(SpecError):
        run(spark, _spec(False), lake, layers=["silver", "platinum"])


def test_pages_are_read_as_one_folder(spark, tmp_path):
    (tmp_path / "anime").mkdir()
    for name in ("year_1_page_1", "year_1_page_2", "year_2_page_1", "snapshot_meta"):  # made up for the test
        (tmp_path / "anime" / f"{name}.json").write_text(f'{{"pagina": "{name}"}}\n')
    table = load_spec("media").table("anime")
    pages = read_source(spark, f"{tmp_path}/{table.file}", table.format, table.options)
    assert pages._jdf.queryExecution().analyzed().relation().location().rootPaths().size() == 1
    run(spark, load_spec("media"), f"{tmp_path}/lake", layers=["bronze"], tables=["anime"], source_base=str(tmp_path), gate=False)
    stored = Lake(spark, f"{tmp_path}/lake").read("bronze", "media", "anime").select("pagina", "_source_file")
    assert sorted(map(tuple, stored.collect())) == [
        (name, "anime/year_*.json") for name in ("year_1_page_1", "year_1_page_2", "year_2_page_1")
    ]
