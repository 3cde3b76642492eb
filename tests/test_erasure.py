"""Persons are removed from every version of every table, and stay away in later runs."""

import pytest

from lakeloom.plans.erasure import erase_persons
from lakeloom.plans.rollback import roll_back
from lakeloom.plans.runner import run
from lakeloom.plans.spec import RunSpec
from lakeloom.sources import lake as lake_module
from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import PartedTable
from lakeloom.workspace import new_work_dir

# Made up for the test: p1 is the person to erase; p10 and P1 are others.
CREDITS = [("e1", "p1"), ("e1", "p2"), ("e2", "p1"), ("e2", None), ("e3", "p10"), ("e3", "P1"), ("e4", "p2")]
CREWS = [("e1", "p1", "p2,p1,p10"), ("e2", "p1,p1", ""), ("e3", "p10", None), ("e4", "\\N", "p3,p2")]
COLUMNS = (["nconst"], ["directors", "writers"])

SPEC = RunSpec.from_dict({
    "pipeline": "films",
    "tables": [
        {"name": "crew", "file": "crew", "format": "parquet", "silver": {"rename": {"tconst": "film"}}},
        {"name": "credits", "file": "credits", "format": "parquet", "stream": {"drop_repeats": True},
         "silver": {"drop": ["_source_file"]}},
        {"name": "names", "file": "names", "format": "parquet", "stream": {},
         "join_filter": {"column": "nconst", "keys": [{"table": "credits", "column": "nconst"}]}},
    ],
    "gold": [{"name": "busy", "sql": "SELECT nconst, count(*) AS films FROM credits GROUP BY nconst"},
             {"name": "sizes", "sql": "SELECT count(*) AS films FROM crew"}],
})


@pytest.fixture
def films(spark):
    folder = new_work_dir(spark, "test-erasure")
    spark.createDataFrame(CREDITS, "tconst string, nconst string").write.parquet(f"{folder}/credits")
    spark.createDataFrame(CREWS, "tconst string, directors string, writers string").write.parquet(f"{folder}/crew")
    spark.createDataFrame([("p1",), ("p2",), ("p10",)], "nconst string").write.parquet(f"{folder}/names")
    return Lake(spark, f"{folder}/lake"), folder


def _contents(lake):
    """Rows of all versions of all tables, without the time of the run."""
    return {
        (*name, version.name): sorted(map(tuple, lake.load(version).drop("_ingested_at").collect()), key=str)
        for name in lake.tables() for version in lake.versions(*name)
    }


def _current(lake):
    return {name: sorted(map(tuple, lake.read(*name).drop("_ingested_at").collect()), key=str)
            for name in lake.tables() if not name[0].startswith("_")}


def _names(rows):
    return {part for row in rows for value in row if isinstance(value, str) for part in value.split(",")}


def test_no_version_holds_an_erased_person(spark, films):
    lake, folder = films
    for _ in range(2):
        run(spark, SPEC, lake, source_base=folder)
    before = _contents(lake)
    result = erase_persons(lake, ["p1"], *COLUMNS)
    assert result.left == ()
    assert sorted(map(tuple, result.tables.collect())) == [
        ("bronze", "films", "credits", 2, 0, 5), ("bronze", "films", "crew", 0, 2, 4), ("bronze", "films", "names", 1, 0, 2),
        ("gold", "films", "busy", 1, 0, 4), ("silver", "films", "credits", 2, 0, 5), ("silver", "films", "crew", 0, 2, 4),
    ]
    crew = {r["film"]: (r["directors"], r["writers"]) for r in lake.read("silver", "films", "crew").collect()}
    assert crew == {"e1": ("\\N", "p2,p10"), "e2": ("\\N", ""), "e3": ("p10", None), "e4": ("\\N", "p3,p2")}
    after = _contents(lake)
    assert after.keys() == before.keys()
    for name, rows in before.items():
        assert "p1" not in _names(after[name])
        assert [row for row in rows if "p1" not in _names([row])] == [row for row in after[name] if row in rows]

    again = erase_persons(lake, ["p1"], *COLUMNS)
    assert {(r["removed"], r["changed"]) for r in again.tables.collect()} == {(0, 0)}
    assert _contents(lake) == after

    erased = _current(lake)
    run(spark, SPEC, lake, source_base=folder)
    assert _current(lake) == erased
    # going back to the last good run does not bring the person back either
    roll_back(spark, lake, "films")
    assert _current(lake) == erased


def test_folders_of_other_processes_are_named_not_removed(spark, films, monkeypatch):
    lake, folder = films
    run(spark, SPEC, lake, source_base=folder)
    monkeypatch.setattr(lake_module, "_made_here", set())
    old = {lake.current("bronze", "films", name).path for name in ("credits", "crew", "names")}
    result = erase_persons(lake, ["p1"], *COLUMNS)
    assert old <= set(result.left)
    assert not any("p1" in _names(rows) for rows in _current(lake).values())
    run(spark, SPEC, lake, source_base=folder)
    assert not any("p1" in _names(rows) for rows in _current(lake).values())


def test_tables_in_parts(spark, films):
    lake, _ = films
    table = PartedTable(lake, "silver", "films", "crew", ["tconst"], "tconst")
    table.create(spark.createDataFrame([("e1", "p1"), ("e2", "p2")], "tconst string, nconst string"))
    before = table.parts()
    erase_persons(lake, ["p1", "p9"], ["nconst"])
    assert [tuple(r) for r in table.read().collect()] == [("e2", "p2")]
    assert table.parts()["e2"] == before["e2"] and table.parts()["e1"].rows == 0
