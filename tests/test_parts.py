"""Tables in parts: updates rewrite only what they change."""

import pytest
from pyspark.sql import functions as F

from lakeloom.sources.lake import Lake
from lakeloom.sources.parts import PartedTable
from lakeloom.workspace import new_work_dir

ROWS = [("a1", 1), ("b1", 2), ("a2", 3), ("", 4), ("c3", None), (None, 6), ("ü/1", 7)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def table(spark):
    lake = Lake(spark, new_work_dir(spark, "test-parts"))
    found = PartedTable(lake, "gold", "p", "t", ["id"], "right(id, 1)")
    assert found.create(spark.createDataFrame(ROWS, "id string, n int")) == len(ROWS)
    return found


def test_only_changed_parts_are_rewritten(spark, table):
    before = table.parts()
    assert {part: at.rows for part, at in before.items()} == {"1": 3, "2": 1, "": 1, "3": 1, None: 1}
    rows = spark.createDataFrame([("a1", 10), ("a2", 3), ("d9", 9), (None, 60)], "id string, n int")
    gone = spark.createDataFrame([("c3",), ("no2",)], "id string")
    assert set(table.merge(rows, gone)) == {"1", "9", "3", None}
    after = table.parts()
    assert {part for part in before if after[part] == before[part]} == {"2", ""}
    assert after["3"].rows == 0 and after["3"].folder is None
    expected = [("a1", 10), ("b1", 2), ("a2", 3), ("", 4), (None, 60), ("ü/1", 7), ("d9", 9)]
    assert _rows(table.read()) == sorted(expected, key=str)
    # the same changes again find nothing to do
    assert table.merge(rows, gone) == [] and table.parts() == after


def test_failed_merge_leaves_the_table(spark, table):
    broken = spark.createDataFrame([("a1", 5)], "id string, n int").withColumn(
        "n", F.expr("if(n = 5, raise_error('made up'), n)").cast("int")
    )
    with pytest.raises(Exception):
        table.merge(broken)
    assert _rows(table.read()) == sorted(ROWS, key=str)


def test_table_can_become_empty(spark, table):
    table.merge(table.read().limit(0), table.read().select("id"))
    assert table.read().columns == ["id", "n"] and table.read().count() == 0
    empty = PartedTable(table.lake, "gold", "p", "none", ["id"])
    assert empty.create(table.read()) == 0 and empty.read().count() == 0
    assert len(empty.merge(spark.createDataFrame([("x", 1)], "id string, n int"))) == 1
    assert _rows(empty.read()) == [("x", 1)]


def test_clean_up_keeps_parts_that_are_in_use(spark, table):
    one = spark.createDataFrame([("a1", 99)], "id string, n int")
    table.merge(one)
    wanted, replaced = _rows(table.read()), table.lake.versions(*table.name)[0]
    cleaned = table.lake.clean(*table.name, keep=1)
    assert replaced.path in cleaned.removed and len(cleaned.removed) == 2 and not cleaned.left
    assert _rows(table.read()) == wanted
    assert table.lake.clean(*table.name, keep=1).removed == ()
