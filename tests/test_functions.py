import math

from pyspark.sql import functions as F

from lakeloom.functions.casts import lenient_cast
from lakeloom.functions.stats import exact_lower_median, exact_medians, lower_median, mean_rounded
from lakeloom.plans.marts import episode_bucket


def test_lenient_int_truncates_and_nulls(spark):
    values = [" 7 ", "1.5", "-2.9", "\\N", "", "1e3", "3000000000", ".5", "+4", "n/a", "12.", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_cast(F.col("v"), df.schema["v"].dataType, "int")).collect()]
    assert got == [7, 1, -2, None, None, None, None, 0, 4, None, 12, None]


def test_lenient_double(spark):
    values = ["7.4", " 8.1 ", "NaN", "7,4", "", "\\N", "1e3", "-1", "n/a", "11.2"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_cast(F.col("v"), df.schema["v"].dataType, "double")).collect()]
    assert got[0] == 7.4 and got[1] == 8.1 and math.isnan(got[2])
    assert got[3:6] == [None, None, None] and got[6:] == [1000.0, -1.0, None, 11.2]


def test_lenient_whole_number_overflow(spark):
    df = spark.createDataFrame([(5,), (3_000_000_000,)], "v bigint")
    assert [r[0] for r in df.select(lenient_cast(F.col("v"), df.schema["v"].dataType, "int")).collect()] == [5, None]


def test_lower_median_is_lower_and_nan_ranks_last(spark):
    ints = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "x int")
    assert ints.agg(lower_median("x")).first()[0] == 2
    assert ints.agg(exact_lower_median("x")).first()[0] == 2.0
    nan = float("nan")
    df = spark.createDataFrame([(1, 1.0), (1, nan), (1, 3.0), (1, 2.0), (2, nan), (2, 1.0), (3, nan)], "g int, x double")
    rows = {r["g"]: r for r in df.groupBy("g").agg(lower_median("x", floating=True).alias("a"),
                                                     exact_lower_median("x").alias("e")).collect()}
    assert rows[1]["a"] == 2.0 and rows[1]["e"] == 2.0
    assert rows[2]["a"] == 1.0 and rows[2]["e"] == 1.0
    assert math.isnan(rows[3]["a"]) and math.isnan(rows[3]["e"])


def test_mean_over_exact_decimals(spark):
    # eight ratings with a true mean of 6.9625, which must round up
    values = [6.1, 7.4, 6.9, 7.0, 7.3, 6.6, 7.1, 7.3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(mean_rounded("x", 3, floating=True)).first()[0] == 6.963
    with_nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(with_nan.agg(mean_rounded("x", 3, floating=True)).first()[0])


def test_episode_buckets_every_boundary(spark):
    values = [None, 0, 1, 2, 12, 13, 24, 25, 52, 53, -3]
    df = spark.createDataFrame([(v,) for v in values], "episodes int")
    got = [r[0] for r in df.select(episode_bucket()).collect()]
    assert got == ["unknown", "53+", "1", "2-12", "2-12", "13-24", "13-24", "25-52", "25-52", "53+", "53+"]


def test_exact_medians_per_group(spark):
    rows = [("a", v) for v in (5, 1, 1, 9)] + [(None, 3), (None, None), ("c", None)] + [("d", v) for v in range(9000)]
    df = spark.createDataFrame(rows, "g string, x int")
    assert {tuple(r) for r in exact_medians(df, ["g"], "x", "m").collect()} == {("a", 1.0), (None, 3.0), ("d", 4499.0)}
