"""Aggregate expressions for gold summaries.

*Median* is the lower median: the ``ceil(n/2)``-th smallest non-NULL value
of a group, taken from the data, never interpolated.  Two flavours:

* :func:`lower_median` uses Spark's mergeable quantile sketch
  (``percentile_approx``, Greenwald-Khanna).  Its rank error is at most
  ``n / accuracy``.  Merging sketches can cost a rank at that limit, so the
  default accuracy is ten times finer than the wanted ``n/10000``.  The
  sketch is combined map-side, so a hot group never gathers in one task.
* :func:`exact_lower_median` uses ``percentile_disc``, which keeps a count
  per distinct value of the group in memory: exact, for columns with few
  distinct values such as ratings.
* :func:`exact_medians` does the same for columns with any number of
  distinct values: their counts are sorted and can spill to disk.

NaN ranks above every number, as in Spark's ordering.  The sketch compares
raw doubles and misplaces NaN, so floating inputs are mapped to +infinity
for the sketch and mapped back afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def lower_median(column: str, floating: bool = False, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate lower median of ``column``; keeps the input type."""
    value = F.col(column)
    if not floating:
        return F.percentile_approx(value, 0.5, accuracy)
    inf = F.lit(float("inf"))
    mapped = F.when(F.isnan(value), inf).otherwise(value)
    middle = F.percentile_approx(mapped, 0.5, accuracy)
    has_nan = F.max(F.isnan(value))
    has_inf = F.max(value == inf)
    return F.when((middle == inf) & has_nan & ~has_inf, F.lit(float("nan"))).otherwise(middle)


def exact_lower_median(column: str) -> Column:
    """Exact lower median of ``column`` as a double (NULL for no values)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def exact_medians(rows: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact lower median of ``column`` per group of ``by``, as the double ``name``.

    Rows are reduced to a count per value before the shuffle.  A group without
    a non-NULL value has no row.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count("*").alias("_count"))
    group = Window.partitionBy(*by)
    up_to = F.sum("_count").over(group.orderBy(column).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select(*by, column, up_to.alias("_up_to"), F.sum("_count").over(group).alias("_all"))
    upper = ranked.where(F.col("_up_to") * 2 >= F.col("_all"))
    return upper.groupBy(*by).agg(F.min(column).cast("double").alias(name))


def mean_rounded(column: str, scale: int, floating: bool = False) -> Column:
    """Mean of the non-NULL values, rounded half away from zero.

    For floating inputs the mean is taken over exact decimals, because a
    running double sum drifts (8 values summing to 55.7 would average to
    6.96249... and round down); any NaN makes the mean NaN.  Integral
    inputs are summed exactly already.
    """
    value = F.col(column)
    if not floating:
        return F.round(F.avg(value), scale)
    decimal = value.try_cast("decimal(30,10)")
    # values beyond the decimal range are not left out: the mean of such a group is taken over doubles
    fits = F.count(decimal) == F.count(value)
    exact = F.when(fits, F.round(F.avg(decimal), scale).cast("double")).otherwise(F.round(F.avg(value), scale))
    return F.when(F.max(F.isnan(value)), F.lit(float("nan"))).otherwise(exact)
