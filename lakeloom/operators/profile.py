"""Profiles of raw text columns and checks of ids that refer to other tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
# an optional minus sign, digits and optionally a point with further digits, between spaces
_NUMBER = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
_BLANK = r"^ *\z"


def profile_columns(df: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """One row per column of ``df``: what its values look like as text.

    All columns are profiled in one pass with mergeable aggregates, so the
    shuffle carries one row per task.  ``distinct_values`` comes from a sketch of
    2 to the power ``sketch_bits`` registers: about 0.4% standard error by default.
    """

    def measures(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        number = F.when(value.rlike(_NUMBER), F.trim(value).cast("double"))
        hashed = F.when(value.isNotNull(), F.xxhash64(value))  # the sketch itself would skip ''
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(value == NULL_MARKER).alias("markers"),
            F.count_if(value.rlike(_BLANK)).alias("blanks"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits)).alias("distinct_values"),
            F.count(number).alias("numbers"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )

    return df.agg(F.array(*map(measures, df.columns)).alias("columns")).select(F.inline("columns"))


class Reference(NamedTuple):
    """A column whose ids must have a row in a defining table; ``separator`` splits lists of ids."""

    table: str
    column: str
    defined_in: str
    key: str
    separator: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def id_uses(table: DataFrame, reference: Reference) -> DataFrame:
    """Every use of an id in the reference's column; NULL, the null marker and '' are no use."""
    ids = F.col(reference.column)
    if reference.separator:
        ids = F.explode(F.split(ids, reference.separator, -1))
    used = table.select(F.lit(reference.name).alias("reference"), ids.alias("id"))
    return used.where((F.col("id") != "") & (F.col("id") != NULL_MARKER))


def missing_ids(uses: DataFrame, defined: DataFrame, key: str) -> DataFrame:
    """Used ids without a row in ``defined``, with their number of uses per reference.

    Uses are counted per id before the join, so an id that a large share of
    the rows names crosses the shuffle once per task.
    """
    counted = uses.groupBy("reference", "id").agg(F.count(F.lit(1)).alias("uses"))
    return counted.join(defined.select(F.col(key).alias("id")), "id", "left_anti").select("reference", "id", "uses")


def reference_summary(uses: DataFrame, missing: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Per reference: uses, uses of missing ids, different missing ids, and whether none is missing."""
    names = uses.sparkSession.createDataFrame([(r.name,) for r in references], "reference string")
    total = uses.groupBy("reference").agg(F.count(F.lit(1)).alias("uses"))
    lost = missing.groupBy("reference").agg(F.sum("uses").alias("missing"), F.count(F.lit(1)).alias("missing_ids"))
    return (
        names.join(total, "reference", "left")
        .join(lost, "reference", "left")
        .na.fill(0, ["uses", "missing", "missing_ids"])
        .withColumn("passed", F.col("missing") == 0)
    )
