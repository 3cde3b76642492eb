"""Data-quality checks, evaluated as one fused aggregation per table.

Five rules, each a mapping with a ``type``:

* ``not_empty``                           -- at least one row
* ``not_null`` ``column``                 -- no NULL in the column (NaN and ``''`` are values)
* ``unique`` ``columns``                  -- rows equal distinct key tuples; NULLs equal each other
* ``range`` ``column`` ``min``? ``max``?  -- non-NULL values within inclusive bounds; an empty or
  all-NULL column fails, and so does any NaN
* ``max_null_fraction`` ``column`` ``limit`` -- NULL share at or under the limit; an empty
  table counts as 1.0

:func:`run_checks` returns one result row per rule, in declared order, with
the measurements the rule uses and NULL for the others.  Every rule is
analysed on its own first, so an unknown type, a missing column or bounds
of the wrong type become a failed row with an error text instead of sinking
the suite; the remaining rules are fused into a single ``agg``, i.e. one
scan and one job for the whole suite.  Result rows are built JVM-side from
that one aggregate row.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("null_fraction", T.DoubleType()),
        T.StructField("limit", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

RULES = ("not_empty", "not_null", "unique", "range", "max_null_fraction")
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class CheckError(ValueError):
    """A rule that cannot be evaluated on the given table."""


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise CheckError(f"column {name!r} not found; columns are {df.columns}")


def check_bound(value: object, field: T.StructField) -> Column:
    """A bound of a range rule, which must be of the column's kind."""
    numeric_col = isinstance(field.dataType, _NUMERIC)
    numeric_bound = isinstance(value, Number) and not isinstance(value, bool)
    if numeric_col != numeric_bound:
        raise CheckError(
            f"bound {value!r} does not match column {field.name!r} of type {field.dataType.simpleString()}"
        )
    return F.lit(value).try_cast(field.dataType) if isinstance(value, str) else F.lit(value)


def _plan(df: DataFrame, rule: Mapping, tag: str) -> tuple[dict[str, Column], dict[str, Column]]:
    """Aggregates a rule needs, and the result fields built from them."""
    kind = rule.get("type")
    rows = F.count(F.lit(1))
    agg: dict[str, Column] = {}
    out: dict[str, Column] = {}
    if kind == "not_empty":
        agg[f"{tag}_rows"] = rows
        out["row_count"] = F.col(f"{tag}_rows")
        out["passed"] = F.col(f"{tag}_rows") > 0
    elif kind == "not_null":
        field = _field(df, rule["column"])
        agg[f"{tag}_nulls"] = F.count_if(F.col(field.name).isNull())
        out["null_count"] = F.col(f"{tag}_nulls")
        out["passed"] = F.col(f"{tag}_nulls") == 0
    elif kind == "unique":
        cols = list(rule.get("columns") or [])
        if not cols:
            raise CheckError("unique needs at least one column")
        fields = [_field(df, c) for c in cols]
        agg[f"{tag}_rows"] = rows
        agg[f"{tag}_distinct"] = F.count_distinct(F.struct(*[F.col(f.name) for f in fields]))
        out["row_count"] = F.col(f"{tag}_rows")
        out["distinct_count"] = F.col(f"{tag}_distinct")
        out["passed"] = F.col(f"{tag}_rows") == F.col(f"{tag}_distinct")
    elif kind == "range":
        field = _field(df, rule["column"])
        value = F.col(field.name)
        agg[f"{tag}_lo"] = F.min(value)
        agg[f"{tag}_hi"] = F.max(value)
        floating = isinstance(field.dataType, (T.FloatType, T.DoubleType))
        agg[f"{tag}_nan"] = F.max(F.isnan(value)) if floating else F.lit(False)
        lo, hi = F.col(f"{tag}_lo"), F.col(f"{tag}_hi")
        ok = hi.isNotNull() & ~F.coalesce(F.col(f"{tag}_nan"), F.lit(False))
        for name, value, holds in (("min", lo, operator.ge), ("max", hi, operator.le)):
            if rule.get(name) is not None:
                bound = check_bound(rule[name], field)
                ok = ok & holds(value, bound)
                problem = F.lit(f"bound {rule[name]!r} is no {field.dataType.simpleString()}")
                out["error"] = F.coalesce(out.get("error", F.lit(None)), F.when(bound.isNull(), problem))
        out["min_value"] = lo.cast("string")
        out["max_value"] = hi.cast("string")
        out["passed"] = F.coalesce(ok, F.lit(False))
    elif kind == "max_null_fraction":
        field = _field(df, rule["column"])
        if "limit" not in rule:
            raise CheckError("max_null_fraction needs a limit")
        limit = float(rule["limit"])
        agg[f"{tag}_rows"] = rows
        agg[f"{tag}_nulls"] = F.count_if(F.col(field.name).isNull())
        frac = F.when(F.col(f"{tag}_rows") == 0, F.lit(1.0)).otherwise(
            F.col(f"{tag}_nulls") / F.col(f"{tag}_rows")
        )
        out["null_fraction"] = F.round(frac, 6)
        out["limit"] = F.lit(limit)
        out["passed"] = frac <= F.lit(limit)
    else:
        raise CheckError(f"unknown check type {kind!r}; expected one of {list(RULES)}")
    return agg, out


def column_label(rule: Mapping) -> str | None:
    """The column or columns that a rule is about."""
    if rule.get("column") is not None:
        return str(rule["column"])
    if rule.get("columns"):
        return ",".join(str(c) for c in rule["columns"])
    return None


def run_checks(df: DataFrame, rules: Sequence[Mapping], table: str, layer: str) -> DataFrame:
    """One result row per rule (schema :data:`RESULT_SCHEMA`), from a single aggregation."""
    spark = df.sparkSession
    aggs: dict[str, Column] = {}
    rows: list[Column] = []
    for position, rule in enumerate(rules, start=1):
        tag = f"c{position}"
        base = {
            "layer": F.lit(layer),
            "table_name": F.lit(table),
            "position": F.lit(position),
            "rule": F.lit(rule.get("type")),
            "column_name": F.lit(column_label(rule)),
        }
        try:
            agg, out = _plan(df, rule, tag)
            df.agg(*[c.alias(n) for n, c in agg.items()]).schema  # analysis only, no job
            error = None
        except Exception as exc:  # any rule that cannot run becomes a failed row
            agg, out, error = {}, {"passed": F.lit(False)}, f"{type(exc).__name__}: {exc}"
        aggs.update(agg)
        fields = []
        for f in RESULT_SCHEMA.fields:
            if f.name in base:
                value = base[f.name]
            elif f.name == "error":
                value = out.get("error", F.lit(error))
            else:
                value = out.get(f.name, F.lit(None))
            fields.append(value.cast(f.dataType).alias(f.name))
        rows.append(F.struct(*fields))
    if not rows:
        return spark.createDataFrame([], RESULT_SCHEMA)
    source = df.agg(*[c.alias(n) for n, c in aggs.items()]) if aggs else spark.range(1)
    return source.select(F.inline(F.array(*rows)))
