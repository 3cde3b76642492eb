"""Row-wise use of data-quality checks: which declared checks each row breaks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators.checks import CheckError, check_bound, column_label

#: Rules that single rows can break; the others are about the table as a whole.
ROW_RULES = ("not_null", "unique", "range")
BROKEN = "_broken_rules"


def _outside(df: DataFrame, rule: Mapping) -> Column:
    field = df.schema[rule["column"]]
    value = F.col(field.name)
    outside = F.isnan(value) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else F.lit(False)
    if rule.get("min") is not None:
        outside = outside | (value < check_bound(rule["min"], field))
    if rule.get("max") is not None:
        outside = outside | (value > check_bound(rule["max"], field))
    return outside


def mark_broken(df: DataFrame, rules: Sequence[Mapping]) -> DataFrame:
    """``df`` with an array column of the rules each row breaks, as ``"range season"``, in declared order.

    ``not_null`` is broken by NULL, ``range`` by NaN or a value outside the bounds
    but not by NULL, ``unique`` by every row whose key occurs more than once, NULLs
    being equal.  Rules about whole tables, and rules that do not fit the table's
    columns, are left to :func:`~lakeloom.operators.checks.run_checks`.

    Repeated keys are counted with partial sums and joined back, so a frequent key
    does not gather in one task.
    """
    broken, helpers = [], []
    for position, rule in enumerate(rules):
        label = F.lit(f"{rule.get('type')} {column_label(rule)}")
        columns = [rule["column"]] if rule.get("column") else list(rule.get("columns") or [])
        if rule.get("type") not in ROW_RULES or not columns or not set(columns) <= set(df.columns):
            continue
        if rule["type"] == "not_null":
            found = F.col(columns[0]).isNull()
        elif rule["type"] == "range":
            try:
                found = _outside(df, rule)
            except CheckError:
                continue
        else:
            flag = f"_repeated_{position}"
            names = [f"_key_{position}_{k}" for k in range(len(columns))]
            repeated = df.groupBy(*columns).count().where("count > 1").select(*columns).toDF(*names)
            same = F.lit(True)
            for column, name in zip(columns, names):
                same = same & F.col(column).eqNullSafe(F.col(name))
            df = df.join(repeated.withColumn(flag, F.lit(True)), same, "left")
            helpers += [flag, *names]
            found = F.col(flag)
        broken.append(F.when(found, label))
    marks = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return df.withColumn(BROKEN, marks).drop(*helpers)
