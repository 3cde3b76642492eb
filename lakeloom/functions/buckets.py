"""Labelled ranges: map a number to the label of the first range that holds it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_ranges(
    column: str,
    ranges: Sequence[tuple[str, int | None, int | None]],
    otherwise: str,
    missing: str,
) -> Column:
    """Label ``column`` by inclusive ``(label, low, high)`` ranges, first match wins.

    A NULL value gets ``missing``; a value in no range gets ``otherwise``.
    ``None`` as a bound leaves that side open.
    """
    value = F.col(column)
    expr = F.when(value.isNull(), F.lit(missing))
    for label, low, high in ranges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def label_position(column: str, order: Sequence[str]) -> Column:
    """1-based position of a label in a declared order; unlisted labels go last."""
    value = F.col(column)
    expr = None
    for i, label in enumerate(order, start=1):
        expr = F.when(value == label, F.lit(i)) if expr is None else expr.when(value == label, F.lit(i))
    return expr.otherwise(F.lit(len(order) + 1))
