"""Gold summaries as a template: a spec names the columns, the shape of the query is the same for every domain.

A gold table with a ``summary`` block instead of ``sql``::

    - name: genre_stats
      summary:
        of: works                                   # a view or silver table
        by: [kind, genre]                           # groups; NULL is one
        each: {genre: genres}                       # a row counts once per element of a list
        count: works
        mean: {avg_score: average_score}            # to two decimals
        median: {median_score: average_score}       # a value at the middle rank
        count_if: {popular_works: "popularity >= 1000"}

Further keys: ``pairs: {columns: [a, b], of: genres}`` counts a row once per pair
``a < b`` of list elements, ``columns: {decade: "<SQL>"}`` derives groups, and
``floating: true`` is for measures that can be NaN, which makes a mean NaN and
ranks above all numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

KEYS = {"of", "by", "each", "pairs", "columns", "count", "mean", "median", "count_if", "floating"}
#: The sketch of a median misses the middle rank by at most one in this many rows.
ACCURACY = 100_000


def _mean(column: str, floating: bool) -> str:
    if not floating:
        return f"round(avg({column}), 2)"
    # exact decimals where all values fit them, so that halves are rounded up
    exact = f"try_cast({column} AS decimal(30, 10))"
    return (
        f"CASE WHEN bool_or(isnan({column})) THEN double('NaN') "
        f"WHEN count({exact}) < count({column}) THEN round(avg({column}), 2) "
        f"ELSE double(round(avg({exact}), 2)) END"
    )


def _median(column: str, floating: bool) -> str:
    if not floating:
        return f"percentile_approx({column}, 0.5, {ACCURACY})"
    highest = "double('Infinity')"
    found = f"percentile_approx(if(isnan({column}), {highest}, {column}), 0.5, {ACCURACY})"
    return f"if(bool_or(isnan({column})) AND {found} = {highest}, double('NaN'), {found})"


def problems(block: object) -> list[str]:
    """What is wrong with a summary block."""
    if not isinstance(block, Mapping):
        return ["must be a mapping"]
    found = [f"unknown key {key!r}" for key in sorted(set(block) - KEYS)]
    return found + [f"needs {key!r}" for key in ("of", "by", "count") if not block.get(key)]


def summary_sql(block: Mapping) -> str:
    """The query of a summary block."""
    floating = bool(block.get("floating"))
    laterals = [f"LATERAL explode({column}) AS _{name}({name})" for name, column in (block.get("each") or {}).items()]
    where = ""
    if block.get("pairs"):
        (a, b), column = block["pairs"]["columns"], block["pairs"]["of"]
        laterals += [f"LATERAL explode({column}) AS _{name}({name})" for name in (a, b)]
        where = f" WHERE {a} < {b}"
    derived = "".join(f", {expression} AS {name}" for name, expression in (block.get("columns") or {}).items())
    measures = [f"count(*) AS {block['count']}"]
    measures += [f"{_mean(column, floating)} AS {name}" for name, column in (block.get("mean") or {}).items()]
    measures += [f"{_median(column, floating)} AS {name}" for name, column in (block.get("median") or {}).items()]
    measures += [f"count_if({condition}) AS {name}" for name, condition in (block.get("count_if") or {}).items()]
    groups = ", ".join(block["by"])
    rows = f"SELECT *{derived} FROM {', '.join([block['of'], *laterals])}{where}"
    return f"SELECT {groups}, {', '.join(measures)} FROM ({rows}) GROUP BY {groups}"
