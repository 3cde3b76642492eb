"""Tag lists: stacking tagged tables, one row per tag, and tag pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], columns: Sequence[str], tag: str = "kind") -> DataFrame:
    """Stack ``frames`` on the shared ``columns`` with a literal ``tag`` column; repeats are kept."""
    out = None
    for label, df in frames.items():
        part = df.select(F.lit(label).alias(tag), *[F.col(c) for c in columns])
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out


def explode_tags(df: DataFrame, tags: str, alias: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``tags`` (repeats stay); NULL or empty lists give none."""
    return df.select(*[F.col(c) for c in keep], F.explode(F.col(tags)).alias(alias))


def tag_pairs(
    df: DataFrame,
    tags: str,
    keep: Sequence[str],
    first: str = "tag_a",
    second: str = "tag_b",
    min_tags: int = 2,
) -> DataFrame:
    """Unordered pairs of different tags within a row.

    For every pair of list positions whose elements satisfy ``a < b``
    (byte order) one row ``(a, b)``: equal elements form no pair and a
    repeated element multiplies its pairs.  Rows with fewer than
    ``min_tags`` elements are filtered before any expansion, and the pairs
    are built by one array expression and a single explode, so a row never
    expands to the full square of its list.
    """
    pairs = F.flatten(
        F.transform(
            F.col(tags),
            lambda a: F.transform(
                F.filter(F.col(tags), lambda b: a < b),
                lambda b: F.struct(a.alias(first), b.alias(second)),
            ),
        )
    )
    return (
        df.where(F.size(F.col(tags)) >= min_tags)
        .select(*[F.col(c) for c in keep], F.explode(pairs).alias("_pair"))
        .select(*[F.col(c) for c in keep], F.col(f"_pair.{first}"), F.col(f"_pair.{second}"))
    )
