"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import stored


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. count - 1`` joined by ``left[k]`` to ``right[k]``: the smallest node of each one's component."""
    roots = np.arange(count)
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = roots[roots]
            if np.array_equal(shorter, roots):
                break
            roots = shorter


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Join the neighbours of each node to the smallest node around it.

    With ``larger`` the neighbours above a node move, otherwise those below it.
    Only minima per node are aggregated, so a node with very many neighbours
    is reduced in every task before the shuffle.
    """
    if larger:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
    else:
        both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = both.join(least, "node")
    if larger:
        moved = moved.where("near > node").select("near", "low")
    else:
        moved = moved.select("near", "low").union(least)
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from every node that an edge touches.

    ``edges`` has two columns of one orderable type; NULL ends and loops are
    ignored.  Returns ``node`` and ``component``.  Edges are rewired towards
    the smallest node in alternating star steps until nothing changes; each
    round is a table on the shared storage.
    """
    edges = stored(edges.toDF("a", "b").where("a != b").distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
        # nothing moves any more when the sum of the edges' hashes stays the same
        print_now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if print_now == before:
            break
        before = print_now
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select("b", "b").distinct())
