"""Near-duplicate vectors by an exact range join in the angular metric.

Pivots cut the vectors into cells: each belongs to the pivot at the smallest
angle.  Two linked vectors of different cells lie near the border of both, and
the triangle inequality says how near.  Only such vectors are copied to the
pair of cells, and every pair of cells is joined on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table, stored
from lakeloom.llm.components import connected_components, local_roots

#: Rows compared at a time with a whole cell.
_BLOCK = 512


def _unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one, in double precision; shorter ones are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # scale first, so that squares of very large or small components stay finite
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ others.T, -1, 1))


def _near_cells(rows: np.ndarray, pivots: np.ndarray, radii: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each row, and for all cells whether they may hold a vector within ``reach`` of it."""
    angles = _angles(rows, pivots)
    own = angles.argmin(axis=1)
    nearest = angles[np.arange(len(rows)), own][:, None]
    slack = 1e-6
    near = (angles <= radii + reach + slack) & (angles <= nearest + 2 * reach + slack)
    near[np.arange(len(rows)), own] = True
    return own, near


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    rows_per_cell: int = 200,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors with a cosine of ``min_cosine`` or more and group what hangs together.

    Returns per row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, the own one included)
    and ``kept`` (whether that is the row itself).

    Equal vectors are compared once, with their number as weight.  Rows whose
    id or vector is NULL, and vectors that are empty, zero or hold NULL, NaN or
    infinite components, link with nothing.  Repeated rows are vectors of their
    own, which link.  An empty table gives an empty one.

    The number of cells grows with the square root of the number of vectors,
    as does a cell's size: ``rows_per_cell`` vectors at one cell, then
    ``sqrt(rows_per_cell * vectors)``.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    marks = [F.xxhash64(vector), F.xxhash64(F.lit(1), vector)]
    rows = vectors.select(id_col, vector_col, F.coalesce(usable, F.lit(False)).alias("_usable"))
    keyed = rows.select(
        F.col(id_col).alias("id"), "_usable",
        F.when(F.col("_usable"), marks[0]).alias("k1"), F.when(F.col("_usable"), marks[1]).alias("k2"), vector.alias("v"),
    )
    unique = stored(
        keyed.where("_usable").groupBy("k1", "k2").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")
        ),
        "vectors",
    )
    count, width = unique.agg(F.count("*"), F.max(F.size("v"))).first()
    linked = _link(unique, int(count), int(width or 0), min_cosine, rows_per_cell)
    own = keyed.select("id", "k1", "k2").join(linked, ["k1", "k2"], "left")
    return own.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _link(unique: DataFrame, count: int, width: int, min_cosine: float, rows_per_cell: int) -> DataFrame:
    """Links and component of every distinct vector, by its two hashes."""
    spark = unique.sparkSession
    reach = float(np.arccos(min_cosine))
    cells = max(1, round((count / rows_per_cell) ** 0.5))
    picked = unique.orderBy(F.xxhash64(F.lit(3), "k1"), "k2").limit(cells).select("v").toArrow()["v"]
    pivots = _unit_rows(picked, width) if len(picked) else np.zeros((1, max(width, 1)))
    shared = spark.sparkContext.broadcast(pivots)

    def assign(batches):
        radii = np.full(len(shared.value), -1.0)
        for batch in batches:
            angles = _angles(_unit_rows(batch.column(0), width), shared.value)
            np.maximum.at(radii, angles.argmin(axis=1), angles.min(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(radii))), pa.array(radii)], ["cell", "radius"])

    radii = np.full(len(pivots), -np.inf)
    widest = unique.select("v").mapInArrow(assign, "cell long, radius double").groupBy("cell").agg(F.max("radius"))
    for cell, radius in widest.collect():  # one row per pivot
        radii[cell] = radius if radius >= 0 else -np.inf

    def deal(batches):
        for batch in batches:
            own, near = _near_cells(_unit_rows(batch.column(2), width), shared.value, radii, reach)
            row, cell = np.nonzero(near)
            low, high = np.minimum(own[row], cell), np.maximum(own[row], cell)
            picked = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(low), pa.array(high), pa.array(own[row]), *(batch.column(k).take(picked) for k in range(3))],
                ["low", "high", "own", "id", "copies", "v"],
            )

    def compare(group: pa.Table) -> pa.Table:
        owner = group["own"].to_numpy()
        sides = (owner == group["low"][0].as_py(), owner == group["high"][0].as_py())
        first, second = (np.flatnonzero(side) for side in sides)
        unit = _unit_rows(group["v"], width)
        ids, copies = group["id"], group["copies"].to_numpy()
        links, lefts, rights = np.zeros(len(owner), dtype=np.int64), [], []
        same = group["low"][0] == group["high"][0]
        others = unit[second]
        for at in range(0, len(first), _BLOCK):
            block = first[at : at + _BLOCK]
            close = unit[block] @ others.T >= min_cosine
            links[block] += close @ copies[second]
            if same:
                close[np.arange(len(block)), np.arange(at, at + len(block))] = False
                links[block] -= copies[block]
            else:
                links[second] += copies[block] @ close
            left, right = np.nonzero(close)
            lefts.append(block[left])
            rights.append(second[right])
        roots = np.arange(len(owner))
        if lefts:
            roots = local_roots(len(owner), np.concatenate(lefts), np.concatenate(rights))
        found = np.flatnonzero((links > 0) | (roots != np.arange(len(owner))))
        return pa.table({
            "id": ids.take(pa.array(found)),
            "links": pa.array(links[found]),
            "root": ids.take(pa.array(roots[found])),
        })

    kind = unique.schema["id"].dataType.simpleString()
    item = unique.schema["v"].dataType.simpleString()
    dealt = unique.select("id", "copies", "v").mapInArrow(
        deal, f"low long, high long, own long, id {kind}, copies long, v {item}"
    )
    found = stored(dealt.groupBy("low", "high").applyInArrow(compare, f"id {kind}, links long, root {kind}"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    return (
        unique.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "k1", "k2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
