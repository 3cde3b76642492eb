"""Near-duplicate documents: a Jaccard join on word shingles through a MinHash LSH forest.

Every distinct shingle set has one branch of MinHash values in each of ``TREES``
prefix tries.  The forest is one table sorted by tree and branch, in which the
sets below a node of a trie stand together.  Sets that agree in a whole branch
are compared first.  The similarities of the links found tell how many links
branches of that length miss, and the prefixes that have to agree are shortened
until the wanted share of all links is found.  Only sets that hang together by
such prefixes meet, and every link is verified on the shingles themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table, stored
from lakeloom.llm.components import connected_components, local_roots
from lakeloom.llm.hashing import digest, word_shingles

TREES = 24
BRANCH = 8
#: Sets of a candidate group that one comparison holds on each side.
BLOCK = 256
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, TREES * BRANCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def chance(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """How likely two sets agree in the first ``length`` values of some branch."""
    return 1 - (1 - similarity**length) ** TREES


def shortest_prefix(min_similarity: float, recall: float) -> int:
    """The longest prefix that finds even links of just ``min_similarity`` with ``recall``: none has to be shorter."""
    return next((n for n in range(BRANCH, 1, -1) if chance(min_similarity, n) >= recall), 1)


def branches(shingles: np.ndarray) -> list[bytes]:
    """The branch of a shingle set in every tree: two bytes per MinHash value."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * BRANCH, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, (values[at : at + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    return [row.tobytes() for row in least.astype(np.uint16).reshape(TREES, BRANCH)]


def _overlaps(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles for every pair of sets."""
    shared = np.zeros((len(first), len(second)), dtype=np.float32)
    common = np.intersect1d(np.concatenate(first), np.concatenate(second))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, every), max(len(common) - 1, 0))
        known = common[at] == every if len(common) else np.zeros(len(every), dtype=bool)
        order = np.argsort(at[known], kind="stable")
        return at[known][order], owner[known][order]

    (at_first, of_first), (at_second, of_second) = places(first), places(second)
    width = 8192
    for low in range(0, len(common), width):
        size = min(width, len(common) - low)
        sides = []
        for at, owner, count in ((at_first, of_first, len(first)), (at_second, of_second, len(second))):
            a, b = np.searchsorted(at, [low, low + size])
            side = np.zeros((count, size), dtype=np.float32)
            side[owner[a:b], at[a:b] - low] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared


def _compare(group: pa.Table, min_similarity: float, length: int) -> pa.Table:
    """Links between the two blocks of a candidate group (or within one).

    The first row also says how many links are to be expected in all, and how
    many of them prefixes of each length find: a link that prefixes of
    ``length`` find with a chance of one half stands for two.
    """
    keys = group["key"].to_pylist()
    # a row that the input repeats comes several times
    rows = list({key: k for k, key in enumerate(keys)}.values())
    blocks = group["block"].to_numpy()[rows]
    sets = [np.frombuffer(group["shingles"][k].as_py(), dtype=np.uint64) for k in rows]
    copies = group["copies"].to_numpy()[rows]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    first, second = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    links = np.zeros(len(rows), dtype=np.int64)
    roots = np.arange(len(rows))
    expected = np.zeros(BRANCH + 1)
    if len(first) and len(second):
        shared = _overlaps([sets[k] for k in first], [sets[k] for k in second]).astype(np.float64)
        both = sizes[first][:, None] + sizes[second]
        # written without a division, so that a similarity of exactly the limit counts
        close = shared * (1 + min_similarity) >= min_similarity * both - 1e-9
        if low == high:
            np.fill_diagonal(close, False)
        else:
            links[second] += copies[first] @ close
        links[first] += close @ copies[second]
        left, right = np.nonzero(close)
        roots = local_roots(len(rows), first[left], second[right])
        similar = shared[left, right] / (both[left, right] - shared[left, right])
        weight = (0.5 if low == high else 1.0) / chance(similar, length)
        expected[:] = [*(weight @ chance(similar, n) for n in range(1, BRANCH + 1)), weight.sum()]
    found = np.flatnonzero(links)
    return pa.table({
        "key": pa.array([keys[rows[k]] for k in found], pa.binary()),
        "links": pa.array(links[found]),
        "root": pa.array([keys[rows[roots[k]]] for k in found], pa.binary()),
        "expected": pa.array([None if k else expected.tolist() for k in range(len(found))], pa.list_(pa.float64())),
    })


def _node(length: int) -> Column:
    """The node of its trie that a branch passes at a depth of ``length``."""
    return F.xxhash64("tree", F.substring("branch", 1, 2 * length))


def _forest(sets: DataFrame, shortest: int) -> DataFrame:
    """All branches (tree, branch, key) in order, without those that share no prefix of the ``shortest`` length."""
    every = sets.select("key", F.posexplode("branches").alias("tree", "branch")).withColumn("node", _node(shortest))
    shared = every.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    forest = every.join(shared, "node").select("tree", "branch", "key")
    # sorted, the sets below a node are reduced to one row before any shuffle, whatever the depth
    order = ["tree", "branch", "key"]
    return stored(forest.repartitionByRange(*order).sortWithinPartitions(*order), "forest")


def _candidates(forest: DataFrame, length: int) -> DataFrame:
    """Sets that hang together by prefixes of ``length``: key, candidate group and its size."""
    nodes = forest.select("key", _node(length).alias("node"))
    heads = nodes.groupBy("node").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = stored(connected_components(nodes.join(heads, "node").select("key", "head")).toDF("key", "candidate"), "groups")
    return groups.join(groups.groupBy("candidate").agg(F.count("*").alias("size")), "candidate")


def meetings(forest: DataFrame, members: DataFrame, length: int, block: int = BLOCK) -> DataFrame:
    """Where each set is compared: key, its ``block`` and an array of blocks, ``others``, that it meets.

    Groups are dealt into blocks of about ``block`` sets.  A set goes only to
    blocks in which another set shares a prefix with it, so a long chain of
    loosely similar documents is not compared from end to end.
    """
    count = F.ceil(F.col("size") / block).cast("int")
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), count).cast("int"))
    own = F.array("block")
    split = members.where(F.col("size") > block).select("key", "block")
    nodes = forest.join(split, "key").select("key", "block", _node(length).alias("node"))
    near = nodes.groupBy("node").agg(F.collect_set("block").alias("near")).where("size(near) > 1")
    others = nodes.join(near, "node").groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("near"))).alias("near"))
    return members.join(others, "key", "left").select(
        "key", "candidate", "block", F.array_union(own, F.coalesce("near", own)).alias("others")
    )


def join_similar(
    docs: DataFrame,
    min_similarity: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``min_similarity`` or more.

    Returns per row: the id, ``class_id`` (smallest id that links reach, the
    own one included), ``n_links`` (other rows linked directly, equal ones
    included) and ``kept`` (true for one row of each class).

    Rows with equal shingle sets are compared once, with their number as
    weight, so groups of copies cost nothing extra.  Texts with fewer words
    have one shingle of them all.  A NULL text, or one without words, links
    with nothing.  Rows without an id take part, but a class is named after
    its smallest id.  Among repeated rows one is kept.  An empty table gives an
    empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            sets = [word_shingles(text.as_py(), words) for text in batch.column(1)]
            keys = pa.array([digest(s) if len(s) else None for s in sets], pa.binary())
            signatures = pa.array([branches(s) if len(s) else None for s in sets], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), keys, signatures, batch.column(2)], ["id", "key", "branches", "mark"]
            )

    # ids may be missing or stand for several texts, so rows are found again by this mark
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("id", "text"))
    signed = stored(docs.mapInArrow(sign, f"id {kind}, key binary, branches array<binary>, mark long"), "signatures")
    unique = stored(
        signed.where("key is not null").groupBy("key").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.first("branches").alias("branches"), F.min("mark").alias("mark")
        ),
        "shingle-sets",
    )
    linked = _links(docs, unique, min_similarity, words, recall)

    classes = connected_components(linked.select("key", "root")).toDF("key", "component")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    sets = (
        unique.select("key", "id", "copies")
        .join(links, "key", "left")
        .join(classes, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    names = sets.groupBy("component").agg(F.min("id").alias("class_id"), F.min(F.struct("id", "key")).alias("first"))
    sets = sets.join(names, "component").select(
        "key", "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("first.key") == F.col("key")).alias("holds_first"),
    )
    return (
        signed.select("id", "key")
        .join(sets, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (F.coalesce("holds_first", F.lit(True)) & F.col("id").eqNullSafe(F.coalesce("class_id", "id"))).alias("kept"),
        )
    )


def _links(docs: DataFrame, unique: DataFrame, min_similarity: float, words: int, recall: float) -> DataFrame:
    """Exact links: per set its weight of links and a set it hangs together with.

    Prefixes start as whole branches and are shortened until those that agree
    find ``recall`` of the links to be expected.  A group that gained no member
    by that has been compared in full and is left alone.
    """
    shortest = shortest_prefix(min_similarity, recall)
    forest = _forest(unique, shortest)
    length, found, before = BRANCH, None, None
    while True:
        members = stored(_candidates(forest, length), "candidates")
        fresh = members
        if found is not None:
            same = before.where(F.col("size") <= BLOCK).join(members, ["key", "candidate", "size"], "left_semi").select("key")
            fresh = members.join(same, "key", "left_anti")
            found = found.join(same, "key", "left_semi")
        links = _verify(docs, unique, meetings(forest, fresh, length), min_similarity, words, length)
        found = links if found is None else found.unionByName(links)
        sums = found.agg(*(F.sum(F.col("expected")[n]) for n in range(BRANCH + 1))).first()
        if length <= shortest or (sums[BRANCH] and sums[length - 1] >= recall * sums[BRANCH]):
            return found
        # the longest prefix that is short enough for the links seen so far
        shorter = range(length - 1, shortest, -1) if sums[BRANCH] else ()
        length = next((n for n in shorter if sums[n - 1] >= recall * sums[BRANCH]), shortest)
        before = members


def _verify(
    docs: DataFrame, unique: DataFrame, met: DataFrame, min_similarity: float, words: int, length: int
) -> DataFrame:
    """Compare the sets that meet in a pair of blocks, each pair of blocks on its own."""
    members = met.join(unique.select("key", "mark", "copies"), "key")
    texts = members.join(docs.select("mark", "text"), "mark")

    def shingle(batches):
        for batch in batches:
            found = [word_shingles(text.as_py(), words) for text in batch.column(5)]
            # marks of different texts can be equal: keep the one meant
            right = pa.array([digest(s) == key.as_py() for s, key in zip(found, batch.column(0))], pa.bool_())
            sets = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(5)), sets], ["key", "candidate", "copies", "block", "others", "shingles"]
            ).filter(right)

    sets = texts.select("key", "candidate", "copies", "block", "others", "text").mapInArrow(
        shingle, "key binary, candidate binary, copies long, block int, others array<int>, shingles binary"
    )
    pairs = sets.withColumn("other", F.explode("others")).select(
        "candidate", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "key", "block", "copies", "shingles",
    )
    compared = pairs.groupBy("candidate", "low", "high").applyInArrow(
        lambda group: _compare(group, min_similarity, length),
        "key binary, links long, root binary, expected array<double>",
    )
    return stored(compared, "similar")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8 or more."""
    return join_similar(read_table(spark, tables_dir, "documents"))
