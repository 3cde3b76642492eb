"""Packing documents into training sequences of a fixed length.

Every document is encoded once; its token count splits into full sequences and
a tail.  What decides the packing is only how many tails there are of each
length, so the plan is made on that histogram: the longest tails are placed
first, each into the open sequences that are shortest so far, and runs of
equal tails move together as counts.  The plan is a short table of slots
("the 900 tails of length 333 from rank 40 on go to sequences 70 to 969 at
offset 1500").  Documents find their slots by their rank among the tails of
their length.

A tail is cut only once the tails still to place would fit into the space
that open sequences have left; cutting then fills that space instead of
opening sequences that stay half empty.
"""

from __future__ import annotations

import heapq
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.byte_encoding import VOCABULARY, encoder
from lakeloom.llm.common import read_table, stored, tokenizer_file

#: Tails are cut at multiples of this many tokens.
STEP = 16
#: Tails of one length are ranked in this many independent groups.
GROUPS = 256


@dataclass
class Slot:
    """``count`` tails of one length, from rank ``rank`` on: their tokens from ``start`` on, ``size`` of them,
    go to sequences ``sequence``, ``sequence + 1``, ... at ``offset``."""

    length: int
    rank: int
    count: int
    start: int
    size: int
    sequence: int
    offset: int


def plan_slots(histogram: np.ndarray, capacity: int) -> tuple[list[Slot], int]:
    """Slots for ``histogram[n]`` tails of each length ``n``, and the number of sequences they fill."""
    # unplaced runs of equal tails, longest first: (-tokens left, tail length, rank, count)
    waiting = [(-n, n, 0, int(histogram[n])) for n in range(1, len(histogram)) if histogram[n]]
    heapq.heapify(waiting)
    volume = sum(-left * count for left, _, _, count in waiting)
    free, spaces = 0, []  # total free tokens; heap of (-space, first sequence, count)
    slots, sequences = [], 0
    while waiting:
        left, length, rank, count = heapq.heappop(waiting)
        left = -left
        space = -spaces[0][0] if spaces else 0
        size = left
        if space < left:
            if volume > free or space < STEP:
                # open new sequences, but no more than the volume asks for
                wanted = max(1, -(-(volume - free) // capacity))
                space, opened = capacity, min(count, wanted)
                heapq.heappush(spaces, (-space, sequences, opened))
                sequences += opened
                free += opened * capacity
            else:
                size = space // STEP * STEP
        _, first, open_count = heapq.heappop(spaces)
        placed = min(count, open_count)
        if placed < open_count:
            heapq.heappush(spaces, (-space, first + placed, open_count - placed))
        if placed < count:
            heapq.heappush(waiting, (-left, length, rank + placed, count - placed))
        slots.append(Slot(length, rank, placed, length - left, size, first, capacity - space))
        if space > size:
            heapq.heappush(spaces, (size - space, first, placed))
        if left > size:
            heapq.heappush(waiting, (size - left, length, rank, placed))
        free -= placed * size
        volume -= placed * size
    return slots, sequences


def _part_crc(before: int, through: int, size: int) -> int:
    """CRC of ``size`` bytes from that of the bytes before them and that of both together."""
    zeros = bytes(size)
    return through ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)


def measure(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: its tokens, the CRC of each full sequence, and running CRCs of its tail every ``STEP`` tokens."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        tokens = encoder(vocabulary_file)
        for batch in batches:
            counts, full, tails = [], [], []
            for value in batch.column(1):
                ids = np.append(tokens.ids(value.as_py() or ""), end_id).astype("<u4")
                whole = len(ids) // capacity * capacity
                counts.append(len(ids))
                full.append([zlib.crc32(ids[a : a + capacity].tobytes()) for a in range(0, whole, capacity)])
                running, crc = [], 0
                for a in range(whole, len(ids), STEP):
                    crc = zlib.crc32(ids[a : a + STEP].tobytes(), crc)
                    running.append(crc)
                tails.append(running)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(full, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))],
                [id_col, "doc_tokens", "full_crcs", "tail_crcs"],
            )

    schema = f"`{id_col}` {kind}, doc_tokens long, full_crcs array<long>, tail_crcs array<long>"
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack whole documents, each closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` (place in the sequence).  Pieces fill a sequence without gaps
    from 0, and every token lies in exactly one piece.

    A NULL or empty text is a document of only the end id.  Repeated rows are
    packed each; ids may be NULL.  An empty table gives no pieces.
    """
    tail, group = F.col("doc_tokens") % capacity, F.pmod(F.hash(id_col), F.lit(GROUPS))
    measured = stored(measure(docs, vocabulary_file, end_id, capacity, id_col, text_col), "packing").select(
        "*", tail.cast("int").alias("_tail"), group.cast("int").alias("_group"), F.size("full_crcs").alias("_full")
    )
    # at most capacity * GROUPS rows, however many documents there are
    sizes = measured.groupBy("_tail", "_group").agg(F.count("*").alias("docs"), F.sum("_full").alias("full"))
    totals = sizes.toPandas()
    docs_in = np.zeros((capacity, GROUPS), dtype=np.int64)
    full_in = np.zeros((capacity, GROUPS), dtype=np.int64)
    docs_in[totals["_tail"], totals["_group"]] = totals["docs"]
    full_in[totals["_tail"], totals["_group"]] = totals["full"]
    slots, sequences = plan_slots(docs_in.sum(axis=1), capacity)

    rank_before = np.cumsum(docs_in, axis=1) - docs_in
    full_before = sequences + (np.cumsum(full_in) - full_in.ravel()).reshape(full_in.shape)
    by_length: dict[int, list[Slot]] = {}
    for slot in sorted(slots, key=lambda s: (s.length, s.start, s.rank)):
        by_length.setdefault(slot.length, []).append(slot)
    plan = docs.sparkSession.sparkContext.broadcast((rank_before, full_before, by_length))

    def pieces_of(tokens, running, length, rank, slots_here):
        """The pieces of one tail, in order."""
        at = 0
        while at < length:
            slot = slots_here(at, rank)
            before = running[at // STEP - 1] if at else 0
            through = running[-(-(at + slot.size) // STEP) - 1]
            yield (tokens - length + at, slot.size, _part_crc(before, through, 4 * slot.size),
                   slot.sequence + rank - slot.rank, slot.offset)
            at += slot.size

    def place(batches):
        ranks, fulls, slots_of = plan.value
        index: dict[tuple[int, int], tuple[list[int], list[Slot]]] = {}
        for length, found in slots_of.items():
            for slot in found:
                starts, here = index.setdefault((length, slot.start), ([], []))
                starts.append(slot.rank)
                here.append(slot)
        for batch in batches:
            rows: list[tuple] = []
            source: list[int] = []
            columns = [batch.column(k).to_pylist() for k in range(1, 8)]
            for k, (tokens, full, running, length, in_group, position, full_position) in enumerate(zip(*columns)):
                first = int(fulls[length, in_group]) + full_position - len(full)
                found = [(n * capacity, capacity, crc, first + n, 0) for n, crc in enumerate(full)]
                if length:
                    rank = int(ranks[length, in_group]) + position - 1

                    def slots_here(at, rank, length=length):
                        starts, here = index[length, at]
                        return here[int(np.searchsorted(starts, rank, side="right")) - 1]

                    found += pieces_of(tokens, running, length, rank, slots_here)
                rows += [(*piece[:3], tokens, *piece[3:]) for piece in found]
                source += [k] * len(found)
            values = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(v, pa.int64()) for v in values)],
                [id_col, *names],
            )

    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    order = Window.partitionBy("_tail", "_group").orderBy(id_col, "doc_tokens", "full_crcs", "tail_crcs")
    running_rows = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = measured.select(
        id_col, "doc_tokens", "full_crcs", "tail_crcs", "_tail", "_group",
        F.row_number().over(order).cast("long").alias("_position"),
        F.sum("_full").over(running_rows).alias("_full_position"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(place, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file(VOCABULARY))
