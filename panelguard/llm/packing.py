"""Best-fit-decreasing packing of documents into training sequences of fixed length.

Lengths are small whole numbers, so a corpus of any size has few distinct ones.
The bins are therefore filled from a histogram of lengths: the driver decides how
many sequences of each make-up there are, and every document finds its place by its
rank among the documents of its length. The result is that of packing all documents
in one list, while no task and no driver ever holds that list.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelguard.llm.tables import read, written
from panelguard.llm.tokens import encoder, tokenizer_definition

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Pieces whose ranks one task counts.
CHUNK_PIECES = 200_000


class Capacities:
    """A segment tree over remaining capacities that finds the tightest open bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)

    def add(self, room: int, bins: int) -> None:
        """Count ``bins`` more bins (or fewer, if negative) with this much room."""
        node = room + self._leaves
        while node:
            self._open[node] += bins
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of an open bin that takes ``length``, or None."""
        node = length + self._leaves
        if self._open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._open[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._open[2 * node])
                return node - self._leaves
            node //= 2
        return None


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack counts[length] items of each length into bins by best-fit decreasing.

    Bins of equal make-up are handled together, so the work depends on the
    number of distinct lengths and not on the number of items. Returns slots
    (length, first_rank, items, first_bin, offset): the items of that length with
    the ranks from first_rank on lie at ``offset`` in the bins from first_bin on,
    one in each.
    """
    tree, slots, bins = Capacities(capacity), [], 0
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            open_bins[room].append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, bins, max(1, left // (capacity // length))
                bins += n
            else:
                first, n = open_bins[room].pop()
                tree.add(room, -n)
            # The tightest bin stays the tightest until it takes no more, so bins are filled one after the other.
            each = min(room // length, left)
            filled = min(n, left // each)
            for layer in range(each):
                slots.append((length, rank, filled, first, capacity - room + layer * length))
                rank += filled
            left -= filled * each
            leave(room - each * length, first, filled)
            leave(room, first + filled, n - filled)
    return slots


def _pieces(definition: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for run in encoder(definition).encode(batch.column(1)):
                for r, (low, high) in enumerate(zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist())):
                    ids = np.append(run.ids[low:high], np.uint32(END_OF_TEXT)).astype("<u4")
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(run.first_row + r)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and an end-of-text id; null and
    empty texts are that id alone. A longer one is cut into full pieces behind a
    first piece with the rest. Returns one row per piece: doc_id, piece, start
    (ids before it), length, ids_crc32, sequence_id and offset. Rows that repeat a
    doc_id are packed each; other columns are ignored.
    """
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _pieces(definition, capacity), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    chunks = max(1, -(-pieces.count() // CHUNK_PIECES))
    pieces = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(chunks)))

    # Ranks among the pieces of one length: those of earlier chunks, then those before it in its own.
    sizes = written(pieces.groupBy("length", "chunk").agg(F.count("*").alias("n")), "lengths")
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("chunk")) - F.col("n")).drop("n")
    own = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("own", own).join(before, ["length", "chunk"]).withColumn("rank", F.col("own") + F.col("before"))

    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # One row per slot: their number depends on the distinct lengths, at most ``capacity``, alone.
    slots = F.broadcast(docs.sparkSession.createDataFrame(
        plan_bins(counts, capacity), "length bigint, first bigint, items bigint, bin bigint, offset bigint"))
    return ranked.join(slots, "length").where("rank >= first and rank < first + items").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("bin") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_definition())
