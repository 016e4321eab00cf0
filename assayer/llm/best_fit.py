"""Packing of documents into training sequences by best-fit decreasing.

Documents are tokenized where they are read; only those longer than a sequence are cut. The
pieces are spread over tasks and sorted from longest to shortest. Each task then puts every
piece into the open sequence that it fills best. A segment tree over remaining capacities finds
that sequence in a step count that depends on the sequence length alone, and pieces stream
through, so a task holds only the numbers of its open sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import tokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, row long"


class OpenSequences:
    """Sequences with room left, found by the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)  # open sequences under each node; a leaf is a remaining capacity
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length`` that an open sequence has."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        return node - self.leaves

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its sequence's number and its offset there."""
        room = self._tightest(length)
        if room is None:
            room, number = self.capacity, self.made
            self.made += 1
        else:
            number = self.open[room].pop()
            self._add(room, -1)
        if room > length:
            self.open[room - length].append(number)
            self._add(room - length, 1)
        return number, self.capacity - room


def _pieces(path: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for doc_ids, ids, offsets in tokens.encoded(batches, path, end_id):
            lengths = np.diff(offsets)
            per_doc = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), per_doc)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            start = piece * capacity
            cuts = np.append(offsets[doc] + start, offsets[-1])
            raw = ids.astype("<u4").tobytes()
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(cuts[:-1], cuts[1:])]
            held = (pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(raw)])
                    if with_ids else pa.nulls(len(doc), pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(cuts)),
                 pa.array(crc, pa.int64()), held, pa.array(row + doc)],
                names=[x.split()[0] for x in PIECES.split(", ")])
            row += len(lengths)

    return run


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of every text, ``end_id`` appended, cut into pieces of at most ``capacity``.

    ``row`` numbers the documents of each reading task, so that rows repeating a ``doc_id`` still
    spread evenly. ``ids`` holds little-endian 32-bit ids, or null without ``with_ids``.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_pieces(vocabulary, end_id, capacity, with_ids), PIECES))


def _placed(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([sequences.put(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(task + placed[:, 0]), pa.array(placed[:, 1]), batch["ids"]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    return run


def pack(pieces: DataFrame, tasks: int, capacity: int = 2048) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``.

    Each of the ``tasks`` tasks packs its share on its own and leaves about one sequence partly
    filled. Pieces of equal length are taken by ``doc_id``, so a task run again packs alike.
    """
    spread = F.xxhash64("doc_id", "piece", "row")
    return (pieces.repartition(tasks, spread).sortWithinPartitions(F.desc("length"), "doc_id", "piece", "row")
            .mapInArrow(_placed(capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                           "sequence_id long, offset long, ids binary"))


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, end_id: int = 0, capacity: int = 2048,
                     documents_per_task: int = 25_000, with_ids: bool = True,
                     text_bytes_per_task: int = 64 << 20) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` (place in the sequence, without gaps) and ``ids``. A
    sequence's training input is its pieces' ``ids`` in order of ``offset``.

    The number of packing tasks follows the number of documents or the length of their texts,
    whichever asks for more, so a few very long texts are packed by many tasks too.

    A null or empty text gives one piece holding only ``end_id``. Rows that repeat are packed
    each. A null ``doc_id`` stays null. An empty table gives no pieces.
    """
    count, text_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tasks = max(1, round(count / documents_per_task), -(-text_bytes // text_bytes_per_task))
    pieces = token_pieces(docs, vocabulary or tokens.vocabulary(), end_id, capacity, with_ids)
    return pack(pieces, tasks, capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packed_sequences(spark.read.parquet(f"{base}/documents.parquet"), with_ids=False).drop("ids")
