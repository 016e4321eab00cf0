"""Token-id files stored as shuffled byte or bit planes.

A file holds the ids of many documents, one after another, in chunks of a fixed number of ids.
In each chunk the ids are transposed into planes: all lowest bytes (or bits), then all second
lowest, and so on. High planes are nearly constant, so every plane is compressed on its own with
zstandard. Layout, all numbers little-endian:

    "TOKPLANE"                  8 bytes
    chunks                      the compressed planes, lowest first
    index                       zstandard frame, see below
    index length, "TOKPLANE"    8 + 8 bytes

The index is JSON: plane kind, ids per chunk, and for each chunk its offset and the compressed
size of each plane; after it follow the documents' ids and token counts as 64-bit integers. A
reader can fetch any chunk on its own.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import tokens
from assayer.llm.store import filesystem, new_folder, stored

MAGIC = b"TOKPLANE"
CHUNK_IDS = 1 << 16
MANIFEST = "shard int, file string, documents long, ids long"


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The planes of one chunk: 4 of bytes or 32 of bits."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        return [plane.tobytes() for plane in raw.T]
    return [np.packbits(plane).tobytes() for plane in np.unpackbits(raw, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], count: int, kind: str) -> np.ndarray:
    """The ids of one chunk, from the planes that ``to_planes`` gave."""
    rows = [np.frombuffer(plane, np.uint8) for plane in planes]
    if kind == "bit":
        bits = np.stack([np.unpackbits(row, count=count) for row in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.ascontiguousarray(np.stack(rows, axis=1)).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes documents' ids to one open file, chunk by chunk."""

    def __init__(self, out: BinaryIO, kind: str = "byte", chunk_ids: int = CHUNK_IDS) -> None:
        self.out, self.kind, self.chunk_ids = out, kind, chunk_ids
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.waiting = np.empty(0, np.uint32)
        self.chunks: list[list] = []
        self.doc_ids: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.at = out.write(MAGIC)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.counts.append(counts)
        ids = np.concatenate([self.waiting, ids])
        whole = len(ids) // self.chunk_ids * self.chunk_ids
        for start in range(0, whole, self.chunk_ids):
            self._chunk(ids[start:start + self.chunk_ids])
        self.waiting = ids[whole:]

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self.compress(plane) for plane in to_planes(ids, self.kind)]
        self.chunks.append([self.at, [len(plane) for plane in planes]])
        self.at += self.out.write(b"".join(planes))

    def close(self) -> tuple[int, int]:
        """Write the rest and the index; returns the numbers of documents and ids."""
        n_last = len(self.waiting)
        n_ids = len(self.chunks) * self.chunk_ids + n_last
        if n_last:
            self._chunk(self.waiting)
        doc_ids = np.concatenate([np.empty(0, np.int64), *self.doc_ids]).astype("<i8")
        counts = np.concatenate([np.empty(0, np.int64), *self.counts]).astype("<i8")
        head = json.dumps({"planes": self.kind, "chunk_ids": self.chunk_ids, "ids": n_ids,
                           "documents": len(doc_ids), "chunks": self.chunks}).encode()
        index = self.compress(struct.pack("<Q", len(head)) + head + doc_ids.tobytes() + counts.tobytes())
        self.out.write(index + struct.pack("<Q", len(index)) + MAGIC)
        return len(doc_ids), n_ids


class PlaneReader:
    """Reads the index of a file, and its chunks on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        size = file.size()
        tail = file.read_at(16, size - 16)
        if file.read_at(8, 0) != MAGIC or tail[8:] != MAGIC:
            raise ValueError("not a whole token-plane file")
        length, = struct.unpack("<Q", tail[:8])
        self.decompress = zstandard.ZstdDecompressor().decompress
        index = self.decompress(file.read_at(length, size - 16 - length))
        n_head, = struct.unpack("<Q", index[:8])
        self.head = json.loads(index[8:8 + n_head])
        numbers = np.frombuffer(index, "<i8", offset=8 + n_head)
        self.doc_ids, self.counts = numbers[:self.head["documents"]], numbers[self.head["documents"]:]

    def chunk(self, number: int) -> np.ndarray:
        at, sizes = self.head["chunks"][number]
        count = min(self.head["chunk_ids"], self.head["ids"] - number * self.head["chunk_ids"])
        raw, planes = self.file.read_at(sum(sizes), at), []
        for size in sizes:
            planes.append(self.decompress(raw[:size]))
            raw = raw[size:]
        return from_planes(planes, count, self.head["planes"])

    def documents(self) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Every document's id and token count, with its ids in parts that follow the chunks."""
        number, chunk = -1, np.empty(0, np.uint32)
        for doc_id, count in zip(self.doc_ids.tolist(), self.counts.tolist()):
            parts = []
            while count:
                if not len(chunk):
                    number += 1
                    chunk = self.chunk(number)
                parts.append(chunk[:count])
                chunk = chunk[count:]
                count -= len(parts[-1])
            yield doc_id, parts


def _write(folder: str, vocabulary: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = tokens.encoded(batches, vocabulary, end_id)
        first = next(rows, None)
        if first is None:
            return
        store, path = filesystem(folder)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.tok"  # a task run twice never writes to the same file
        with store.open_output_stream(f"{path}/{name}") as out:
            writer = PlaneWriter(out, kind)
            while first is not None:
                doc_ids, ids, offsets = first
                writer.add(doc_ids.to_numpy(zero_copy_only=False), np.diff(offsets), ids)
                first = next(rows, None)
            documents, n_ids = writer.close()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "documents": documents, "ids": n_ids}],
                                         schema=pa.schema([("shard", pa.int32()), ("file", pa.string()),
                                                           ("documents", pa.int64()), ("ids", pa.int64())]))

    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, kind: str = "byte") -> DataFrame:
    """Tokenize all texts and write them in ascending ``doc_id`` order; returns the list of files.

    Each task writes one file and names it in its row of the list. Only listed files count: one
    left behind by a task that was lost half-way is never read. ``doc_id`` must not be null.
    """
    store, path = filesystem(folder)
    store.create_dir(path)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(_write(folder, vocabulary, end_id, kind), MANIFEST), "token-files")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    reader = PlaneReader(file)
                    sums = []
                    for _, parts in reader.documents():
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(part.tobytes(), crc)
                        sums.append(crc)
                    starts = row["start"] + np.cumsum(reader.counts) - reader.counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids), pa.array(starts), pa.array(reader.counts), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Position, length and checksum of every document, from the files of ``write_token_files``.

    The list of files has one row per writing task, so its running total is a small job.
    """
    listed = files.orderBy("shard").collect()
    starts = np.cumsum([0] + [row["ids"] for row in listed]).tolist()
    places = [(row["shard"], row["file"], start) for row, start in zip(listed, starts)]
    places = files.sparkSession.createDataFrame(places, "shard int, file string, start long")
    return (places.repartitionByRange(max(1, len(listed)), "shard")
            .mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token-id files, read them back, and list what they hold per document.

    A null or empty text holds only the end mark. Rows that repeat a ``doc_id`` follow each other
    in order of their texts.
    """
    folder = new_folder(spark, "token-planes")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, tokens.vocabulary(), end_id=2), folder)
