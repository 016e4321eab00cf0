"""WARC archives compressed with zstandard, one frame per record and a shared dictionary.

Pages are much alike, so a dictionary trained on some of them makes small frames small. It is
stored once per file, in a skippable frame before the records. Pages with equal content are
stored once: the others become revisit records that name the first.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.store import filesystem, new_folder, sampled, stored
from assayer.operators.relational import split_hot_join

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
READ_BYTES = 1 << 18
LEAST_SHARED = 1000
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def trained_dictionary(pages: DataFrame, text: str = "html", about_pages: int = 1000, size: int = 1 << 16) -> bytes:
    """A dictionary from about ``about_pages`` pages under 100,000 characters; empty if they are too few."""
    short = sampled(pages, "page_id", about_pages).where(F.length(text).between(1, 100_000)).select(text).limit(2 * about_pages)
    samples = [row[0].encode() for row in short.collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # the samples hold too little to learn from
        return b""


def record(page_id: int, url: str | None, digest: str, length: int, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one per zstandard frame, decoded with the archive's dictionary."""
    head = file.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        raw = file.read(struct.unpack("<I", head[4:])[0])
        if raw[:4] == ZSTD_FRAME:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, head = zstandard.ZstdCompressionDict(raw), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    left = head
    while left := left or file.read(READ_BYTES):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not left and not (left := file.read(READ_BYTES)):
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(left))
            left = frame.unused_data
        yield b"".join(parts)


def _fields(raw: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in raw.decode().split("\r\n")[1:])}


def parsed(raw: bytes) -> tuple[int, int, str, str, int | None]:
    """Page, payload length, digest, type and reference of a record, after checking all of them."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    if not head.startswith(b"WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("record is malformed or its length is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    page = int(fields["warc-record-id"].removeprefix("<urn:page:").rstrip(">"))
    if fields["warc-type"] == "revisit":
        return page, size, digest, "revisit", int(fields["warc-refers-to"].removeprefix("<urn:page:").rstrip(">"))
    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page} does not match its length or digest")
    return page, size, digest, fields["warc-type"], None


def _write(folder: str, dictionary: bytes, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, path = filesystem(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"  # a task run twice never writes to the same file
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=6, dict_data=known).compress
        count = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            row = first
            while row is not None:
                out.write(compress(record(row["page_id"], row["url"], row["digest"], row["length"], row["payload"] or b"", row["refers_to"], date)))
                count += 1
                row = next(rows, None)
        yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) and return the list of files.

    Among pages with equal content of at least ``LEAST_SHARED`` bytes the one with the largest
    ``page_id`` holds it, and the others refer to it. Only listed files count; one left behind by a
    lost task is never read.
    """
    store, path = filesystem(folder)
    store.create_dir(path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("length"))
    shared = stored(rows.where(F.col("length") >= LEAST_SHARED).groupBy(F.col("digest").alias("content"))
                    .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"), "archive-shared")
    total = shared.agg(F.sum("n")).first()[0] or 0
    hot = [row["content"] for row in shared.where(F.col("n") > max(1, total // 100)).select("content").collect()]
    # Short pages refer to none. Keys of their own spread them, and pages with very many copies are split.
    content = F.when(F.col("length") >= LEAST_SHARED, F.col("digest")).otherwise(F.concat(F.lit("short "), F.xxhash64("page_id").cast("string")))
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    rows = (split_hot_join(rows.withColumn("content", content), shared.drop("n"), "content", "left", spread="page_id", hot=hot)
            .withColumn("refers_to", refers_to).drop("holder", "content")
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))
    return stored(rows.mapInArrow(_write(folder, trained_dictionary(pages), date), "file string, records long"), "archive-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read, check and list all records of the archives that ``write_archives`` listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{path}/{row['file']}") as file:
                    found = [parsed(raw) for raw in frames(file)]
                if len(found) != row["records"]:
                    raise ValueError(f"{row['file']} has {len(found)} records, not {row['records']}")
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=names)

    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(run, RECORDS)


def archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Archive all crawled pages, read the archives back, and list what they hold per page.

    A null page is stored as an empty one. Rows that repeat a ``page_id`` get a record each.
    """
    folder = new_folder(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{base}/pages.parquet"), folder), folder)
