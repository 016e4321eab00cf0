"""Vectors compressed to short codes, with an equal-average search for the nearest codebook entries.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry of
that position's codebook. Two parts are at least as far apart as their component sums say: the squared
distance is no less than the squared gap between the sums over the dimension. So the entries are sorted
by sum, and the search goes outward from the part's own sum on both sides, until the gap alone exceeds
the best distance found.

All arithmetic is on integers (``SCALE`` steps per unit), so results do not depend on how rows are
spread over tasks. Codebooks have a fixed size and are refined in passes over all vectors; only sums
and counts per entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.store import stored
from assayer.operators.relational import split_hot_join

SCALE = 4096
ROWS_AT_ONCE = 1 << 14


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry of ``book`` nearest to each part; ties to the lower number."""
    size, far = parts.shape[1], np.iinfo(np.int64).max
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[by_sum], parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, number = np.full(len(parts), far), np.full(len(parts), len(book))
    searching = np.arange(len(parts))
    while len(searching):
        up, down, at = above[searching], below[searching], own[searching]
        gap_up = np.where(up < len(book), sums[np.minimum(up, len(book) - 1)] - at, far)
        gap_down = np.where(down >= 0, at - sums[np.maximum(down, 0)], far)
        upward = gap_up <= gap_down
        gap = np.where(upward, gap_up, gap_down)
        # Only a strictly larger gap ends the search: behind an equal one there may be a tie.
        left = gap < far
        left[left] = -(-gap[left] ** 2 // size) <= best[searching[left]]
        searching, upward = searching[left], upward[left]
        entry = by_sum[np.where(upward, up[left], down[left])]
        distance = ((parts[searching] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[searching]) | (distance == best[searching]) & (entry < number[searching])
        best[searching[better]], number[searching[better]] = distance[better], entry[better]
        above[searching[upward]] += 1
        below[searching[~upward]] -= 1
    return number, best


def _vectors(column: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Vectors as arrays of (row, part, component), some thousand rows at a time."""
    size = len(column[0]) if len(column) else parts
    values = column.flatten().to_numpy().astype(np.int64).reshape(len(column), parts, size // parts)
    if len(values) and np.abs(values).max() > (1 << 30) // (size // parts):
        raise ValueError("a component is too large: squared distances would not fit 64 bits")
    for start in range(0, len(values), ROWS_AT_ONCE):
        yield values[start:start + ROWS_AT_ONCE]


def _sums(books: np.ndarray):
    """Arrow function: count and component sums of the parts nearest to each entry, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for values in _vectors(batch["vector"], len(books)):
                for part, book in enumerate(books):
                    number, _ = nearest_entries(values[:, part], book)
                    counts[part] += np.bincount(number, minlength=len(book))
                    np.add.at(totals[part], number, values[:, part])
        part, entry, component = (x.ravel() for x in np.indices(books.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, component, counts[part, entry], totals.ravel())],
                                         names=["part", "entry", "component", "n", "total"])

    return run


def fitted_books(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of integer vectors (``id``, ``vector``), as an array of (part, entry, component).

    They start as the parts of the ``entries`` vectors with the smallest ids. Every round replaces each
    entry by the mean (rounded down) of the parts nearest to it; an entry without parts stays.
    """
    first = [row["vector"] for row in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        found = (rows.select("vector").mapInArrow(_sums(books), "part long, entry long, component long, n long, total long")
                 .groupBy("part", "entry", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        for part, entry, component, n, total in found.where("n > 0").collect():
            books[part, entry, component] = int(total) // n
    return books


def _encoded(books: np.ndarray):
    """Arrow function: code and total squared distance of every vector; other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for values in _vectors(batch["vector"], len(books)):
                found = [nearest_entries(values[:, part], book) for part, book in enumerate(books)]
                numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
                codes += [row.tobytes().hex() for row in numbers]
                errors.append(sum(error for _, error in found))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["group"], pa.array(codes, pa.string()),
                                              pa.array(np.concatenate(errors) if errors else [], pa.int64())],
                                             names=["vec_id", "group", "code", "error"])

    return run


def compressed(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns. Returns ``vec_id``, ``code`` (two
    hexadecimal digits per part), ``error`` (squared distance to the codebook entries, in steps of
    1 / ``SCALE``) and ``label_error``, the errors of all vectors with the same label together.

    Components are rounded down to steps of 1 / ``SCALE``. Vectors that are null or hold a null or
    non-finite component are left out, as are those of another length than most; that length must
    be a multiple of ``parts``. Null labels are one label. Repeated rows all count and get a row each. With
    fewer vectors than ``entries`` the codebooks are shorter. An empty table gives an empty result. A
    component of many thousands, whose squared distances would not fit 64 bits, stops the job.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits hold at most 256 entries")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    rows = stored(embeddings.where(usable).select("vec_id", F.col("vec_id").alias("id"), group.alias("group"),
                                                  F.transform(vector, lambda x: F.floor(x * SCALE)).alias("vector")), "integer-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes and sizes["size"] % parts:
        raise ValueError(f"vectors of {sizes['size']} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else parts))
    books = fitted_books(rows.select("id", "vector"), parts, entries, rounds)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    coded = stored(rows.select("vec_id", "group", "vector").mapInArrow(_encoded(books), f"vec_id {kind}, group string, code string, error long"), "vector-codes")
    totals = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return split_hot_join(coded, totals, "group", spread="vec_id").select("vec_id", "code", "error", "label_error"), books


def coded_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Codes and errors of all vectors, with a digest of the codebooks."""
    found, books = compressed(spark.read.parquet(f"{base}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.withColumn("codebooks_sha256", F.lit(digest))
