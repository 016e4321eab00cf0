"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Unit vectors are rotated by a random orthogonal matrix, and the sign of each coordinate is kept as
one bit. From the bits and one number per vector (how well the code points along the vector) the
inner product with a query is estimated without bias, and its error has a bound that holds with
high probability. In every block of vectors, those whose upper bound reaches the best scores found so far
are compared exactly, in double precision, on the original vectors.

The index holds all vectors in blocks, and parts of a bounded number of blocks. A part goes to one task,
which loads it once; all queries then stream past it and send on only their nearest few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.store import stored

BLOCK_BYTES = 1 << 21
QUERY_BYTES = 1 << 17
BOUND = 1.9  # width of the error bound in deviations; few estimates in a hundred exceed it
PAIRS_AT_ONCE = 1 << 16
PART_BLOCKS = 32


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    matrix, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return matrix * np.sign(np.diag(upper))


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and each code's inner product with its vector."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimates(queries: np.ndarray, bits: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every query (rows) with every code (columns), and each code's error bound."""
    size = queries.shape[1]
    turned = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(size)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = turned.astype(np.float32) @ signs.T / (np.sqrt(size) * along).astype(np.float32)
    error = BOUND * np.sqrt(np.maximum(0, 1 - along**2)) / (along * np.sqrt(max(1, size - 1))) + 1e-5
    return estimate, error.astype(np.float32)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            bits: np.ndarray, along: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of one block for each query: query ids, vector ids and cosines.

    The vectors that look nearest are compared first; the ``k``-th best of them is the score that the
    upper bounds of all others have to reach.
    """
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)

    def cosines(query: np.ndarray, vector: np.ndarray) -> np.ndarray:
        found = np.empty(len(query))
        for at in range(0, len(query), PAIRS_AT_ONCE):
            q, v = query[at:at + PAIRS_AT_ONCE], vector[at:at + PAIRS_AT_ONCE]
            found[at:at + PAIRS_AT_ONCE] = (queries[q] * vectors[v]).sum(axis=1) / (query_lengths[q] * lengths[v])
        return found

    estimate, error = estimates(queries, bits, along)
    estimate[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.full(len(queries), -np.inf)
    if len(ids) > 4 * k:
        likely = np.argpartition(-estimate, 4 * k, axis=1)[:, :4 * k]
        scores = cosines(np.repeat(np.arange(len(queries)), 4 * k), likely.ravel()).reshape(likely.shape)
        scores[np.isinf(np.take_along_axis(estimate, likely, axis=1))] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] - 1e-9
    query, vector = np.nonzero((estimate + error >= least[:, None]) & ~np.isinf(estimate))
    cosine = cosines(query, vector)
    order = np.lexsort((ids[vector], -cosine, query))
    query, vector, cosine = query[order], vector[order], cosine[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[first]], ids[vector[first]], cosine[first]


def _blocks(with_codes: bool):
    """Arrow function: (id, vector) rows packed into one row per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(batch["vector"][0]) if len(batch) else 1
            ids, vectors = batch["id"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(-1, size)
            step = max(1, (BLOCK_BYTES if with_codes else QUERY_BYTES) // (8 * size))
            for start in range(0, len(ids), step):
                part = vectors[start:start + step]
                bits, along = codes(part) if with_codes else (np.empty(0), np.empty(0))
                yield pa.RecordBatch.from_pylist([{"ids": ids[start:start + step].tobytes(), "vectors": part.tobytes(),
                                                   "bits": bits.tobytes(), "along": along.tobytes()}])

    return run


def _search(size: int, k: int):
    """Arrow function: nearest few of each query in each part of the index.

    The rows of a part come together, the blocks of its vectors first and then those of the queries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = None, []
        for batch in batches:
            for row, (own, asks) in enumerate(zip(batch["part"].to_pylist(), batch["asks"].to_pylist())):
                if own != part:
                    part, blocks = own, []
                read = lambda name, kind: np.frombuffer(batch[name][row].as_py(), kind)
                ids, vectors = read("ids", np.int64), read("vectors", np.float64).reshape(-1, size)
                if not asks:
                    blocks.append((ids, vectors, read("bits", np.uint8).reshape(-1, (size + 7) // 8), read("along", np.float64)))
                    continue
                if not blocks:  # no vectors were dealt to this part
                    continue
                found = [nearest(ids, vectors, *block, k) for block in blocks]
                query, vector, score = (np.concatenate([x[i] for x in found]) for i in range(3))
                order = np.lexsort((vector, -score, query))
                order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (query, vector, score)], names=["query_id", "vec_id", "score"])

    return run


def search(embeddings: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of every row that meets the condition ``is_query``.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``; fewer than ``k`` rows only when there are
    fewer other vectors. Vectors that are null, empty or all zero, or hold a null or non-finite
    component, take no part, nor do those of another length than most. Rows that repeat a ``vec_id``
    count once. An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = (embeddings.where("vec_id is not null").where(usable).groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.min(vector).alias("vector")))
    rows = stored(rows, "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = rows.where(F.size("vector") == size)
    shape = "ids binary, vectors binary, bits binary, along binary"
    index = stored(rows.mapInArrow(_blocks(True), shape), "vector-index")
    asked = rows.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    asked = stored(asked.mapInArrow(_blocks(False), shape), "vector-queries")
    blocks = max(1, index.count())
    parts = max(min(blocks, 32), -(-blocks // PART_BLOCKS))
    numbered = index.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = (numbered.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
           .repartition(parts, "part").sortWithinPartitions("part", "asks"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(_search(size, k), "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return search(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id % 50 = 0")
