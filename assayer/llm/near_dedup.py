"""Near-duplicate documents by a Hamming join of MinHash signatures.

Every document's set of word shingles becomes a signature of 16-bit MinHash symbols, cut
into chunks of six. Two signatures that differ in fewer than ``2 * chunks`` symbols agree on
at least one chunk but for one symbol (pigeonhole), so each chunk is looked up six times, each
time leaving out another symbol: all pairs within that distance meet under some key. The
number of chunks follows from the similarity asked for, so that a pair just at the limit
exceeds the distance with a probability below ``miss_rate``.

Documents that meet are then compared on their full shingle sets. Within a key this is a
search from document to document that leaves out those already reached, so a dense group of
thousands of near copies takes few comparisons and gives one link per document. Keys with the
same members are compared once. The members of a key with more shingles than fit one task are dealt
over blocks, and each block meets a few representatives of the key first. Members linked to the same
representative need no further comparison with each other, so only the others go to every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import words
from assayer.llm.components import connected_components
from assayer.llm.store import stored
from assayer.operators.relational import split_hot_join

CHUNK = 6
SLICE_BYTES = 4 << 20
FILTER_BITS = 1 << 27


def chunks_for(percent: int, miss_rate: float = 1e-5) -> int:
    """Chunks needed to miss a pair of ``percent`` similarity with at most ``miss_rate``."""
    p = percent / 100
    two_errors = 1 - p**CHUNK - CHUNK * p**(CHUNK - 1) * (1 - p)
    return max(2, math.ceil(math.log(miss_rate) / math.log(max(two_errors, 1e-9))))


def signatures(hashes: np.ndarray, offsets: np.ndarray, symbols: int) -> np.ndarray:
    """16-bit MinHash symbols of each text's shingles; a text without shingles has zeros."""
    found = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, symbols), np.uint16)
    factors = words.mixed(np.arange(1, 2 * symbols + 1, dtype=np.uint64))
    for k in range(symbols if len(found) else 0):
        order = (hashes ^ factors[2 * k]) * (factors[2 * k + 1] | np.uint64(1))
        out[found, k] = words.mixed(np.minimum.reduceat(order, offsets[found])) >> np.uint64(48)
    return out


def _keys(signs: np.ndarray) -> np.ndarray:
    """A 64-bit key for every chunk and left-out symbol of every signature."""
    texts, symbols = signs.shape
    factors = words.mixed(np.arange(1, symbols + 1, dtype=np.uint64)) | np.uint64(1)
    parts = (signs.astype(np.uint64) + np.uint64(1)) * factors
    parts = parts.reshape(texts, symbols // CHUNK, CHUNK)
    kept = parts.sum(axis=2, keepdims=True) - parts
    return words.mixed(kept.reshape(texts, symbols) ^ factors)


def _describe(width: int, symbols: int):
    """Arrow function: id, set size, 128-bit fingerprint of the set and lookup keys per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words.filled(batch.column(1))
            for part in words.slices(texts, SLICE_BYTES):
                hashes, offsets = words.shingle_hashes(texts[part], width)
                sizes, prints = [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    members = np.unique(hashes[a:b])
                    sizes.append(len(members))
                    prints.append((int(members.sum()), int(words.mixed(members).sum())))
                prints = np.array(prints, np.uint64).view(np.int64)
                keys = _keys(signatures(hashes, offsets, symbols)).view(np.int64)
                ends = pa.array(np.arange(len(keys) + 1) * symbols, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes, pa.int64()), pa.array(prints[:, 0]),
                     pa.array(prints[:, 1]), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                    names=["id", "n_shingles", "print_a", "print_b", "keys"])

    return run


def _sets(width: int):
    """Arrow function: id and sorted distinct 64-bit shingle hashes per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words.filled(batch.column(1))
            for part in words.slices(texts, SLICE_BYTES):
                hashes, offsets = words.shingle_hashes(texts[part], width)
                packed = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(packed, pa.binary())],
                                                 names=["id", "shingles"])

    return run


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """One link from each document to the smallest one of those it reaches through similar sets.

    Each document reached is compared with all those not yet reached, in one vector step.
    """
    order = np.argsort(ids, kind="stable")
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marked = np.zeros(flat.max() + 1, np.int64)
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.cumsum(sizes) - sizes
    members = [flat[a:a + n] for a, n in zip(starts, sizes)]
    left, links = np.arange(len(order)), []
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        rest = np.concatenate([members[i] for i in left])
        while queue and len(left):
            now = queue.pop()
            marked[members[now]] = 1
            edges = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(marked[rest], edges)
            marked[members[now]] = 0
            near = 100 * shared >= percent * (sizes[left] + sizes[now] - shared)
            if near.any():
                links += [(int(ids[order[i]]), int(ids[order[root]])) for i in left[near]]
                queue += left[near].tolist()
                rest = rest[np.repeat(~near, sizes[left])]
                left = left[~near]
    return links


def _links_of(group: pa.Table, percent: int) -> list[tuple[int, int]]:
    return links_within(group["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()], percent)


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        links = _links_of(group, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _meet_heads(percent: int):
    """Arrow function: for each member of a block its smallest link and the first representative it reaches, else -1."""

    def run(group: pa.Table) -> pa.Table:
        ids, heads = group["id"].to_pylist(), group["head"].to_pylist()
        lowest = dict(_links_of(group, percent))
        reached: dict[int, int] = {}
        for id_, head in zip(ids, heads):
            if head >= 0:
                root = lowest.get(id_, id_)
                reached[root] = min(head, reached.get(root, head))
        own = [row for row, head in enumerate(heads) if head < 0]
        roots = [lowest.get(ids[row], ids[row]) for row in own]
        return pa.table({"key": group["key"].take(pa.array(own, pa.int64())), "id": pa.array([ids[row] for row in own], pa.int64()),
                         "root": pa.array(roots, pa.int64()), "head": pa.array([reached.get(root, -1) for root in roots], pa.int32())})

    return run


def _dealt(key: str, blocks: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), blocks).cast("int")


def divided(large: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links found through representatives, and the groups that are still to be compared.

    ``large`` has a row for each member (``id``) of a ``key`` that takes more than one block (``blocks``). Groups
    are rows of ``id``, ``key``, ``block_a`` and ``block_b``. Members that reach the representative which
    most of the key reach are in one group per chunk of the others, and the others in every group.
    """
    ranked = F.xxhash64("id")
    heads = (large.groupBy("key", "blocks").agg(F.array_distinct(F.array(
        F.min("id"), F.max("id"), F.min_by("id", ranked), F.max_by("id", ranked))).alias("ids"))
        .select("key", F.posexplode("ids").alias("head", "id"), "blocks")
        .select("id", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "head"))
    own = large.select("id", "key", _dealt("id", "blocks", 0).alias("block"), F.lit(-1).alias("head"))
    met = stored(own.union(heads).join(sets, "id").groupBy("key", "block").applyInArrow(_meet_heads(percent), "key long, id long, root long, head int"),
                 "near-heads")
    most = F.max_by(F.when(F.col("head") >= 0, F.col("head")), F.when(F.col("head") >= 0, F.col("n")))
    main = (met.groupBy("key", "head").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.coalesce(most, F.lit(0)).alias("main"), F.sum("n").alias("n"), F.coalesce(F.max(F.when(F.col("head") >= 0, F.col("n"))), F.lit(0)).alias("settled"))
            .join(large.select("key", "blocks").distinct(), "key")
            .select("key", "main", "blocks", F.ceil(F.col("blocks") * (F.col("n") - F.col("settled")) / F.col("n")).cast("int").alias("chunks"))
            .where("chunks > 0"))
    rows = (split_hot_join(met, main, "key", spread="id").withColumn("block", _dealt("id", "blocks", 0))
            .withColumn("chunk", _dealt("id", "chunks", 1)))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda a, b: F.struct(a.alias("block_a"), b.alias("block_b"))
    with_others = F.filter(F.transform(upto("chunks"), lambda c: place(-1 - F.least("chunk", c), F.greatest("chunk", c))),
                           lambda p: p["block_a"] + p["block_b"] != -1)
    places = F.when(F.col("head") == F.col("main"), F.transform(upto("chunks"), lambda c: place(F.col("block"), c))).otherwise(
        F.concat(F.transform(upto("blocks"), lambda b: place(b, F.col("chunk"))), with_others))
    return (met.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")),
            rows.select("id", "key", F.explode(places).alias("place")).select("id", "key", "place.*"))


def _marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``likely``: false only where ``key`` is not in ``wanted`` (column ``id``).

    The wanted ids set bits of a bitmap of fixed size (``FILTER_BITS``, 16 MB at most), which every
    task gets, so most rows are told apart without a shuffle. A few unwanted ones are marked too.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bitmap = (wanted.groupBy(F.bitmap_bucket_number(slot).alias("of_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("of_bits")))
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("of_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("of_bucket"), "left")
            .withColumn("likely", likely).drop("of_bucket", "of_bits"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    task_shingles: int = 2_000_000) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    Reads the columns ``doc_id`` and ``text`` and ignores all others. Two documents are
    linked when their shingle sets share at least ``percent`` percent of their union; A-Z and
    a-z count as equal. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable over links) and ``kept`` (true for that
    smallest document).

    Null, empty and blank texts have no shingles and stay alone; a text shorter than a shingle
    counts as one shingle. Rows that repeat a ``doc_id`` are one document and get the same
    component if their texts agree. Rows with a null ``doc_id`` are kept, alone. An empty table
    gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    symbols = CHUNK * chunks_for(percent)
    described = stored(source.mapInArrow(
        _describe(shingle_words, symbols),
        "id long, n_shingles long, print_a long, print_b long, keys array<long>"), "near-signatures")
    # Documents with equal sets form a class, and its smallest document stands for it.
    same = ["n_shingles", "print_a", "print_b"]
    classes = (described.where("n_shingles > 0 and id is not null").groupBy(*same)
               .agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")))
    classes = stored(classes, "near-classes")
    # Keys are summed up first; of those with the same members one is kept, and only its members are looked up.
    keyed = classes.select("id", "n_shingles", F.explode("keys").alias("key"))
    met = (keyed.groupBy("key").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
                                    F.bit_xor(F.xxhash64("id")).alias("who"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("who_too"))
           .where("members > 1"))
    chosen = stored(met.groupBy("members", "shingles", "who", "who_too").agg(F.min("key").alias("key")), "near-keys")
    total = chosen.agg(F.sum("members")).first()[0] or 0
    hot = [row["key"] for row in chosen.where(F.col("members") > max(1, total // 100)).select("key").collect()]
    likely = _marked(keyed.select("id", "key"), "key", chosen.select(F.col("key").alias("id"))).where("likely")
    members = (split_hot_join(likely.select("id", "key"), chosen.select("key", "shingles"), "key", spread="id", hot=hot)
               .select("id", "key", F.ceil(F.col("shingles") / task_shingles).cast("int").alias("blocks")))
    members = stored(members, "near-members")
    wanted = members.select("id").distinct()
    sets = (_marked(source, "id", wanted).where("likely").select("id", "text").mapInArrow(_sets(shingle_words), "id long, shingles binary")
            .join(wanted, "id", "left_semi").groupBy("id").agg(F.min("shingles").alias("shingles")))
    groups = members.where("blocks = 1").select("id", "key", F.lit(0).alias("block_a"), F.lit(0).alias("block_b"))
    large, found = members.where("blocks > 1"), None
    if not large.isEmpty():
        sets = stored(sets, "near-sets")
        found, more = divided(large, sets, percent)
        groups = groups.union(more)
    links = (groups.join(sets, "id").groupBy("key", "block_a", "block_b")
             .applyInArrow(_compare(percent), "a long, b long"))
    links = links.union(found) if found is not None else links
    joined = connected_components(links)
    class_of = (classes.join(joined, F.col("id") == F.col("node"), "left")
                .select(*same, F.coalesce("component", "id").alias("found")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return (described.select("id", *same).join(class_of, same, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    (component.eqNullSafe(F.col("id"))).alias("kept")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that nearly repeat a document with a smaller ``doc_id``."""
    found = near_duplicates(docs)
    copies = stored(found.where("not kept").select(F.col("doc_id").alias("id")).distinct(), "near-copies")
    rows = _marked(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("of")), "of", copies)
    checked = (rows.where("likely").join(copies.withColumn("is_copy", F.lit(True)), F.col("of") == F.col("id"), "left")
               .where("is_copy is null"))
    return rows.where("not likely").select("row.*").union(checked.select("row.*"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), shingle_words=3, percent=85)
