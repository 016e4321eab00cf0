"""What each of several document filters removes, in every order in which they could run.

Each document gets a bit per filter that it fails. Four filters look at the text alone. The fifth asks
whether an earlier document has the same text: a left-semi join on a hash, the exact text and a smaller
``doc_id``. Documents are then counted by part and combination of bits, and all orders are worked out
from these counts, so the number of orders costs no pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import words
from assayer.llm.store import stored

FILTERS = "ABCDE"
SHORT, MONOTONOUS, CAPITALS, SYMBOLS, REPEATED = (1 << k for k in range(5))
LEAST_WORDS = 200
SALTS = 64

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def text_failures(data: bytes) -> int:
    """Bits of the filters that a text (in UTF-8) fails by itself.

    ``A``: under 200 words. ``B``: fewer distinct words than half of all. ``C``: more than 2 percent of the
    characters are A-Z. ``D``: holds one of ``#$%&*|``.
    """
    n_words, distinct = 0, set()
    for a, b in words.chunks(data):
        found = data[a:b].split()
        n_words += len(found)
        distinct.update(found)
    characters = len(data) - int(((np.frombuffer(data, np.uint8) & 0xC0) == 0x80).sum())
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (SHORT * (n_words < LEAST_WORDS) | MONOTONOUS * (100 * len(distinct) < 50 * n_words)
            | CAPITALS * (100 * capitals > 2 * characters) | SYMBOLS * (len(data.translate(None, _SYMBOLS)) < len(data)))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_failures(text.as_buffer().to_pybytes()) for text in words.filled(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int32())], names=["id", "part", "failed"])


def repeated_ids(docs: DataFrame) -> DataFrame:
    """``id`` of every document (``id``, ``text``) whose whole text a document with a smaller id has.

    Only texts whose hash occurs more than once are compared, each with the first document of its text.
    Texts with very many copies are spread over tasks.
    """
    hashed = docs.select("id", F.xxhash64("text").alias("hash"), "text")
    common = stored(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated-hashes")
    total = common.agg(F.sum("n")).first()[0] or 0
    hot = [row["hash"] for row in common.where(F.col("n") > max(1, total // 100)).select("hash").collect()]
    is_hot = F.col("hash").isin(hot) if hot else F.lit(False)
    copies = hashed.join(common.select("hash"), "hash", "left_semi")
    first = (copies.groupBy("hash", "text").agg(F.min("id").alias("first"))
             .withColumn("salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))))
    salted = copies.withColumn("salt", F.when(is_hot, F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).otherwise(0)).alias("own")
    first = first.alias("earlier")
    return salted.join(first, (F.col("own.hash") == F.col("earlier.hash")) & (F.col("own.salt") == F.col("earlier.salt"))
                       & (F.col("own.text") == F.col("earlier.text")) & (F.col("first") < F.col("id")), "left_semi").select("id")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and ``failed`` (bits of the filters they fail).

    Returns the counts ``documents``, ``good`` (labelled ``quality`` 1) and ``toxic``.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                         F.coalesce("text", F.lit("")).alias("text"))
    alone = source.select("id", "part", "text").mapInArrow(_failures, "id long, part string, failed int")
    repeated = repeated_ids(source.select("id", "text")).select("id", F.lit(None).cast("string"), F.lit(REPEATED))
    judged = labels.select(F.col("doc_id").cast("long").alias("id"), F.lit(None).cast("string"), F.lit(0),
                           (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    unknown = [F.lit(None).cast("boolean").alias(name) for name in ("good", "toxic")]
    per_document = (alone.union(repeated).select("*", *unknown).union(judged).where("id is not null").groupBy("id")
                    .agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    return (per_document.where("part is not null").groupBy("part", "failed")
            .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters with each of its steps: order, step, bit of its filter, bits before it."""
    return [("".join(FILTERS[k] for k in order), step + 1, 1 << order[step], sum(1 << k for k in order[:step]))
            for order in permutations(range(len(FILTERS))) for step in range(len(FILTERS))]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the filters A to E (see ``text_failures``; E: an earlier document has the same text).

    Reads ``doc_id``, ``text`` and ``source`` of the documents and ``doc_id``, ``quality`` and ``toxic`` of the
    labels; ignores other columns. One row per ``part`` (source; null and empty are one part),
    ``filter_order`` and ``step``, with counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but were gone before), ``unique_fails`` (fail its filter only),
    ``good_lost`` and ``toxic_lost`` (removed by it and so labelled) and ``shapley`` (what its filter removes,
    summed over all orders).

    Null texts count as empty. Rows that repeat a ``doc_id`` are one document, which fails what any of them
    fails; rows without one are left out. Repeated labels count once, and documents without a label are
    neither good nor toxic. An empty table gives an empty result.
    """
    counted = stored(combinations(docs, labels), "filter-combinations")
    spark = docs.sparkSession
    places = sorted({(bit, before) for _, _, bit, before in _steps()})
    orders = len(FILTERS) - 1
    place = F.inline(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before"),
                                        F.lit(math.factorial(before.bit_count()) * math.factorial(orders - before.bit_count())).alias("orders"))
                               for bit, before in places]))
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition, column="documents": F.sum(F.when(condition, F.col(column)).otherwise(0))
    by_place = counted.select("*", place).groupBy("part", "bit", "before", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    by_place = stored(by_place, "filter-places")
    shares = by_place.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = spark.createDataFrame(_steps(), "filter_order string, step int, bit int, before int")
    return by_place.join(shares, ["part", "bit"]).join(F.broadcast(steps), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audited_documents(spark: SparkSession, base: str) -> DataFrame:
    """The filter audit of the corpus, by source."""
    return audit(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
