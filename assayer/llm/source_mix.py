"""Mixing sources to target weights by thresholds on a hash.

Every document has a fixed 60-bit hash. A source that needs a fraction of its words takes the
documents whose hash lies below a threshold, so a smaller budget always takes a subset of what a
larger one takes. The threshold comes from a histogram: words per source and leading hash bits.
The bucket in which the budget ends is split by the next bits, and only that bucket, until it
holds one hash value. Documents are then filtered by comparison, without sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.store import stored

HASH_BITS = 60
LEVEL_BITS = 12
MOST_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """Words to take from each source (columns ``source``, ``source_size``), added as ``target``.

    Sources in code point order, null last, get the ``weights`` in turn and divide ``share`` of all
    words. None gets more than three times its size; what it leaves goes to the others by weight.
    All sources stop at their limit in order of limit per weight, so running totals over that
    order tell where the remaining budget per unit of weight no longer reaches the next limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit = F.lit(float(MOST_REPEATS)) * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("limit", limit).withColumn("level", rest / weight_left)
    # The first source that its share does not fill to the limit fixes the level for all after it.
    held = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    level = level.withColumn("held", held.over(everything)["level"])
    return level.select("source", "source_size",
                        F.least("limit", F.coalesce(F.col("held") * F.col("weight"), F.col("limit"))).alias("target"))


def hash_of(seed: int = 0) -> Column:
    """The hash that decides about a document; rows equal in ``doc_id`` and ``source`` share it."""
    return F.xxhash64("doc_id", "source", F.lit(seed)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the hash below which its documents give about the wanted words.

    ``sized`` has ``source``, ``size`` and ``hash``; ``wanted`` has ``source`` and ``words``. Returns
    ``source`` and ``threshold``. What is taken differs from what is wanted by at most half the
    words that share one hash value.
    """
    # Per source: the bits fixed so far, and the words still wanted from the bucket they name.
    state = wanted.select("source", F.lit(0).cast("long").alias("prefix"), F.col("words").cast("double").alias("left"))
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    for bits in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        state = state.withColumnsRenamed({"source": "of", "prefix": "parent"})
        parent = F.shiftright("hash", HASH_BITS - bits + LEVEL_BITS)
        histogram = (sized.join(state, F.col("source").eqNullSafe(F.col("of")) & (parent == F.col("parent")))
                     .groupBy("source", F.shiftright("hash", HASH_BITS - bits).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.min("left").alias("left"),
                          F.min("hash").alias("low"), F.max("hash").alias("high")))
        left = F.col("left") - F.sum("words").over(by_bucket) + F.col("words")
        # The budget ends in the first bucket that holds more than is still wanted.
        edge = F.min(F.when(F.col("left") < F.col("words"), F.struct("bucket", "left", "words", "low", "high")))
        state = stored(histogram.withColumn("left", left).groupBy("source").agg(edge.alias("edge"))
                       .select("source", F.col("edge.bucket").alias("prefix"), "edge.left", "edge.words", "edge.low", "edge.high"),
                       "mix-thresholds")
        if state.where("low < high").isEmpty():
            break
    last_too = (2 * F.col("left") >= F.col("words")).cast("long")
    return state.select("source", (F.col("low") + last_too).alias("threshold"))


def mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """Per source: ``source_size``, ``target``, and how to reach it: ``rounds`` and ``threshold``.

    All documents of the source are taken ``rounds`` times, and those with a hash below
    ``threshold`` once more. A source without words keeps its documents once.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    aims = (stored(targets(sizes, weights, share), "mix-targets")
            .withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).cast("int")))
    part = aims.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("words"))
    cuts = thresholds(sized, part).withColumnRenamed("source", "of")
    return (aims.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("threshold", F.coalesce("threshold", F.lit(0).cast("long"))))


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hash_of().alias("hash")), "mix-sizes")


def _joined(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and the number of ``copies`` to take of each."""
    plan = plan.withColumnRenamed("source", "of")
    copies = F.col("rounds") + (F.col("hash") < F.col("threshold")).cast("int")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)


def mixed_sizes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """What a mix takes of each document.

    Reads ``doc_id``, ``source`` and ``text`` and ignores other columns. Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (of the source) and ``taken`` (words, repeats counted). A null
    or blank text has size 0. A null source is a source like others, the last one. Rows that repeat
    are taken alike. An empty table gives an empty result.
    """
    sized = _sized(docs)
    return _joined(sized, mix(sized, weights, share)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with all columns."""
    rows = docs.select(F.struct("*").alias("row"), "source", hash_of().alias("hash"))
    taken = _joined(rows, mix(_sized(docs), weights, share))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2 and 1 in turn."""
    return mixed_sizes(spark.read.parquet(f"{base}/documents.parquet"))
