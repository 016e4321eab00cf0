"""Training text from logged chats, without the snapshots that a longer log repeats.

A chat that is logged after every turn appears many times, each log a prefix of the next. Every
turn gets a hash of all turns up to it. A conversation whose last hash also occurs inside a longer
one is a snapshot of that one and is left out; of equal conversations the one with the smallest id
stays. What remains is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.store import stored

PART_TURNS = 1000


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in order over all tasks, stored with their ``task`` and a number ``at`` that counts up within it.

    A turn that is logged twice in a conversation counts once. A long conversation is spread over
    many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = turns.select(*order).distinct().repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    return stored(ranged.sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
                  .withColumn("at", F.monotonically_increasing_id()), "chat-turns")


def stretches(ordered: DataFrame) -> DataFrame:
    """One row per conversation and task: its number of ``turns``, and the ``shift`` from ``at`` to the place from 1."""
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = ordered.groupBy("conv_id", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    return counted.select("conv_id", "task", F.sum("n").over(whole).alias("turns"),
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))


def prefix_hashes(ordered: DataFrame) -> DataFrame:
    """The ``place`` from 1 of every turn, the 128-bit hash (``hash_a``, ``hash_b``) of the conversation up to
    it, and the conversation's number of ``turns``.

    The hash is the exclusive or of one hash per turn that includes its place. It rolls forward within
    each task and starts from the hashes of earlier tasks.
    """
    key = ["conv_id", "task"]
    said = lambda seed: F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    turns = (ordered.select(*key, "at", said(1).alias("a"), said(2).alias("b")).join(stretches(ordered), key)
             .withColumn("place", F.col("at") + F.col("shift"))
             .select(*key, "place", "turns", F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b")))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (turns.groupBy(*key).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select(*key, *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab")))
    so_far = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = turns.select(*key, "place", "turns", *(F.bit_xor(x).over(so_far).alias(x) for x in "ab"))
    return rolled.join(before, key).select("conv_id", "place", "turns", *(
        F.col(x).bitwiseXOR(F.col(f"before_{x}")).alias(f"hash_{x}") for x in "ab"))


def maximal(hashed: DataFrame) -> DataFrame:
    """``conv_id`` and ``logs`` (equal conversations) of those that no longer one begins with."""
    same = ["hash_a", "hash_b", "place"]
    whole = (hashed.where("place = turns").groupBy(*same)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("logs")))
    begun = hashed.where("place < turns").select(*same).distinct()
    return whole.join(begun, same, "left_anti").select("conv_id", "logs")


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn between marks; marks that its text spells out are broken up, so it cannot end early."""
    plain = lambda x: F.replace(F.coalesce(x, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def training_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The longest logs of all chats, rendered.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Returns ``conv_id``,
    ``part``, ``turns``, ``logs`` (how many equal logs it stands for) and ``text``. A conversation of more
    than ``part_turns`` turns comes in several parts, numbered from 0, whose texts follow each other.
    Null roles and texts render as empty ones. Turns with equal numbers are ordered by role and text;
    a null number comes first. Turns with a null ``conv_id`` belong to no chat and are left out. An
    empty table gives an empty result.
    """
    ordered = ordered_turns(conversations.where("conv_id is not null"))
    kept = stretches(ordered).join(maximal(stored(prefix_hashes(ordered), "chat-hashes")), "conv_id")
    turns = (ordered.join(kept, ["conv_id", "task"]).withColumn("place", F.col("at") + F.col("shift"))
             .withColumn("part", F.floor((F.col("place") - 1) / part_turns).cast("int")))
    said = F.array_sort(F.collect_list(F.struct("place", rendered_turn(F.col("role"), F.col("text")).alias("said"))))
    return turns.groupBy("conv_id", "part").agg(F.max("turns").alias("turns"), F.max("logs").alias("logs"),
                                                F.array_join(said["said"], "").alias("text"))


def collapsed_chats(spark: SparkSession, base: str) -> DataFrame:
    """Training text of all logged conversations that are not the beginning of a longer one."""
    return training_chats(spark.read.parquet(f"{base}/conversations.parquet"))
