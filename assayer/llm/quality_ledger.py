"""Quality rules evaluated once per document and kept as a ledger of failure bits.

``measured`` takes every measurement of a text in one pass, ``with_failures`` turns the rules'
outcomes into one bitmask. A policy is a named set of rules, so a new version of a policy, or the
effect of leaving one rule out, is bit arithmetic on the ledger and needs no text. Everything is
built from SQL expressions.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# What a text fails on, from its measurements. A rule's place is its bit in the ledger, so new
# rules go at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which the text has more than once."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def repeated(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        return _bound(ordered, lambda rows: F.array_sort(F.transform(
            F.filter(rows, lambda row, i: (row["window"].eqNullSafe(F.get(rows, i + 1)["window"]))
                     | ((i > 0) & row["window"].eqNullSafe(F.get(rows, F.greatest(i - 1, F.lit(0)))["window"]))),
            lambda row: row["at"])))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_bound(repeated(found), covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        _bound(hashes, lambda h: _bound(windows(h), count)))


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct; a null text counts as empty.

    ``word_chars`` counts code points in words, ``n_lines`` lines that hold a word, and
    ``n_dup_lines`` those of them that equal an earlier line. ``n_repeat_words`` counts the words
    in any run of eight words found twice or more, the first one included.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(body, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(_without(line, SPACES + " ")) > 0)
    return _bound(words, lambda words: _bound(lines, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(_without(body, SPACES + " ")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(_without(body, ascii_uppercase))).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"))))


def entry(text: Column) -> Column:
    """The ledger entry of a text: its ``measures`` and the bitmask ``failed``."""

    def judged(measures: Column) -> Column:
        bits = [F.when(fails(measures), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
        return F.struct(measures.alias("measures"), reduce(Column.bitwiseOR, bits).cast("long").alias("failed"))

    return _bound(measurements(text), judged)


def mask_of(policy: str) -> int:
    """The ledger bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(mask_of(policy))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, all measurements and the bitmask ``failed``.

    Reads ``doc_id`` and ``text`` and ignores other columns. Rows that repeat, or have a null
    ``doc_id``, get a row each; a null, empty or blank text has no words and fails ``few_words``.
    """
    found = docs.select("doc_id", entry(F.col("text")).alias("entry"))
    return found.select("doc_id", "entry.measures.*", "entry.failed")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that fail nothing else.

    Documents are first counted by bitmask, of which there are at most two to the number of rules.
    Returns ``rule``, ``failed`` and ``failed_alone``, one row per rule also for an empty ledger.
    """
    mask = mask_of(policy)
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << list(RULES).index(rule)
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
        sums.append(F.struct(F.lit(rule).alias("rule"), total(F.col("bits").bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                             total(F.col("bits") == bit).alias("failed_alone")))
    return counts.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, with all their columns."""
    return docs.where(F.transform(F.array(entry(F.col("text"))), lambda e: passes(e["failed"], policy))[0])


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The quality ledger of the corpus, with the verdicts of the base policy and the current one."""
    entries = ledger(spark.read.parquet(f"{base}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed"), "base")).alias("base_failed"), passes(F.col("failed"), "v1").alias("kept"), "failed")
