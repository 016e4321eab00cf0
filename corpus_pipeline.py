"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, base) and returns a DataFrame. ``run`` writes each result as a
Parquet table in the shared work folder and hands the table to the next stage, so a failure
costs no more than one stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import best_fit, near_dedup, quality_ledger, secret_scan, source_mix
from assayer.llm.store import stored


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_ledger.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80 percent alike)."""
    return near_dedup.one_per_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask secrets in the texts."""
    masked = secret_scan.without_secrets(docs, secret_scan.fit_model(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's documents so often that the sources reach their target weights."""
    return source_mix.mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; one row per piece."""
    return best_fit.packed_sequences(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("source mixture", mixture),
    ("sequence packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name.replace(' ', '-')}")
    return docs
