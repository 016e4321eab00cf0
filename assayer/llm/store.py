"""Where the corpus jobs keep intermediate tables and files: the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer import runtime


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder name for this run under the session's shared work folder."""
    return f"{runtime.work_root(spark)}/llm/{kind}/{runtime.new_run_name()}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later passes then read the table instead of repeating the work, and a lost executor
    costs no more than a re-read.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI or absolute path, and the path within it."""
    return runtime.arrow_filesystem(location)


def sampled(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows, chosen by a hash of ``key``; all rows when there are no more."""
    share = min(1.0, about / max(1, rows.count()))
    if share == 1.0:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
