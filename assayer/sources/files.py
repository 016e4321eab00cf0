"""File sinks and sources: committed write-once folders, CSV round trips, JDBC scans.

Writes never delete: every write goes to a fresh ``run-*`` folder, and a folder counts as
complete only once Spark's job commit has written its ``_SUCCESS`` marker. A run stopped
half-way leaves an incomplete folder that readers skip and the next run replaces with a new
one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from assayer.runtime import latest_complete_run, new_run_name

# CSV dialect that round-trips text exactly: RFC 4180 quoting (a quote doubles itself),
# quoted empty strings versus unquoted empty NULLs, no trimming, and multi-line values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def saved_or_built(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                   schema: StructType | None = None) -> DataFrame:
    """Read the newest complete saved copy under ``root``, or build, save and read it.

    A saved copy stays valid for good, so ``root`` should name the state of the inputs
    (``runtime.files_tag``). Reading it back cuts the lineage of everything that built it.
    """
    done = latest_complete_run(spark, root)
    if done is None:
        done = f"{root}/{new_run_name()}"
        build().write.mode("errorifexists").parquet(done)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(done)


def write_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as CSV with a header into a fresh folder under ``root``; return it."""
    path = f"{root}/{new_run_name()}"
    writer = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        if k not in ("multiLine", "mode"):
            writer = writer.option(k, v)
    writer.csv(path)
    return path


# Marks a quoted empty field while reading, so it is not taken for the unquoted empty NULL.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` under a declared schema (no inference pass).

    An unquoted empty field is NULL and a quoted empty field the empty string.
    """
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, _EMPTY_MARK if k == "emptyValue" else v)
    df = reader.csv(path)
    fixes = {f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(fixes) if fixes else df


def read_jdbc(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Load the result of a SQL query from a database.

    With ``partition_column`` and bounds the read is split into ``partitions`` range queries
    that run in parallel tasks; otherwise one task reads the whole result.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query" if partition_column is None
                                                                 else "dbtable",
                                                                 query if partition_column is None
                                                                 else f"({query}) extract")
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
