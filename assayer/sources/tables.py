"""Readers for the parcel roll, the sales and the lookups under declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from assayer.runtime import arrow_filesystem
from assayer.sources.schemas import (
    LOOKUPS,
    PREDICTIONS_SCHEMA,
    PROPERTIES_SCHEMA,
    lookup_schema,
)


class SchemaMismatchError(ValueError):
    """Raised when files do not carry the declared columns and types."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into SQL NULL in every double or float column.

    Downstream operators then treat a missing value one way: ``avg`` skips it, ``count``
    does not count it, and comparisons never see NaN (which Spark orders above every number).
    """
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def validate_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Compare every file's own schema with the declared one; a file that lacks a column is an error too.

    Tasks read the files' footers, so a folder of many thousand files is checked in one Spark job.
    """
    want = {(f.name, f.dataType.simpleString()) for f in schema.fields}

    def mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, place = arrow_filesystem(file)
                own = from_arrow_schema(pq.read_schema(place, filesystem=store))
                got = {(f.name, f.dataType.simpleString()) for f in own.fields}
                if got != want:
                    yield pa.RecordBatch.from_pylist([{"problem": f"{file}: missing or retyped {sorted(want - got)}; unexpected {sorted(got - want)}"}])

    files = spark.createDataFrame([(file,) for file in spark.read.parquet(path).inputFiles()], "file string")
    found = files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(mismatches, "problem string").agg(F.min("problem")).first()[0]
    if found:
        raise SchemaMismatchError(found)


def read_table(spark: SparkSession, path: str, schema: StructType, *, validate: bool = False,
               clean_nan: bool = True) -> DataFrame:
    """Read Parquet files under ``schema``; optionally check the files first."""
    if validate:
        validate_schema(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    return nan_to_null(df) if clean_nan else df


def read_properties(spark: SparkSession, base: str, *, validate: bool = False,
                    land_use: float | None = None) -> DataFrame:
    """The parcel roll ``properties_2017`` under ``base``, NaN read as null.

    ``land_use`` keeps only records of that land-use code; the filter is applied to the
    stored column, before NaN handling, so it reaches the Parquet scan as a pushed filter.
    """
    path = f"{base}/properties_2017.parquet"
    if validate:
        validate_schema(spark, path, PROPERTIES_SCHEMA)
    df = spark.read.schema(PROPERTIES_SCHEMA).parquet(path)
    if land_use is not None:
        df = df.filter(F.col("propertylandusetypeid") == F.lit(float(land_use)))
    return nan_to_null(df)


def read_predictions(spark: SparkSession, base: str, *, validate: bool = False) -> DataFrame:
    """The sales table ``predictions_2017`` under ``base``, NaN read as null."""
    return read_table(spark, f"{base}/predictions_2017.parquet", PREDICTIONS_SCHEMA, validate=validate)


def read_lookup(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One of the seven code lookups, keyed by an int code."""
    if table not in LOOKUPS:
        raise KeyError(table)
    return read_table(spark, f"{base}/{table}.parquet", lookup_schema(table))
