"""The current parcel roll: one record per parcel, kept up to date as records are delivered.

A record is replaced by one of a later assessment year (ties to the larger id) and then moves, whole, to
the history. Each merge that changes something writes the new current roll and the records that it
replaced to a fresh folder. The merge counts once its current roll is complete, so a stopped merge
leaves the tables as they were and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.relational import one_per_key
from assayer.runtime import files_tag, list_dirs, new_run_name, path_exists, work_root
from assayer.sources.schemas import PROPERTIES_SCHEMA
from assayer.sources.tables import nan_to_null, read_properties


def newest_first() -> list[Column]:
    """Latest assessment year first, a missing year last, ties to the larger id."""
    return [F.col("assessmentyear").desc_nulls_last(), F.col("id").desc()]


def tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current roll and the history of replaced records under ``root``; empty before the first merge."""
    merges = [name for name in list_dirs(spark, root) if path_exists(spark, f"{root}/{name}/current/_SUCCESS")]
    if not merges:
        empty = spark.createDataFrame([], PROPERTIES_SCHEMA)
        return empty, empty
    read = spark.read.schema(PROPERTIES_SCHEMA)
    return read.parquet(f"{root}/{merges[-1]}/current"), read.parquet(*[f"{root}/{name}/replaced" for name in merges])


def merge_delivery(spark: SparkSession, root: str, delivery: DataFrame) -> bool:
    """Merge delivered records into the roll under ``root``; false if all were known already.

    A record that is in the current roll or in the history changes nothing when it comes again.
    """
    current, history = tables(spark, root)
    known = current.select("id").union(history.select("id"))
    new = nan_to_null(delivery).select(*PROPERTIES_SCHEMA.fieldNames()).dropDuplicates(["id"]).join(known, "id", "left_anti").select(*PROPERTIES_SCHEMA.fieldNames())
    if new.isEmpty():
        return False
    path = f"{root}/{new_run_name()}"
    rows = current.unionByName(new)
    newest = one_per_key(rows, "parcelid", newest_first())
    rows.join(newest.select("id"), "id", "left_anti").select(*PROPERTIES_SCHEMA.fieldNames()).write.parquet(f"{path}/replaced")
    newest.write.parquet(f"{path}/current")
    return True


def merge_parcel_roll(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the delivered parcel records and return the current roll, each record with the ids it replaced."""
    root = root or f"{work_root(spark)}/roll/{files_tag(spark, f'{base}/properties_2017.parquet')}"
    merge_delivery(spark, root, read_properties(spark, base))
    current, history = tables(spark, root)
    order = F.struct(F.coalesce("assessmentyear", F.lit(float("-inf"))).alias("year"), "id")
    replaced = history.groupBy("parcelid").agg(F.sort_array(F.collect_list(order), asc=False)["id"].alias("replaced_ids"))
    return current.join(replaced, "parcelid", "left").select(
        *PROPERTIES_SCHEMA.fieldNames(), F.coalesce("replaced_ids", F.array().cast("array<bigint>")).alias("replaced_ids"))
