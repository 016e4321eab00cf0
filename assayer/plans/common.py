"""Building blocks shared by the jobs: the sales as distinct rows, sale ordering keys,
single-family records, each parcel's county."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.dates import date_sort_key
from assayer.operators.relational import drop_redelivered, hot_keys, split_hot_join
from assayer.sources.tables import read_predictions, read_properties

SINGLE_FAMILY = 261.0


def sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales as delivered (redelivered copies included)."""
    return read_predictions(spark, base)


def distinct_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales with redelivered copies removed (copies share their id)."""
    return drop_redelivered(read_predictions(spark, base), "id")


def single_family(props: DataFrame) -> DataFrame:
    """Records whose land use is single-family (the filter reaches the Parquet scan)."""
    return props.filter(F.col("propertylandusetypeid") == F.lit(SINGLE_FAMILY))


def properties(spark: SparkSession, base: str) -> DataFrame:
    return read_properties(spark, base)


def single_family_properties(spark: SparkSession, base: str, *, validate: bool = False) -> DataFrame:
    """Single-family records, the land-use filter pushed into the Parquet scan."""
    return read_properties(spark, base, validate=validate, land_use=SINGLE_FAMILY)


def latest_first(date: str = "transactiondate", sale_id: str = "id") -> list[Column]:
    """Order: valid dates newest first, undated last, ties to the larger sale id."""
    return [date_sort_key(date).desc_nulls_last(), F.col(sale_id).desc()]


def earliest_first(date: str = "transactiondate", sale_id: str = "id") -> list[Column]:
    """Order: undated first, then valid dates oldest first, ties to the smaller sale id."""
    return [date_sort_key(date).asc_nulls_first(), F.col(sale_id).asc()]


def parcel_county(props: DataFrame) -> DataFrame:
    """Each parcel's FIPS code, taken from its record with the largest id.

    A hash aggregate on parcelid with map-side combining; ``max_by`` keeps a NULL fips when
    the newest record has none.
    """
    return props.groupBy("parcelid").agg(F.max_by("fips", "id").alias("fips"))


def join_sales_to_records(sales: DataFrame, records: DataFrame, how: str = "inner") -> DataFrame:
    """Distinct sales joined to parcel records on parcelid.

    Redelivered copies are dropped before the join (a shuffle on the sale id, whose copies
    combine map-side). A parcel holding more than 1% of the sales is joined on its own, its
    sales spread over many tasks by a hash of the sale id (``split_hot_join``). Hot parcels
    are found on the delivered rows (one column, counted map-side), where the rare copies do
    not change which parcels are hot.
    """
    hot = hot_keys(sales, "parcelid", 0.01)
    distinct = drop_redelivered(sales, "id").withColumnRenamed("id", "sale_id")
    return split_hot_join(distinct, records, "parcelid", how, spread="sale_id", hot=hot)
