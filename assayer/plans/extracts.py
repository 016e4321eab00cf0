"""Extracts: single-family sales with their records (saved once and reused), the enriched
latest-sale extract with decoded types, the CSV round trip and the managed parcel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from assayer.operators.relational import decode_codes, one_per_key
from assayer.plans.common import join_sales_to_records, latest_first, single_family
from assayer.runtime import files_tag, new_run_name, tag_for, work_root
from assayer.sources.files import read_csv, saved_or_built, write_csv
from assayer.sources.schemas import LOOKUPS, PROPERTIES_SCHEMA
from assayer.sources.tables import nan_to_null, read_lookup, read_predictions, read_properties, read_table

RECORD_COLUMNS = [f.name for f in PROPERTIES_SCHEMA.fields if f.name not in ("id", "parcelid")]

EXTRACT_SCHEMA = StructType(
    [StructField("sale_id", LongType()), StructField("parcelid", LongType()),
     StructField("transactiondate", StringType()), StructField("logerror", DoubleType()),
     StructField("property_id", LongType())]
    + [f for f in PROPERTIES_SCHEMA.fields if f.name in RECORD_COLUMNS]
)


def build_single_family_sales(sales: DataFrame, props: DataFrame) -> DataFrame:
    """Every distinct sale of a single-family parcel paired with each of its records."""
    recs = single_family(props).withColumnRenamed("id", "property_id")
    return join_sales_to_records(sales, recs).select(*EXTRACT_SCHEMA.fieldNames())


def extract_single_family_sales(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The single-family sales extract, built and saved on the first run, reused afterwards.

    Inputs are read under their declared schemas (checked against the files). The saved copy
    lives under ``root`` (default: a folder in the session's shared work area for the input files
    as they are now, so changed files give a new extract).
    """
    root = root or (f"{work_root(spark)}/extracts/single_family_sales/"
                    + files_tag(spark, f"{base}/predictions_2017.parquet", f"{base}/properties_2017.parquet"))

    def build() -> DataFrame:
        return build_single_family_sales(read_predictions(spark, base, validate=True),
                                         read_properties(spark, base, validate=True, land_use=261.0))

    return saved_or_built(spark, root, build, EXTRACT_SCHEMA)


def csv_extract_round_trip(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the extract as CSV with a header into a fresh folder and read it back."""
    root = root or f"{work_root(spark)}/csv/single_family_sales/{tag_for(base)}"
    path = write_csv(extract_single_family_sales(spark, base), root)
    return read_csv(spark, path, EXTRACT_SCHEMA)


# Marks the views that ``load_properties`` made, the only ones that it replaces.
LOAD_MARK = "assayer.load"


def load_properties(spark: SparkSession, base: str, table: str = "properties_2017_loaded") -> DataFrame:
    """Load the parcel files into a managed table under the declared schema, NaN as NULL.

    A file whose columns or types differ from the declaration stops the load. Each load fills a
    new managed table, and then the view ``table`` is turned to it in one step: a rerun replaces
    what readers see, never appends, and a stopped load changes nothing. Tables of earlier loads
    stay until they are dropped by hand. A table or view of that name from elsewhere is an error.
    """
    if spark.catalog.tableExists(table):
        marks = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES `{table}`").collect()}
        if LOAD_MARK not in marks:
            raise ValueError(f"{table} exists and was not made by this job")
    rows = nan_to_null(read_table(spark, f"{base}/properties_2017.parquet", PROPERTIES_SCHEMA, validate=True))
    loaded = f"{table}_{new_run_name().replace('-', '_')}"
    rows.write.format("parquet").saveAsTable(loaded)
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` TBLPROPERTIES ('{LOAD_MARK}' = '{loaded}') AS SELECT * FROM `{loaded}`")
    return spark.table(table)


ENRICHED_DESCRIPTIONS = [desc for _, desc in LOOKUPS.values()]


def build_enriched_sales(sales: DataFrame, props: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Latest sale of each located parcel with its record and the seven codes decoded.

    Defined as: sales left-joined to records, rows without both coordinates dropped, then per
    parcel the row with the latest valid date (ties to the larger sale id, then the larger
    record id). Because the sale order does not depend on the record and every sale of a
    parcel pairs with the same records, this equals the latest sale of each parcel joined to
    the parcel's located record with the largest id. Both sides are reduced to one row per
    parcel before the join (a partial top-1 per task), so a parcel with very many sales or
    records never concentrates in one task. The lookups are broadcast after a size check.
    """
    latest = one_per_key(sales, "parcelid", latest_first()).withColumnRenamed("id", "sale_id")
    located = props.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    record = one_per_key(located, "parcelid", [F.col("id").desc()]).withColumnRenamed("id", "property_id")
    joined = latest.join(record, "parcelid")
    decoded = decode_codes(joined, {t: (lk, LOOKUPS[t][0], LOOKUPS[t][1]) for t, lk in lookups.items()})
    return decoded.select("parcelid", "transactiondate", "logerror", *RECORD_COLUMNS, *ENRICHED_DESCRIPTIONS)


def extract_enriched_sales(spark: SparkSession, base: str) -> DataFrame:
    lookups = {t: read_lookup(spark, base, t) for t in LOOKUPS}
    return build_enriched_sales(read_predictions(spark, base), read_properties(spark, base), lookups)
