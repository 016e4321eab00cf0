"""Jobs over the parcel roll: profiles, reports, cleaning rules, features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.codes import code_as_text, county_name, text_as_number
from assayer.functions.features import age_from_year, ratio
from assayer.functions.missing import present_value
from assayer.operators import missing as miss
from assayer.operators import outliers as out
from assayer.operators import profile as prof
from assayer.operators.chart_data import five_number_by_group, grid_cells
from assayer.operators.encode import county_indicators as add_county_indicators
from assayer.operators.quantiles import exact_quantiles
from assayer.operators.relational import decode_codes
from assayer.operators.scale import fit_minmax
from assayer.operators.split import assign_split
from assayer.plans.common import properties, single_family_properties
from assayer.sources.schemas import LOOKUPS
from assayer.sources.tables import read_lookup

# The main size, value and age columns the quantile reports cover.
QUANTILE_COLUMNS = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxvaluedollarcnt", "taxamount",
                    "yearbuilt"]
# Columns the outlier report counts.
OUTLIER_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt",
                   "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount"]
# Columns of the correlation heat map.
CORRELATION_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                       "yearbuilt", "latitude", "longitude", "structuretaxvaluedollarcnt",
                       "landtaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount"]
# Size and value columns that are masked, scaled or trimmed.
SIZE_VALUE_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                      "taxvaluedollarcnt"]
# Core columns a strictly fenced record must have.
CORE_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt",
                "taxvaluedollarcnt", "taxamount"]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """One line per parcel-table column: position, type, rows and present values."""
    return prof.table_profile(properties(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric parcel column."""
    return prof.describe_numeric(properties(spark, base))


def nulls_by_column(spark: SparkSession, base: str) -> DataFrame:
    return prof.nulls_by_column(properties(spark, base))


def nulls_by_row(spark: SparkSession, base: str) -> DataFrame:
    return prof.nulls_by_row(properties(spark, base))


def land_use_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per land-use code."""
    return prof.value_counts(properties(spark, base), "propertylandusetypeid", "records")


def column_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated quartiles and 0.9995 quantile of the size, value and age columns."""
    probs = [0.25, 0.5, 0.75, 0.9995]
    q = exact_quantiles(properties(spark, base), QUANTILE_COLUMNS, probs)
    rows = [(c, p, q[c][p]) for c in QUANTILE_COLUMNS for p in probs]
    return spark.createDataFrame(rows, "column_name string, p double, value double")


def approx_column_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy) in a single pass of sketches."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    df = properties(spark, base)
    row = df.agg(*[F.percentile_approx(present_value(F.col(c)), probs, accuracy).alias(c)
                   for c in QUANTILE_COLUMNS])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.col(c)[i].alias("value"))
        for c in QUANTILE_COLUMNS for i, p in enumerate(probs)
    ]
    return row.select(F.inline(F.array(*structs)))


def city_zip_modes(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent city and zip codes (smallest on a tie) and how often they occur."""
    return prof.column_modes(properties(spark, base), ["regionidcity", "regionidzip"])


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return prof.correlation_matrix(properties(spark, base), CORRELATION_COLUMNS)


def mappable_single_family_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Single-family records with both coordinates, ready for maps and location clusters."""
    df = single_family_properties(spark, base)
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "parcelid", "fips", "latitude", "longitude")


def region_codes_as_text(spark: SparkSession, base: str) -> DataFrame:
    """City and zip codes as categorical text ('96051', not 96051.0)."""
    return properties(spark, base).select("id", code_as_text("regionidcity").alias("city"),
                                          code_as_text("regionidzip").alias("zip"))


def land_use_codes_as_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The counties' land-use codes as numbers, so that ' 0100' and '100' agree; other codes are flagged."""
    code = F.col("propertycountylandusecode")
    return properties(spark, base).select(
        "id", text_as_number(code).alias("use_code"),
        (code.isNotNull() & text_as_number(code).isNull()).alias("rejected"))


def decode_property_types(spark: SparkSession, base: str) -> DataFrame:
    """Every record with the descriptions of its seven type codes."""
    lookups = {t: (read_lookup(spark, base, t), code, desc) for t, (code, desc) in LOOKUPS.items()}
    decoded = decode_codes(properties(spark, base), lookups)
    return decoded.select("id", "parcelid", *[desc for _, desc in LOOKUPS.values()])


def repeated_parcel_records(spark: SparkSession, base: str) -> DataFrame:
    """Parcels held by more than one record: count, ids and assessment years.

    A counting aggregate (combined map-side) finds the repeated parcels first; only their
    records - a small share of the roll - are then gathered into lists.
    """
    df = properties(spark, base)
    repeated = df.groupBy("parcelid").agg(F.count(F.lit(1)).alias("records")).filter(F.col("records") >= 2)
    rows = df.select("parcelid", "id", "assessmentyear").join(repeated.select("parcelid"), "parcelid", "left_semi")
    lists = rows.groupBy("parcelid").agg(F.sort_array(F.collect_list("id")).alias("ids"),
                                         F.sort_array(F.collect_set("assessmentyear")).alias("assessment_years"))
    return repeated.join(lists, "parcelid").select("parcelid", "records", "ids", "assessment_years")


def sparse_column_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing fraction per column on single-family records against the 0.3 limit."""
    return miss.sparse_column_report(single_family_properties(spark, base), 0.3)


def column_fill_report(spark: SparkSession, base: str) -> DataFrame:
    """Which columns meet the 70% fill requirement on single-family records."""
    return miss.column_fill_report(single_family_properties(spark, base), 0.7)


def rows_meeting_fill(spark: SparkSession, base: str) -> DataFrame:
    """Single-family records with at least 60% of the well-filled columns present."""
    df = single_family_properties(spark, base)
    kept = miss.well_filled_columns(df, 0.7)
    present = prof.present_per_row(df, kept)
    t = miss.half_even_round(0.6 * len(kept))
    return df.select("id", present.alias("values_present")).filter(F.col("values_present") >= F.lit(t))


def impute_parcel_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Median fills for size, lot, year and structure value; mode fills for city and zip."""
    df = single_family_properties(spark, base)
    medians = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt", "structuretaxvaluedollarcnt"]
    modes = ["regionidcity", "regionidzip"]
    return miss.impute(df, medians, modes).select("id", *medians, *modes)


def outlier_report(spark: SparkSession, base: str) -> DataFrame:
    """Outlier counts by 5-IQR fences, 5 standard deviations and the 0.9995 quantile."""
    return out.outlier_counts(properties(spark, base), OUTLIER_COLUMNS, k=5.0, z=5.0, p=0.9995)


def mask_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Values outside the 3-IQR fences blanked, column by column, every record kept."""
    df = properties(spark, base).select("id", *SIZE_VALUE_COLUMNS)
    return out.mask_outside(df, out.fit_fences(df, SIZE_VALUE_COLUMNS, 3.0))


def fence_outliers_strict(spark: SparkSession, base: str) -> DataFrame:
    """Complete single-family records inside every 3-IQR fence, fences fitted once."""
    df = single_family_properties(spark, base)
    complete = miss.drop_incomplete(df, CORE_COLUMNS)
    return out.drop_outside_fences(complete, CORE_COLUMNS, 3.0).select("id", "parcelid")


def trim_upper_iterated(spark: SparkSession, base: str) -> DataFrame:
    """Two passes of upper-tail masking at 5 IQR, then complete single-family records."""
    cols = SIZE_VALUE_COLUMNS + ["taxamount"]
    df = single_family_properties(spark, base).select("id", *cols)
    masked = out.mask_upper_tail(df, cols, 5.0, passes=2)
    return miss.drop_incomplete(masked, cols)


def derive_parcel_features(spark: SparkSession, base: str) -> DataFrame:
    """County name, age, tax rate and land and structure value per square foot."""
    return properties(spark, base).select(
        "id", "parcelid",
        county_name("fips").alias("county"),
        age_from_year("yearbuilt").alias("age"),
        ratio("taxamount", "taxvaluedollarcnt").alias("taxrate"),
        ratio("landtaxvaluedollarcnt", "lotsizesquarefeet").alias("land_sqft_price"),
        ratio("structuretaxvaluedollarcnt", "calculatedfinishedsquarefeet").alias("house_sqft_price"),
    )


def county_indicators(spark: SparkSession, base: str) -> DataFrame:
    return add_county_indicators(properties(spark, base).select("id", "fips"))


def split_three_way(spark: SparkSession, base: str, seed: int = 123) -> DataFrame:
    """Train / validate / test for every parcel, a function of parcelid and seed only."""
    return assign_split(properties(spark, base).select("parcelid").distinct(), "parcelid", seed)


def minmax_scale_by_train(spark: SparkSession, base: str, seed: int = 123) -> DataFrame:
    """Size and value columns of single-family records scaled by ranges of the train split."""
    df = assign_split(single_family_properties(spark, base).select("id", "parcelid", *SIZE_VALUE_COLUMNS),
                      "parcelid", seed)
    model = fit_minmax(df.filter(F.col("split") == "train"), SIZE_VALUE_COLUMNS)
    return model.transform(df).select("id", "parcelid", "split", *SIZE_VALUE_COLUMNS)


def location_grid(spark: SparkSession, base: str, size: int = 20) -> DataFrame:
    """Records and mean lot size per cell of a size x size location grid, by county."""
    df = single_family_properties(spark, base)
    cells = grid_cells(df, "latitude", "longitude", "fips", size, value="lotsizesquarefeet")
    return cells.select("fips", F.col("x_bin").alias("lat_bin"), F.col("y_bin").alias("lon_bin"),
                        F.col("count").alias("parcels"), F.col("mean_value").alias("mean_lotsize"))


def tax_rate_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Five-number summary of the tax rate (a ratio) per county."""
    df = properties(spark, base)
    rated = df.select("fips", ratio("taxamount", "taxvaluedollarcnt").alias("rate")).filter(
        F.col("rate").isNotNull())
    return five_number_by_group(rated, "fips", "rate").withColumnRenamed("count", "records")
