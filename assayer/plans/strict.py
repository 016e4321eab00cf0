"""The strict cleaning recipe: one complete, fenced, feature-ready row per single-family
parcel, and the jobs built on it (county accuracy, split and scale, value curves).

Step order is part of the meaning; each statistic is fitted on the rows reaching its step:

1. drop columns more than 30% missing (NaN counts missing);
2. keep one sale per parcel, the earliest (undated counts earliest; ties to the smaller sale
   id, then the smaller record id);
3. drop rows missing any retained column except ids, the date and the columns the recipe
   discards anyway;
4. derive age, tax rate (percent; a zero divisor drops the row) and the supplied estimate,
   rename, add county indicators, write city and zip as text;
5. keep rows strictly inside the 3-IQR fences of every non-coordinate double, fences fitted
   once on the step's rows (a zero-IQR column does not filter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.codes import COUNTY_INDICATORS, code_as_text
from assayer.functions.features import age_from_year, estimate_from_log_error, ratio
from assayer.operators.chart_data import quantile_curves
from assayer.operators.encode import county_indicators
from assayer.operators.missing import drop_incomplete, drop_sparse_columns
from assayer.operators.outliers import fit_fences, inside_fences, outlier_counts
from assayer.operators.relational import one_per_key
from assayer.operators.scale import fit_minmax
from assayer.operators.split import assign_split
from assayer.plans.common import earliest_first
from assayer.plans.extracts import extract_single_family_sales
from assayer.plans.sales_jobs import sale_estimates
from assayer.runtime import materialize
from assayer.sources.tables import read_properties

# Columns that may stay missing at the complete-row step: ids, the date, and columns the
# recipe drops by name afterwards.
NOT_REQUIRED = ["sale_id", "property_id", "parcelid", "transactiondate", "calculatedbathnbr",
                "finishedsquarefeet12", "fullbathcnt", "roomcnt", "assessmentyear", "censustractandblock",
                "rawcensustractandblock", "propertycountylandusecode", "propertylandusetypeid", "regionidcounty"]
# Source columns the output is derived from; dropping one of them at step 1 is an error.
SOURCE_COLUMNS = ["parcelid", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "latitude",
                  "longitude", "lotsizesquarefeet", "taxvaluedollarcnt", "logerror", "yearbuilt", "taxamount",
                  "fips", "regionidcity", "regionidzip"]
OUTPUT_COLUMNS = ["parcelid", "bathroomcnt", "bedroomcnt", "house_size", "latitude", "longitude", "lotsize",
                  "actual_value", "logerror", "age", "tax_rate", "estimated", "regionidcity", "regionidzip",
                  "LA", "Orange", "Ventura"]
COORDINATES = ["latitude", "longitude"]
DOUBLE_COLUMNS = ["bathroomcnt", "bedroomcnt", "house_size", "latitude", "longitude", "lotsize",
                  "actual_value", "logerror", "age", "tax_rate", "estimated"]
FENCED_COLUMNS = [c for c in DOUBLE_COLUMNS if c not in COORDINATES]


def derive_strict_features(df: DataFrame) -> DataFrame:
    """Step 4: age, tax rate in percent, recovered estimate, renames, indicators, code text."""
    derived = df.withColumns({
        "age": age_from_year("yearbuilt"),
        "tax_rate": ratio("taxamount", "taxvaluedollarcnt", scale=100.0),
        "estimated": estimate_from_log_error("taxvaluedollarcnt", "logerror"),
    }).filter(F.col("tax_rate").isNotNull())
    derived = derived.withColumnsRenamed({"calculatedfinishedsquarefeet": "house_size",
                                          "lotsizesquarefeet": "lotsize",
                                          "taxvaluedollarcnt": "actual_value"})
    derived = county_indicators(derived, "fips")
    return derived.withColumns({"regionidcity": code_as_text("regionidcity"),
                                "regionidzip": code_as_text("regionidzip")}).select(*OUTPUT_COLUMNS)


def earliest_sales(extract: DataFrame) -> DataFrame:
    """Step 2: the one sale of each parcel that the recipe keeps."""
    return one_per_key(extract, "parcelid", earliest_first(sale_id="sale_id") + [F.col("property_id").asc()])


def prepare_strict_from(extract: DataFrame, *, sparse_limit: float = 0.3, k: float = 3.0) -> DataFrame:
    """Run the strict recipe on the single-family sales extract."""
    kept = drop_sparse_columns(extract, sparse_limit)
    lost = [c for c in SOURCE_COLUMNS if c not in kept.columns]
    if lost:
        raise ValueError(f"columns needed by the output are too sparse: {lost}")
    one = earliest_sales(kept)
    complete = drop_incomplete(one, [c for c in one.columns if c not in NOT_REQUIRED])
    # The fences need several passes over these rows: cut the lineage once.
    rows = materialize(derive_strict_features(complete))
    return rows.filter(inside_fences(fit_fences(rows, FENCED_COLUMNS, k)))


def prepare_strict(spark: SparkSession, base: str) -> DataFrame:
    """One clean, fenced, feature-ready row per single-family parcel."""
    return prepare_strict_from(extract_single_family_sales(spark, base))


def county_fips(prefix: str = "") -> F.Column:
    """FIPS code back from the county indicators."""
    expr = F.lit(None).cast("bigint")
    for name, code in reversed(list(COUNTY_INDICATORS.items())):
        expr = F.when(F.col(prefix + name) == 1, F.lit(code)).otherwise(expr)
    return expr


def county_accuracy(strict: DataFrame) -> DataFrame:
    """Per county: rows, mean log error, RMSE of the estimate against the assessed value, and
    RMSE of guessing the county's mean value (its population standard deviation)."""
    return strict.groupBy(county_fips().alias("fips")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.sqrt(F.avg(F.pow(F.col("estimated") - F.col("actual_value"), 2))).alias("estimate_rmse"),
        F.stddev_pop("actual_value").alias("county_mean_rmse"),
    )


def county_estimate_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """For cleaned single-family sales, per county: how far the supplied estimate is from
    the assessed value, and whether it beats guessing the county mean."""
    return county_accuracy(prepare_strict(spark, base))


def with_strict_names(props: DataFrame) -> DataFrame:
    """Parcel records with the columns of the cleaned rows that need no sale, nothing cleaned."""
    return props.withColumns({
        "age": age_from_year("yearbuilt"),
        "tax_rate": ratio("taxamount", "taxvaluedollarcnt", scale=100.0),
    }).withColumnsRenamed({"calculatedfinishedsquarefeet": "house_size", "lotsizesquarefeet": "lotsize",
                           "taxvaluedollarcnt": "actual_value"})


def outlier_report_after_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Outliers by three rules in the cleaned sales, beside those in the raw roll."""
    raw = with_strict_names(read_properties(spark, base))
    counts = {"raw": outlier_counts(raw, [c for c in DOUBLE_COLUMNS if c in raw.columns]),
              "clean": outlier_counts(materialize(prepare_strict(spark, base)), DOUBLE_COLUMNS)}
    rules = ("iqr", "zscore", "percentile")
    named = {side: df.withColumnsRenamed({f"{rule}_outliers": f"{side}_{rule}" for rule in rules}) for side, df in counts.items()}
    return named["clean"].join(named["raw"], "column_name", "left").select(
        "column_name", *[f"{side}_{rule}" for side in ("raw", "clean") for rule in rules])


def split_and_scale(strict: DataFrame, seed: int = 123) -> DataFrame:
    """Split by parcelid, then min-max scale every double column with train-only ranges."""
    split = assign_split(strict, "parcelid", seed)
    model = fit_minmax(split.filter(F.col("split") == "train"), DOUBLE_COLUMNS)
    return model.transform(split)


def prepare_split_scale(spark: SparkSession, base: str, seed: int = 123) -> DataFrame:
    return split_and_scale(prepare_strict(spark, base), seed)


def actual_vs_estimate_curves(spark: SparkSession, base: str) -> DataFrame:
    """Assessed values and recovered estimates each sorted on its own, on a 101-point grid."""
    rows = sale_estimates(spark, base).filter(
        F.col("actual_value").isNotNull() & F.col("estimated").isNotNull())
    curves = quantile_curves(rows, ["actual_value", "estimated"], 101)
    return curves.select("p", F.col("actual_value").alias("actual_q"), F.col("estimated").alias("estimated_q"))
