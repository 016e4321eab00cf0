"""Segmentation and value models on the strictly cleaned rows.

Modelling reads the unscaled strict rows. The rows are materialized once per job; every
k-means step, moment aggregate and scoring pass then reads that copy. Fitted state that
reaches the driver is bounded by the model: k centres, a p x p moment matrix, coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.features import log_error_from_estimate
from assayer.operators.cluster import KMeansFit, assign_expr, kmeans, kmeans_many, kmeans_sweep
from assayer.operators.encode import cluster_indicators, county_indicators
from assayer.operators.evaluate import one_way_anova, rmse
from assayer.operators.regression import LinearModel, fit_linear, moments, rfe, solve, with_memberships
from assayer.operators.split import assign_split
from assayer.plans.common import single_family_properties
from assayer.plans.strict import prepare_strict, with_strict_names
from assayer.runtime import materialize

# Features of the value models, in candidate order.
VALUE_FEATURES = ["bathroomcnt", "bedroomcnt", "house_size", "latitude", "longitude", "lotsize", "age",
                  "tax_rate", "LA", "Orange", "Ventura"]
LOCATION = ["latitude", "longitude"]
# Clusterings compared by the cluster-augmented models: name -> (features, k).
CLUSTERINGS = {
    "logerror": (["logerror"], 8),
    "estimated": (["estimated"], 6),
    "house_size": (["house_size"], 4),
    "location": (LOCATION, 6),
}
# Clusterings whose log errors are compared: do sales of some places, sizes or values err more?
ERROR_CLUSTERINGS = {
    "location": (LOCATION, 6),
    "size": (["house_size"], 4),
    "estimate": (["estimated"], 6),
}


def strict_rows(spark: SparkSession, base: str) -> DataFrame:
    return materialize(prepare_strict(spark, base))


# --- k-means segments -------------------------------------------------------------------

def location_segments(strict: DataFrame, k: int = 6, seed: int = 42) -> tuple[KMeansFit, DataFrame]:
    fit = kmeans(strict, LOCATION, k, seed)
    return fit, fit.assign(strict)


def kmeans_segments(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Six location clusters of the cleaned sales, numbered by centre latitude, longitude."""
    fit, labelled = location_segments(strict_rows(spark, base), k)
    return labelled.select("parcelid", F.col("cluster").cast("int"))


def cluster_summary(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Centre and size of each location cluster (sizes from assigning every row)."""
    fit, _ = location_segments(strict_rows(spark, base), k)
    rows = [(j, c[0], c[1], s) for j, (c, s) in enumerate(zip(fit.centers, fit.sizes))]
    return spark.createDataFrame(rows, "cluster int, centre_latitude double, centre_longitude double, size bigint")


def cluster_logerror_means(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Rows and mean log error of each location cluster: does the supplied estimate err
    differently in different places?"""
    _, labelled = location_segments(strict_rows(spark, base), k)
    return labelled.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("logerror").alias("mean_logerror"))


def cluster_logerror_significance(spark: SparkSession, base: str) -> DataFrame:
    """Does the log error differ between clusters by location, house size or estimate more than
    chance would allow? One analysis of variance per clustering."""
    rows = strict_rows(spark, base)
    fits = kmeans_many(rows, ERROR_CLUSTERINGS)
    tests = one_way_anova(rows, "logerror", {name: (assign_expr(fit.features, fit.centers), fit.k)
                                             for name, fit in fits.items()})
    return spark.createDataFrame(
        [(name, [[float(x) for x in c] for c in fits[name].centers], *tests[name]) for name in ERROR_CLUSTERINGS],
        "clustering string, centers array<array<double>>, sales bigint, f_statistic double, p_value double")


def elbow_curve(spark: SparkSession, base: str, ks: range = range(2, 13)) -> DataFrame:
    """Within-cluster sum of squares of k-means on the recovered estimate for each k."""
    fits = kmeans_sweep(strict_rows(spark, base), ["estimated"], list(ks))
    rows = [(k, [c[0] for c in fits[k].centers], fits[k].sse) for k in ks if k in fits]
    return spark.createDataFrame(rows, "k int, centers array<double>, sse double")


# --- linear value models ------------------------------------------------------------------

def ols_value_model(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of the recovered estimate on the cleaned features (minimum-norm)."""
    model = fit_linear(strict_rows(spark, base), VALUE_FEATURES, "estimated")
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def score_parcel_roll(spark: SparkSession, base: str) -> DataFrame:
    """The value model's estimate, and its log error, for every single-family record, sold or not.

    A record without a county or any other feature gets no estimate.
    """
    model = fit_linear(strict_rows(spark, base), VALUE_FEATURES, "estimated")
    roll = county_indicators(with_strict_names(single_family_properties(spark, base)))
    scored = roll.withColumn("predicted_estimate", F.when(F.col("fips").isNotNull(), model.prediction()))
    return scored.select("id", "parcelid", "predicted_estimate",
                         log_error_from_estimate("predicted_estimate", "actual_value").alias("predicted_logerror"))


def rfe_select(spark: SparkSession, base: str, keep: int = 9) -> DataFrame:
    """Recursive feature elimination of the value model down to ``keep`` features."""
    m = moments(strict_rows(spark, base), VALUE_FEATURES, "estimated")
    kept, ranks = rfe(m, VALUE_FEATURES, keep)
    return spark.createDataFrame([(f, ranks[f], f in kept) for f in VALUE_FEATURES],
                                 "feature string, rank int, selected boolean")


def compare_predictors(spark: SparkSession, base: str) -> DataFrame:
    """RMSE against assessed value of a linear model, the supplied estimate and the mean."""
    rows = strict_rows(spark, base)
    model = fit_linear(rows, VALUE_FEATURES, "actual_value")
    mean = rows.agg(F.avg("actual_value")).collect()[0][0]
    r = rows.agg(
        F.count(F.lit(1)).alias("n"),
        rmse("actual_value", model.prediction()).alias("model"),
        rmse("actual_value", "estimated").alias("estimate"),
        rmse("actual_value", F.lit(mean)).alias("mean"),
    )
    return r.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("predictor"), F.col("n").alias("rows"), F.col(p).alias("rmse"))
        for p in ("model", "estimate", "mean")
    ])))


def log_error_of_model(spark: SparkSession, base: str) -> DataFrame:
    """The value model's prediction turned back into a log error (base 10) and scored."""
    rows = strict_rows(spark, base)
    model = fit_linear(rows, VALUE_FEATURES, "estimated")
    scored = rows.select("logerror", log_error_from_estimate(model.prediction(), "actual_value").alias("ple"))
    defined = F.col("ple").isNotNull()
    stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~defined).alias("undefined_rows"),
                       F.avg(F.when(defined, F.col("logerror"))).alias("m")).collect()[0]
    mean = stats["m"]
    out = scored.agg(
        F.lit(stats["rows"]).cast("bigint").alias("rows"),
        F.lit(stats["undefined_rows"]).cast("bigint").alias("undefined_rows"),
        rmse("logerror", "ple").alias("rmse"),
        (rmse(F.when(defined, F.col("logerror")), F.lit(mean)) if mean is not None
         else F.lit(None).cast("double")).alias("baseline_rmse"),
    )
    return out


# --- cluster-augmented regression ---------------------------------------------------------

@dataclass
class ClusterRegression:
    """k-means on some columns, cluster indicators, RFE-selected features, linear model."""

    clustering: KMeansFit
    model: LinearModel
    candidates: list[str]
    ranks: dict[str, int]

    def transform(self, df: DataFrame) -> DataFrame:
        labelled = cluster_indicators(self.clustering.assign(df, "_cluster"), "_cluster", self.clustering.k)
        return self.model.transform(labelled)

    def prediction(self) -> F.Column:
        """The prediction as one expression over the input columns (cluster memberships
        computed inline), so several models can be scored in one pass."""
        cluster = assign_expr(self.clustering.features, self.clustering.centers)
        expr = F.lit(float(self.model.intercept))
        for f, c in zip(self.model.features, self.model.coefficients):
            if f.startswith("cluster_") and f[len("cluster_"):].isdigit():
                term = (cluster == F.lit(int(f[len("cluster_"):]))).cast("double")
            else:
                term = F.col(f).cast("double")
            expr = expr + F.lit(float(c)) * term
        return expr


def fit_cluster_regressions(train: DataFrame, clusterings: dict[str, KMeansFit], target: str = "estimated",
                            keep: int = 12) -> dict[str, ClusterRegression]:
    """For each clustering: add its indicators, select ``keep`` features by elimination, fit.

    All models share one pass for the moments of the features and one for the clusters' means.
    """
    members = {name: (assign_expr(fit.features, fit.centers), [f"cluster_{i}" for i in range(fit.k)])
               for name, fit in clusterings.items()}
    fitted = {}
    for name, m in with_memberships(moments(train, VALUE_FEATURES, target), train, members).items():
        candidates = m.names[:-1]
        kept, ranks = rfe(m, candidates, keep)
        fitted[name] = ClusterRegression(clusterings[name], solve(m, kept), candidates, ranks)
    return fitted


def _split_rows(spark: SparkSession, base: str, seed: int = 123) -> DataFrame:
    return materialize(assign_split(prepare_strict(spark, base), "parcelid", seed))


def _score(model: ClusterRegression, df: DataFrame, target: str = "estimated") -> DataFrame:
    """RMSE per split in one grouped aggregate."""
    return model.transform(df).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), rmse(target, "prediction").alias("rmse"))


def cluster_regression_fit(spark: SparkSession, base: str, clustered_on: str = "estimated") -> DataFrame:
    """Fit one cluster-augmented model on the train split; one row per model term with the
    training RMSE."""
    rows = _split_rows(spark, base)
    features, k = CLUSTERINGS[clustered_on]
    train = rows.filter(F.col("split") == "train")
    fitted = fit_cluster_regressions(train, {clustered_on: kmeans(train, features, k)})[clustered_on]
    score = _score(fitted, train).collect()[0]
    terms = [(clustered_on, k, t, float(c), fitted.ranks.get(t, 1), float(score["rmse"]), int(score["rows"]))
             for t, c in fitted.model.terms()]
    return spark.createDataFrame(
        terms, "clustered_on string, k int, term string, coefficient double, rfe_rank int, "
               "train_rmse double, train_rows bigint")


def cluster_regression_score(spark: SparkSession, base: str, clustered_on: str = "estimated") -> DataFrame:
    """Fit on train, then score validate and test rows: RMSE per split."""
    rows = _split_rows(spark, base)
    features, k = CLUSTERINGS[clustered_on]
    train = rows.filter(F.col("split") == "train")
    fitted = fit_cluster_regressions(train, {clustered_on: kmeans(train, features, k)})[clustered_on]
    return _score(fitted, rows.filter(F.col("split") != "train")).select(
        F.lit(clustered_on).alias("clustered_on"), F.lit(k).alias("k"), "split", "rows", "rmse")


def cluster_regression_coefficients_by_split(spark: SparkSession, base: str) -> DataFrame:
    """The model clustered on the estimate, fitted on train and on train plus validate rows: are
    the selected features and their coefficients stable? Eliminated features have none."""
    rows = _split_rows(spark, base)
    train = rows.filter(F.col("split") == "train")
    features, k = CLUSTERINGS["estimated"]
    clustering = kmeans(train, features, k)
    centres = {f"cluster_{i}": float(c[0]) for i, c in enumerate(clustering.centers)}
    out = []
    for fitted_on, part in (("train", train), ("train+validate", rows.filter(F.col("split") != "test"))):
        fitted = fit_cluster_regressions(part, {"estimated": clustering})["estimated"]
        coefficients = dict(fitted.model.terms())
        out += [(fitted_on, term.replace("cluster_", "cluster "), coefficients.get(term), centres.get(term))
                for term in ["intercept", *fitted.candidates]]
    return spark.createDataFrame(out, "fitted_on string, term string, coefficient double, centre double")


def compare_cluster_models(spark: SparkSession, base: str) -> DataFrame:
    """Train and validate RMSE for four clusterings; the lowest validate RMSE is scored on
    test. ``uses_target`` flags clusterings that see the target or its inputs."""
    rows = _split_rows(spark, base)
    train = rows.filter(F.col("split") == "train")
    fitted = fit_cluster_regressions(train, kmeans_many(train, CLUSTERINGS))
    # All four models scored on every split in one grouped pass.
    scores = rows.groupBy("split").agg(*[rmse("estimated", m.prediction()).alias(name) for name, m in fitted.items()])
    by_split = {r["split"]: r for r in scores.collect()}
    results = [[name, k, ",".join(features), name in ("estimated", "logerror"),
                by_split["train"][name] if "train" in by_split else None,
                by_split["validate"][name] if "validate" in by_split else None]
               for name, (features, k) in CLUSTERINGS.items()]
    best = min((r for r in results if r[5] is not None), key=lambda r: r[5], default=None)
    test = by_split["test"][best[0]] if best is not None and "test" in by_split else None
    out = [tuple(r + [r is best, test if r is best else None]) for r in results]
    return spark.createDataFrame(
        out, "clustered_on string, k int, features string, uses_target boolean, train_rmse double, "
             "validate_rmse double, chosen boolean, test_rmse double")
