"""How well homes are valued: the value model over time and with local price levels, and where the
supplied estimate errs most, and what nearby sales say. All jobs read the strictly cleaned sales."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.codes import COUNTY_INDICATORS, code_as_text
from assayer.functions.dates import valid_date
from assayer.functions.features import ratio
from assayer.functions.missing import present_value
from assayer.operators.evaluate import rmse
from assayer.operators.nearest import nearest_points
from assayer.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from assayer.operators.regression import combined, moments, moments_by, solve
from assayer.operators.relational import rows_without_match
from assayer.operators.split import assign_split
from assayer.plans.common import single_family_properties
from assayer.plans.extracts import extract_single_family_sales
from assayer.plans.modelling import VALUE_FEATURES, strict_rows
from assayer.plans.strict import earliest_sales
from assayer.runtime import broadcast_if_small, materialize

SPLITS = ("train", "validate", "test")
# Attributes whose combinations are searched for large errors, in reporting order.
SLICED = ["house_size", "lotsize", "age", "actual_value", "tax_rate"]


def backtest_value_model(spark: SparkSession, base: str) -> DataFrame:
    """For each month, the value model trained on all earlier sales and scored on that month's.

    The moments of every month are taken in one pass and added up month by month, so no month costs a
    pass of its own and none sees later sales. A model needs more rows than it has coefficients.
    """
    dated = earliest_sales(extract_single_family_sales(spark, base)).select(
        "parcelid", F.trunc(valid_date("transactiondate"), "month").alias("month")).where("month is not null")
    rows = materialize(strict_rows(spark, base).join(dated, "parcelid"))
    months = moments_by(rows, VALUE_FEATURES, "estimated", "month")
    models, before = [], None
    for month in sorted(months):
        trained = solve(before, VALUE_FEATURES) if before is not None and before.n > len(VALUE_FEATURES) + 1 else None
        models.append((month, before.n if before else 0, float(before.mean[-1]) if before else None,
                       [trained.intercept, *trained.coefficients] if trained else None))
        before = combined(before, months[month]) if before else months[month]
    table = spark.createDataFrame(models, "month date, train_rows long, mean double, terms array<double>")
    prediction = F.col("terms")[0]
    for i, feature in enumerate(VALUE_FEATURES):
        prediction = prediction + F.col("terms")[i + 1] * F.col(feature)
    scored = rows.join(F.broadcast(table), "month")
    return scored.groupBy("month", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), rmse("estimated", prediction).alias("model_rmse"),
        rmse("estimated", "mean").alias("baseline_rmse"))


def region_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Does the price level of a home's city and zip code improve the value model?

    Price levels are medians of value per square foot over homes outside the model's rows, so no
    home's own value reaches its features.
    """
    rows = assign_split(strict_rows(spark, base), "parcelid", 123)
    price = ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet")
    others = (rows_without_match(single_family_properties(spark, base), rows, "parcelid", spread="id")
              .where("calculatedfinishedsquarefeet > 0 and taxvaluedollarcnt is not null")
              .select(code_as_text("regionidcity").alias("regionidcity"), code_as_text("regionidzip").alias("regionidzip"), price.alias("price")))
    others = materialize(others)
    overall = exact_quantiles(others, ["price"], [0.5])["price"][0.5] or 0.0
    levels = {name: grouped_exact_quantiles(others.where(F.col(code).isNotNull()), code, "price", [0.5]).select(code, F.col("q0").alias(name))
              for name, code in (("city_price", "regionidcity"), ("zip_price", "regionidzip"))}
    for (name, level), code in zip(broadcast_if_small(levels).items(), ("regionidcity", "regionidzip")):
        rows = rows.join(level, code, "left").withColumn(name, F.coalesce(name, F.lit(overall)))
    rows = materialize(rows)
    features = {"plain": VALUE_FEATURES, "regional": [*VALUE_FEATURES, "city_price", "zip_price"]}
    found = moments(rows.where("split = 'train'"), features["regional"], "estimated")
    scores = {}
    if found.n:
        models = {name: solve(found, used) for name, used in features.items()}
        scores = {row["split"]: row for row in rows.groupBy("split").agg(*[rmse("estimated", m.prediction()).alias(n) for n, m in models.items()]).collect()}
    sizes = {row["split"]: row["count"] for row in rows.groupBy("split").count().collect()}
    return spark.createDataFrame([(name, split, sizes.get(split, 0), scores[split][name] if split in scores else None)
                                  for name in features for split in SPLITS], "model string, split string, rows long, rmse double")


class _Errors:
    """Count, mean and squared deviations of many cells' log errors, to be taken together in any choice."""

    def __init__(self, cells: list) -> None:
        self.n, self.mean, self.squares, self.low, self.high = (
            np.array([cell[name] for cell in cells], float) for name in ("n", "mean", "squares", "low", "high"))

    def of(self, chosen: np.ndarray) -> tuple[int, float | None, float | None]:
        """Rows, mean and sample variance of the chosen cells."""
        n = self.n[chosen].sum()
        if not n:
            return 0, None, None
        mean = float((self.n[chosen] * self.mean[chosen]).sum() / n)
        if n < 2 or self.low[chosen].min() == self.high[chosen].max():
            return int(n), mean, 0.0 if n > 1 else None
        squares = self.squares[chosen] + self.n[chosen] * (self.mean[chosen] - mean) ** 2
        return int(n), mean, float(squares.sum() / (n - 1))


def logerror_slices(spark: SparkSession, base: str) -> DataFrame:
    """Mean log error of every slice by one or two home attributes, tested against all other sales.

    The sales are summed up once by county and quartiles of all attributes (at most 4,096 cells); every
    slice and its complement are put together from these cells.
    """
    rows = strict_rows(spark, base)
    quartiles = exact_quantiles(rows, SLICED, [0.25, 0.5, 0.75])
    county = F.coalesce(*[F.when(F.col(name) == 1, name) for name in COUNTY_INDICATORS], F.lit("other"))
    levels = [county.alias("county")]
    for name in SLICED:
        level = F.lit("4")
        for number, p in (("3", 0.75), ("2", 0.5), ("1", 0.25)):
            level = F.when(F.col(name) <= F.lit(quartiles[name][p]), number).otherwise(level)
        levels.append(level.alias(name))
    cells = rows.select(*levels, present_value(F.col("logerror")).alias("error")).groupBy("county", *SLICED).agg(
        F.count("error").alias("n"), F.avg("error").alias("mean"), (F.var_pop("error") * F.count("error")).alias("squares"),
        F.min("error").alias("low"), F.max("error").alias("high")).collect()
    errors, names = _Errors(cells), ["county", *SLICED]
    level_of = {name: np.array([cell[name] for cell in cells]) for name in names}
    out = []
    for used in [*combinations(names, 1), *combinations(names, 2)]:
        for values in sorted(set(zip(*[level_of[name].tolist() for name in used]))):
            inside = np.all([level_of[name] == value for name, value in zip(used, values)], axis=0)
            n1, m1, v1 = errors.of(inside)
            n2, m2, v2 = errors.of(~inside)
            spread = (v1 / n1 + v2 / n2) ** 0.5 if n1 > 1 and n2 > 1 else 0.0
            pairs = [x for pair in zip(used, values) for x in pair] + [None] * (4 - 2 * len(used))
            out.append((*pairs, n1, m1, (m1 - m2) / spread if spread else None))
    return spark.createDataFrame(out, "attribute_a string, level_a string, attribute_b string, level_b string, sales long, "
                                      "mean_logerror double, t_statistic double")


def comparable_sales(spark: SparkSession, base: str, homes: int = 5) -> DataFrame:
    """Every single-family record valued by the ``homes`` sold homes nearest to it, its own sale aside.

    The estimate is the median price per square foot of those homes times the record's size, a check on the
    linear model that an owner can follow. Distances are in the units of the stored coordinates.
    """
    sold = strict_rows(spark, base).where("house_size > 0").selectExpr(
        "parcelid as key", "latitude as y", "longitude as x", "estimated / house_size as value")
    roll = single_family_properties(spark, base).selectExpr(
        "id", "parcelid as key", "latitude as y", "longitude as x", "calculatedfinishedsquarefeet as value")
    prices = F.array_sort("found.value")
    middle = (F.get(prices, F.floor((F.size(prices) - 1) / 2)) + F.get(prices, F.floor(F.size(prices) / 2))) / 2
    return nearest_points(roll, sold, homes).select(
        "id", F.col("key").alias("parcelid"), F.col("found.key").alias("comparables"),
        F.sqrt(F.get("found.square", F.size("found") - 1)).alias("farthest_distance"),
        (middle * F.col("value")).alias("comparable_estimate"))
