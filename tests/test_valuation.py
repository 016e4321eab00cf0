"""Valuation jobs against plain versions over the same cleaned rows, and the roll merged in many deliveries."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayer.plans import roll, valuation
from assayer.plans.extracts import extract_single_family_sales
from assayer.plans.modelling import VALUE_FEATURES
from assayer.plans.strict import prepare_split_scale, prepare_strict
from assayer.sources.tables import read_properties


@pytest.fixture(scope="module")
def strict(spark, sf001) -> pd.DataFrame:
    return prepare_strict(spark, sf001).toPandas()


def fitted_rmse(train: pd.DataFrame, test: pd.DataFrame, features: list[str]) -> float:
    """Error of least squares on standardised features; the prediction is the same for any solution."""
    mean, spread = train[features].mean(), train[features].std(ddof=0).replace(0, 1)
    matrix = lambda rows: np.column_stack([np.ones(len(rows)), (rows[features] - mean) / spread])
    terms = np.linalg.lstsq(matrix(train), train["estimated"], rcond=1e-10)[0]
    return float(np.sqrt(np.mean((matrix(test) @ terms - test["estimated"]) ** 2)))


def test_each_month_is_scored_by_earlier_sales(spark, sf001, strict):
    sales = extract_single_family_sales(spark, sf001).toPandas()
    day = pd.to_datetime(sales["transactiondate"].str.strip().where(lambda x: x.str.fullmatch(r"\d{4}-\d\d-\d\d")), errors="coerce")
    sales = sales.assign(day=day).sort_values(["day", "sale_id", "property_id"], na_position="first").drop_duplicates("parcelid")
    rows = strict.merge(sales[["parcelid", "day"]], on="parcelid").dropna(subset=["day"])
    rows["month"] = rows["day"].dt.to_period("M").dt.to_timestamp().dt.date
    found = {r.month: r for r in valuation.backtest_value_model(spark, sf001).collect()}
    assert set(found) == set(rows["month"])
    for month, own in rows.groupby("month"):
        train, r = rows[rows["month"] < month], found[month]
        assert (r.train_rows, r.test_rows) == (len(train), len(own))
        if len(train) <= 12:
            assert r.model_rmse is None and (r.baseline_rmse is None) == (not len(train))
        else:
            assert r.model_rmse == pytest.approx(fitted_rmse(train, own, VALUE_FEATURES), rel=1e-6)
            assert r.baseline_rmse == pytest.approx(np.sqrt(np.mean((own["estimated"] - train["estimated"].mean()) ** 2)), rel=1e-9)


def test_region_prices_come_from_other_homes(spark, sf001, strict):
    props = read_properties(spark, sf001).where("propertylandusetypeid = 261").toPandas()
    props = props[~props["parcelid"].isin(strict["parcelid"]) & (props["calculatedfinishedsquarefeet"] > 0)].dropna(subset=["taxvaluedollarcnt"])
    props["price"] = props["taxvaluedollarcnt"] / props["calculatedfinishedsquarefeet"]
    rows = strict.merge(prepare_split_scale(spark, sf001).select("parcelid", "split").toPandas(), on="parcelid")
    for name, code in (("city_price", "regionidcity"), ("zip_price", "regionidzip")):
        rows[name] = rows[code].astype(float).map(props.groupby(code)["price"].median()).fillna(props["price"].median())
    found = {(r.model, r.split): r for r in valuation.region_price_model(spark, sf001).collect()}
    assert len(found) == 6
    for (model, split), r in found.items():
        own = rows[rows["split"] == split]
        features = VALUE_FEATURES + (["city_price", "zip_price"] if model == "regional" else [])
        assert r.rows == len(own)
        assert r.rmse == pytest.approx(fitted_rmse(rows[rows["split"] == "train"], own, features), rel=1e-6)


def test_slices_are_tested_against_all_other_sales(spark, sf001, strict):
    levels = pd.DataFrame({"county": np.select([strict["LA"] == 1, strict["Orange"] == 1, strict["Ventura"] == 1], ["LA", "Orange", "Ventura"], "other")})
    for name in valuation.SLICED:
        levels[name] = (1 + sum((strict[name] > strict[name].quantile(q)).astype(int) for q in (0.25, 0.5, 0.75))).astype(str)
    want = {}
    for used in [*combinations(levels, 1), *combinations(levels, 2)]:
        for values, own in strict.groupby([levels[name] for name in used])["logerror"]:
            rest = strict["logerror"].drop(own.index)
            spread = np.sqrt(own.var() / len(own) + rest.var() / len(rest)) if min(len(own), len(rest)) > 1 else 0
            key = tuple(x for pair in zip(used, values) for x in pair) + (None,) * (4 - 2 * len(used))
            want[key] = len(own), own.mean(), (own.mean() - rest.mean()) / spread if spread else None
    found = {tuple(r)[:4]: tuple(r)[4:] for r in valuation.logerror_slices(spark, sf001).collect()}
    assert set(found) == set(want)
    for key, row in found.items():
        assert row == pytest.approx(want[key], rel=1e-7), key


def test_deliveries_in_any_order_give_the_same_roll(spark, data_dir, scratch):
    """Records arrive in five random deliveries, some of them twice."""
    delivered = read_properties(spark, f"{data_dir}/sf0.001")
    records = delivered.withColumn("parcelid", F.col("parcelid") % 300)
    whole = roll.merge_delivery(spark, f"{scratch}/once", records)
    for number in (3, 0, 4, 1, 2):
        part = records.where((F.hash("id") % 5 == number) | (F.hash("id") % 5 == -number) | (F.col("id") % 7 == number))
        assert roll.merge_delivery(spark, f"{scratch}/parts", part)
    assert whole and not roll.merge_delivery(spark, f"{scratch}/parts", records)
    once, parts = roll.tables(spark, f"{scratch}/once"), roll.tables(spark, f"{scratch}/parts")
    for a, b in zip(once, parts):
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    parcels = records.select("parcelid").distinct().count()
    assert once[0].count() == parcels and once[1].count() == records.count() - parcels
