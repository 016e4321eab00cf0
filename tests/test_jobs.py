"""Jobs whose results are checked against their definitions by brute force."""

from __future__ import annotations

import numpy as np

from assayer.plans import extracts, parcel_jobs


def test_approximate_quantiles_meet_their_rank_error(spark, sf001):
    rows = parcel_jobs.approx_column_quantiles(spark, sf001).collect()
    props = spark.read.parquet(f"{sf001}/properties_2017.parquet").toPandas()
    for col in parcel_jobs.QUANTILE_COLUMNS:
        vals = np.sort(props[col].dropna().to_numpy())
        n = len(vals)
        got = sorted((r.p, r.value) for r in rows if r.column_name == col)
        assert [v for _, v in got] == sorted(v for _, v in got)
        for p, v in got:
            assert v in set(vals)
            below, at_or_below = np.sum(vals < v), np.sum(vals <= v)
            assert below < (p + 0.001) * n and at_or_below >= (p - 0.001) * n


def test_split_shares_on_the_parcel_roll(spark, sf001):
    got = {r.split: r["count"] for r in parcel_jobs.split_three_way(spark, sf001).groupBy("split").count().collect()}
    n = sum(got.values())
    assert n >= 10_000
    assert abs(got["train"] / n - 0.64) < 0.01 and abs(got["validate"] / n - 0.16) < 0.01


def test_saved_extract_is_identical_on_rerun(spark, sf001, scratch):
    first = extracts.extract_single_family_sales(spark, sf001, root=f"{scratch}/x").orderBy("sale_id", "property_id")
    again = extracts.extract_single_family_sales(spark, sf001, root=f"{scratch}/x").orderBy("sale_id", "property_id")
    assert first.collect() == again.collect()


def test_single_family_filter_reaches_the_scan(spark, sf001):
    plan = parcel_jobs.mappable_single_family_parcels(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(propertylandusetypeid,261.0)" in plan
