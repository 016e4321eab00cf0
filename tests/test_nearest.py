"""Nearest points against a plain search over all pairs, in dense towns, on shared positions and far away."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from assayer.operators import nearest
from assayer.plans.strict import prepare_strict
from assayer.plans.valuation import comparable_sales
from assayer.sources.tables import read_properties

SHAPE = "id long, key long, y double, x double, value double"


def plain(asked: pd.DataFrame, points: pd.DataFrame, k: int) -> dict[int, list[tuple[float, int]]]:
    out = {}
    for row in asked.itertuples():
        square = (points["y"] - row.y) ** 2 + (points["x"] - row.x) ** 2
        pairs = sorted((d, key) for d, key in zip(square, points["key"]) if key != row.key and d == d)
        out[row.id] = pairs[:k]
    return out


def frame(rng: np.random.Generator, n: int, first_id: int) -> pd.DataFrame:
    """A town that holds half of all rows, a street with one latitude, a shared position, wide country and far-off rows."""
    kind = rng.choice(5, n, p=[0.5, 0.15, 0.2, 0.1, 0.05])
    y = np.choose(kind, [rng.integers(0, 40, n), 500, 700, rng.integers(0, 5000, n), -90000]).astype(float)
    x = np.choose(kind, [rng.integers(0, 40, n), rng.integers(0, 3000, n), 700, rng.integers(0, 5000, n), 80000]).astype(float)
    rows = pd.DataFrame({"id": np.arange(n) + first_id, "key": rng.permutation(n), "y": y, "x": x, "value": 1.0})
    rows.loc[rng.choice(n, 5, replace=False), "y"] = None
    return rows


@pytest.mark.parametrize("n,tile_points", [(0, 10), (3, 10), (700, 8), (700, 2), (700, 1000)])
def test_nearest_points_equal_a_search_over_all_pairs(spark, monkeypatch, n, tile_points):
    monkeypatch.setattr(nearest, "ROWS_PER_COPY", 30)
    rng = np.random.default_rng(n + tile_points)
    points, asked = frame(rng, max(n, 5), 0).head(n), frame(rng, 400, 1000)
    found = nearest.nearest_points(spark.createDataFrame(asked, SHAPE), spark.createDataFrame(points, SHAPE), 5, tile_points)
    got = {r.id: [(p.square, p.key) for p in r.found] for r in found.collect()}
    assert got == plain(asked, points, 5)


def test_every_record_is_valued_by_its_nearest_sales(spark, data_dir):
    base = f"{data_dir}/odd"
    sold = prepare_strict(spark, base).where("house_size > 0").toPandas()
    sold = sold.assign(key=sold["parcelid"], y=sold["latitude"], x=sold["longitude"])
    price = (sold["estimated"] / sold["house_size"]).set_axis(sold["parcelid"])
    roll = read_properties(spark, base).where("propertylandusetypeid = 261").toPandas()
    want = plain(roll.assign(key=roll["parcelid"], y=roll["latitude"], x=roll["longitude"]), sold, 5)
    size = roll.set_index("id")["calculatedfinishedsquarefeet"]
    rows = comparable_sales(spark, base).collect()
    assert len(rows) == len(roll) and {r.id for r in rows} == set(want)
    for r in rows:
        near = want[r.id]
        assert r.comparables == [key for _, key in near]
        assert r.farthest_distance == (pytest.approx(near[-1][0] ** 0.5) if near else None)
        estimate = price[r.comparables].median() * size[r.id]
        assert r.comparable_estimate == (None if np.isnan(estimate) else pytest.approx(estimate))
