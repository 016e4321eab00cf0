"""k-means fixed points and model jobs, checked by invariants and independent NumPy fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from assayer.plans import modelling
from assayer.plans.strict import prepare_strict
from assayer.runtime import materialize


def check_fixed_point(points: np.ndarray, centers: np.ndarray, sizes, sse=None, rel=1e-9):
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(2)
    lab = d.argmin(1)
    assert list(np.bincount(lab, minlength=len(centers))) == list(sizes)
    assert all(s > 0 for s in sizes)
    for j in range(len(centers)):
        assert centers[j] == pytest.approx(points[lab == j].mean(0), rel=rel)
    if sse is not None:
        assert sse == pytest.approx(d.min(1).sum(), rel=rel)


def test_location_segments_are_consistent(spark, sf001):
    strict = materialize(prepare_strict(spark, sf001))
    fit, labelled = modelling.location_segments(strict, 6)
    pts = np.array([(r.latitude, r.longitude) for r in strict.select("latitude", "longitude").collect()])
    check_fixed_point(pts, np.array(fit.centers), fit.sizes, fit.sse)
    counts = {r.cluster: r["count"] for r in labelled.groupBy("cluster").count().collect()}
    assert [counts[j] for j in range(6)] == fit.sizes


def test_value_model_matches_numpy_fitted_values(spark, sf001):
    strict = materialize(prepare_strict(spark, sf001))
    feats = modelling.VALUE_FEATURES
    rows = strict.select(*feats, "estimated").collect()
    X = np.array([[r[f] for f in feats] for r in rows], dtype=float)
    y = np.array([r["estimated"] for r in rows])
    A = np.column_stack([np.ones(len(X)), X])
    ref = np.linalg.lstsq(A, y, rcond=None)[0]
    terms = dict(modelling.fit_linear(strict, feats, "estimated").terms())
    ours = np.array([terms["intercept"]] + [terms[f] for f in feats])
    assert A @ ours == pytest.approx(A @ ref, rel=1e-6, abs=1e-3)
    ind = feats.index("LA")
    assert abs(sum(ours[1 + ind: 4 + ind])) < 1e-6 * max(1.0, abs(ours[1 + ind:4 + ind]).max())


def test_rfe_job_ranks_every_candidate(spark, sf001):
    rows = modelling.rfe_select(spark, sf001).collect()
    assert sum(r.selected for r in rows) == 9
    assert sorted(r.rank for r in rows) == [1] * 9 + [2, 3]


def test_compare_cluster_models_scores_only_the_winner_on_test(spark, sf001):
    rows = modelling.compare_cluster_models(spark, sf001).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: r.validate_rmse)
    assert best.chosen and best.test_rmse is not None
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_log_error_of_model_counts_every_row(spark, sf001):
    r = modelling.log_error_of_model(spark, sf001).collect()[0]
    strict_rows = prepare_strict(spark, sf001).count()
    assert r.rows == strict_rows and 0 <= r.undefined_rows <= r.rows


def test_every_single_family_record_is_scored(spark, sf001):
    from assayer.plans.common import single_family_properties

    rows = modelling.score_parcel_roll(spark, sf001).collect()
    assert len(rows) == single_family_properties(spark, sf001).count()
    terms = {r.term: r.coefficient for r in modelling.ols_value_model(spark, sf001).collect()}
    roll = {r.id: r for r in single_family_properties(spark, sf001).collect()}
    for r in rows[:500]:
        p = roll[r.id]
        inputs = [p.bathroomcnt, p.bedroomcnt, p.calculatedfinishedsquarefeet, p.latitude, p.longitude, p.lotsizesquarefeet,
                  p.yearbuilt, p.taxamount, p.fips]
        if any(x is None for x in inputs) or not p.taxvaluedollarcnt:
            assert r.predicted_estimate is None and r.predicted_logerror is None
            continue
        values = [*inputs[:6], 2017 - p.yearbuilt, 100 * p.taxamount / p.taxvaluedollarcnt,
                  *[float(p.fips == code) for code in (6037, 6059, 6111)]]
        want = terms["intercept"] + sum(terms[f] * v for f, v in zip(modelling.VALUE_FEATURES, values))
        assert r.predicted_estimate == pytest.approx(want, rel=1e-7, abs=1e-2)


def test_coefficients_by_split_keep_twelve_features_each(spark, sf001):
    rows = modelling.cluster_regression_coefficients_by_split(spark, sf001).collect()
    for fitted_on in ("train", "train+validate"):
        own = {r.term: r for r in rows if r.fitted_on == fitted_on}
        assert len(own) == 18 and sum(r.coefficient is not None for r in own.values()) == 13
        centres = [own[f"cluster {i}"].centre for i in range(6)]
        assert centres == sorted(centres) and own["age"].centre is None
