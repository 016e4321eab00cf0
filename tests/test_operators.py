"""Edge cases of the operators, on small frames built by each test (odd rows included)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.functions.codes import code_as_text, text_as_number
from assayer.functions.dates import valid_date
from assayer.functions.features import estimate_from_log_error, log_error_from_estimate
from assayer.operators import missing as miss
from assayer.operators import outliers as out
from assayer.operators.chart_data import histogram
from assayer.operators.encode import one_hot
from assayer.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from assayer.operators.relational import rows_without_match


def frame(spark, values, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{name} double")


def brute_quantile(vals, p):
    s = sorted(vals)
    h = p * (len(s) - 1)
    f, c = math.floor(h), math.ceil(h)
    return s[f] + (h - f) * (s[c] - s[f])


def test_quartiles_of_one_to_four(spark):
    q = exact_quantiles(frame(spark, [1, 2, 3, 4]), ["x"], [0.25, 0.5, 0.75])["x"]
    assert (q[0.25], q[0.5], q[0.75]) == (1.75, 2.5, 3.25)


def test_quantiles_skip_nulls_and_nan_and_handle_empty(spark):
    df = frame(spark, [None, 5.0, float("nan"), 1.0])
    assert exact_quantiles(df, ["x"], [0.5])["x"][0.5] == 3.0
    assert exact_quantiles(frame(spark, [None, None]), ["x"], [0.5])["x"][0.5] is None


def test_bracketed_search_matches_brute_force_with_forced_refinement(spark):
    rng = np.random.default_rng(7)
    vals = list(np.round(rng.lognormal(3, 2, 5000), 1)) + [0.0] * 2000  # heavy ties at 0
    df = frame(spark, vals).repartition(4)
    probs = [0, 0.001, 0.25, 0.5, 0.75, 0.9995, 1]
    got = exact_quantiles(df, ["x"], probs, accuracy=200, refine_accuracy=200, max_collect=20)["x"]
    for p in probs:
        assert got[p] == pytest.approx(brute_quantile(vals, p), rel=1e-12)


def test_quantiles_of_unlike_columns_in_the_same_passes(spark):
    rng = np.random.default_rng(3)
    spread, few = rng.normal(0, 1e6, 3000), rng.integers(-1, 2, 3000)
    rows = [(float(x), int(y) if i % 3 else None, None, 5.0 if i == 7 else float("nan"))
            for i, (x, y) in enumerate(zip(spread, few))]
    df = spark.createDataFrame(rows, "spread double, few int, none double, one double").repartition(3)
    probs = [0, 0.1, 0.5, 0.999, 1]
    got, stats = exact_quantiles(df, df.columns, probs, accuracy=100, refine_accuracy=100, max_collect=10,
                                 extra={"n": F.count, "top": F.max})
    for k, name in enumerate(df.columns):
        present = [row[k] for row in rows if row[k] is not None and not math.isnan(row[k])]
        assert got[name] == {p: pytest.approx(brute_quantile(present, p), rel=1e-12) if present else None for p in probs}
        assert stats[name] == ({"n": len(present), "top": max(present)} if present else {})


def test_grouped_quantiles_keep_the_null_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 10.0), (None, 20.0), ("b", 7.0)], "g string, v double")
    rows = {r["g"]: r for r in grouped_exact_quantiles(df, "g", "v", [0.5]).collect()}
    assert rows["a"]["q0"] == 2.0 and rows[None]["q0"] == 15.0 and rows["b"]["count"] == 1


def test_grouped_quantiles_of_many_groups_and_a_frequent_value(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(1, 300, 6000), np.round(rng.normal(0, 5, 6000), 1))]
    rows += [(0, 1.5)] * 5000 + [(0, float(v)) for v in range(1000)] + [(300, None), (300, float("nan"))]
    got = {r["g"]: r for r in grouped_exact_quantiles(
        spark.createDataFrame(rows, "g int, v double").repartition(5), "g", "v", [0, 0.3, 0.99, 1]).collect()}
    assert len(got) == len({g for g, _ in rows})
    assert got[300]["count"] == 0 and got[300]["q1"] is None
    for g in set(got) - {300}:
        vals = [v for h, v in rows if h == g]
        assert got[g]["count"] == len(vals)
        for i, p in enumerate([0, 0.3, 0.99, 1]):
            assert got[g][f"q{i}"] == pytest.approx(brute_quantile(vals, p), rel=1e-12)


def test_rows_of_hot_and_missing_keys_are_kept_without_a_match(spark):
    left = spark.createDataFrame([(i, 7 if i < 50 else 8 if i < 90 else i) for i in range(100)] + [(100, None)], "id int, k int")
    right = spark.createDataFrame([(8,), (8,), (95,), (None,)], "k int")
    ids = {r.id for r in rows_without_match(left, right, "k", spread="id").collect()}
    assert ids == set(range(50)) | set(range(90, 101)) - {95}


def test_text_becomes_a_number_only_as_a_whole(spark):
    cases = {" 0100": 100.0, "0100\u00a0\n": 100.0, "1e3": 1000.0, "-.5": -0.5, "+7.": 7.0, "010D": None, "12f": None, "": None,
             "NaN": None, "Infinity": None, "1 2": None, "1.2.3": None, ".": None, "\u0661": None}
    df = spark.createDataFrame([(t,) for t in cases] + [(None,)], "t string")
    assert {r.t: r.n for r in df.select("t", text_as_number("t").alias("n")).collect()} == {**cases, None: None}


def test_fill_thresholds_round_half_to_even():
    assert miss.half_even_round(0.5 * 5) == 2
    assert miss.half_even_round(0.7 * 5) == 4


def test_sparse_columns_dropped_strictly_above_limit(spark):
    rows = [(1.0 if i >= 3 else None, 1.0 if i >= 4 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert miss.drop_sparse_columns(df, 0.3).columns == ["a"]
    report = {r["column_name"]: r for r in miss.sparse_column_report(df, 0.3).collect()}
    assert report["a"]["kept"] and not report["b"]["kept"]
    empty = miss.sparse_column_report(df.limit(0), 0.3).collect()
    assert all(r["missing_fraction"] is None and r["kept"] for r in empty)


def test_median_and_mode_imputation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (3.0, 3.0), (3.0, 3.0), (None, None)], "m double, c double")
    filled = miss.impute(df, ["m"], ["c"]).collect()
    assert filled[-1]["m"] == 2.0 and filled[-1]["c"] == 1.0


def test_iqr_count_accepts_a_value_on_the_fence(spark):
    count = lambda vals: out.outlier_counts(frame(spark, vals), ["x"], k=5.0).collect()[0]["iqr_outliers"]
    assert count([1, 2, 3, 4, 14]) == 0
    assert count([1, 2, 3, 4, 15]) == 1


def test_zscore_count_is_zero_for_a_constant_column(spark):
    r = out.outlier_counts(frame(spark, [5, 5, 5]), ["x"]).collect()[0]
    assert r["zscore_outliers"] == 0 and r["percentile_outliers"] == 0


def test_strict_fence_drops_a_value_on_the_fence(spark):
    kept = out.drop_outside_fences(frame(spark, [1, 2, 3, 4, 10]), ["x"], 3.0)
    assert sorted(r[0] for r in kept.collect()) == [1, 2, 3, 4]


def test_zero_iqr_column_is_not_fenced_unless_asked(spark):
    df = frame(spark, [5, 5, 5, 5, 9])
    assert out.drop_outside_fences(df, ["x"], 3.0).count() == 5
    assert out.drop_outside_fences(df, ["x"], 3.0, skip_zero_iqr=False).count() == 0


def test_upper_trim_keeps_fence_and_low_tail(spark):
    assert out.trim_upper_tail(frame(spark, [1, 2, 3, 4, 14]), "x", 5.0).count() == 5
    assert out.trim_upper_tail(frame(spark, [-100, 2, 3, 4, 5]), "x", 5.0).count() == 5


def test_two_pass_upper_masking_refits_between_passes(spark):
    df = frame(spark, [1, 2, 3, 4, 20, 1000])
    one = sorted((r[0] is None, r[0]) for r in out.mask_upper_tail(df, ["x"], 5.0, passes=1).collect())
    two = [r[0] for r in out.mask_upper_tail(df, ["x"], 5.0, passes=2).collect()]
    assert one[-1] == (True, None) and 20.0 in [v for _, v in one]
    assert two.count(None) == 2


def test_mask_lowest_blanks_ties_with_the_second_smallest(spark):
    df = frame(spark, [-3, -1, -1, 0, None])
    vals = [r[0] for r in out.mask_lowest(df, "x", 2).collect()]
    assert vals == [None, None, None, 0.0, None]
    assert [r[0] for r in out.mask_lowest(frame(spark, [4, None]), "x", 2).collect()] == [None, None]


def test_one_hot_fitted_categories_give_zeros_for_unknown(spark):
    df = spark.createDataFrame([("a",), ("d",), (None,)], "c string")
    rows = one_hot(df, "c", {"a": "is_a", "b": "is_b", "c": "is_c"}).collect()
    assert [(r.is_a, r.is_b, r.is_c) for r in rows] == [(1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_histogram_closes_the_last_bin_and_lists_empty_bins(spark):
    rows = histogram(frame(spark, [0, 10]), "x", 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[9]["count"] == 1 and rows[0]["count"] == 1 and rows[5]["count"] == 0
    same = histogram(frame(spark, [3, 3]), "x", 10).orderBy("bin").collect()
    assert same[0]["count"] == 2 and all(r["lower"] == r["upper"] == 3.0 for r in same)


def test_estimate_and_log_error_round_trip(spark):
    df = spark.createDataFrame([(100.0, 1.0)], "v double, e double")
    r = df.select(estimate_from_log_error("v", "e").alias("est")).collect()[0]["est"]
    assert r == pytest.approx(1000.0)
    back = df.select(log_error_from_estimate(F.lit(1000.0), "v").alias("b"),
                     log_error_from_estimate(F.lit(1000.0), "v", base=math.e).alias("n")).collect()[0]
    assert back["b"] == pytest.approx(1.0) and back["n"] == pytest.approx(2.302585, abs=1e-6)


def test_valid_dates_are_strict(spark):
    vals = ["2017-02-30", " 2017-01-05", "2017-1-5", "01/05/2017", "", None, "2017-12-31 "]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r[0] for r in df.select(valid_date("d")).collect()]
    assert [str(g) if g else None for g in got] == [None, "2017-01-05", None, None, None, None, "2017-12-31"]


def test_codes_as_text(spark):
    df = frame(spark, [96051.0, 12.5, None, float("nan"), -3.0])
    assert [r[0] for r in df.select(code_as_text("x")).collect()] == ["96051", "12.5", None, None, "-3"]


def test_sorted_order_statistics_match_brute_force(spark):
    rng = np.random.default_rng(9)
    vals = list(np.round(rng.normal(50, 20, 3000), 0)) + [None] * 10
    df = frame(spark, vals).repartition(5)
    present = [v for v in vals if v is not None]
    probs = [i / 100 for i in range(101)]
    got = exact_quantiles(df, ["x"], probs, sort_above=0)["x"]
    for p in probs:
        assert got[p] == pytest.approx(brute_quantile(present, p), rel=1e-12)


def test_casts_labels_and_type_selection(spark):
    from assayer.functions.codes import label
    from assayer.operators.relational import cast_columns, select_by_type

    df = spark.createDataFrame([("1.5", 3, "a"), ("x", 4, "b")], "s string, n int, t string")
    assert [r.s for r in cast_columns(df, ["s"], lenient=True).collect()] == [1.5, None]
    assert select_by_type(df, "numeric").columns == ["n"]
    assert select_by_type(df, "non-numeric", exclude=["t"]).columns == ["s"]
    assert [r[0] for r in df.select(label("cluster ", "n")).collect()] == ["cluster 3", "cluster 4"]


def test_split_hot_join_equals_a_plain_join(spark):
    from assayer.operators.relational import split_hot_join

    left = spark.createDataFrame([(i, 7 if i % 3 else i, float(i)) for i in range(600)] + [(1000, None, 1.0)],
                                 "sale long, k long, v double")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "z")], "k long, r string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, left.join(right, "k", how).select("sale", "k", "r").collect()), key=str)
        got = sorted(map(tuple, split_hot_join(left, right, "k", how, share=0.1, salts=8, spread="sale")
                         .select("sale", "k", "r").collect()), key=str)
        assert got == want
