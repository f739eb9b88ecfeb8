"""Exact results on hand-sized fleets."""

import math

import pytest
from pyspark.sql import functions as F

from cyclewise.operators import cleaning, evaluation, features, profile, windows
from cyclewise.operators.datasets import standardization_stats

from fixtures import cycles, predictions, truth, two_units


def test_rolling_window_of_three(spark):
    rows = features.rolling_features(two_units(spark), window=3, sensors=["s2"]).orderBy("unit", "time").collect()
    means = [r.s2_mean for r in rows]
    stds = [r.s2_std for r in rows]
    assert means[:2] == [None, None] and means[5:] == [None, None]
    assert means[2:5] == pytest.approx([7 / 3, 14 / 3, 28 / 3])
    assert stds[2:5] == pytest.approx([1.527525, 3.055050, 6.110101], abs=1e-6)


def test_window_needs_every_value_present(spark):
    values = [1, 2, 4, None, 5, 6, 7]
    df = cycles(spark, [{"unit": 1, "time": t, "s2": v} for t, v in enumerate(values, start=1)])
    got = [r.s2_mean for r in features.rolling_features(df, window=3, sensors=["s2"]).orderBy("time").collect()]
    assert got[:3] == [None, None, pytest.approx(7 / 3)]
    assert got[3:6] == [None, None, None]
    assert got[6] == pytest.approx(6.0)


def test_missing_cycles_do_not_widen_the_window(spark):
    df = cycles(spark, [{"unit": 1, "time": t, "s2": float(t)} for t in (1, 2, 5, 9, 10)])
    got = [r.s2_mean for r in features.rolling_features(df, window=3, sensors=["s2"]).orderBy("time").collect()]
    assert got[2:] == pytest.approx([8 / 3, 16 / 3, 8.0])


def test_non_finite_readings_count_as_missing(spark):
    vals = [1.0, float("nan"), 3.0, float("inf"), 5.0, 6.0, 7.0]
    df = cycles(spark, [{"unit": 1, "time": t, "s2": v} for t, v in enumerate(vals, start=1)])
    got = [r.s2_mean for r in features.rolling_features(df, window=3, sensors=["s2"]).orderBy("time").collect()]
    assert got == [None] * 6 + [pytest.approx(6.0)]


def test_latest_snapshot_versus_last_row(spark):
    df = cycles(spark, [{"unit": 1, "time": t, "s2": v} for t, v in [(1, 5.0), (2, 7.0), (3, None)]])
    snap = features.latest_snapshot(df, window=1, sensors=["s2"])
    assert snap.first().os1 == 100.0
    last = features.last_cycle_rows(df).first()
    assert last.time == 3 and last.s2 is None


def test_copies_and_row_order_do_not_matter(spark):
    base = two_units(spark)
    messy = base.unionByName(base.filter("time % 2 = 0")).repartition(7)
    a = features.rolling_features(base, window=3, sensors=["s2"]).orderBy("unit", "time").collect()
    b = features.rolling_features(messy, window=3, sensors=["s2"]).orderBy("unit", "time").collect()
    assert a == b


def test_profile_of_two_units(spark):
    df = two_units(spark)
    var = {r.sensor: r.variance for r in profile.sensor_variance(df).collect()}
    assert var["s1"] == 0.0 and var["s2"] == pytest.approx(51.571429, abs=1e-6)
    corr = {r.sensor: r.corr for r in profile.sensor_rul_correlation(df).collect()}
    assert corr["s1"] is None and corr["s2"] == pytest.approx(-0.918860, abs=1e-6)
    life = profile.lifetime_summary(df).first()
    assert (life["count"], life.mean) == (2, 3.5)
    assert life.std == pytest.approx(2.121320, abs=1e-6)
    assert (life.q25, life.q50, life.q75) == pytest.approx((2.75, 3.5, 4.25))
    matrix = {(r.sensor_a, r.sensor_b): r.corr for r in profile.sensor_correlation_matrix(df).collect()}
    assert len(matrix) == 441 and matrix[("s1", "s1")] is None and matrix[("s2", "s2")] == 1.0


def test_interpolated_quartiles(spark):
    df = cycles(spark, [{"unit": u, "time": t} for u, life in enumerate([2, 3, 5, 10], 1) for t in range(1, life + 1)])
    life = profile.lifetime_summary(df).first()
    assert (life.q25, life.q50, life.q75) == pytest.approx((2.75, 4.0, 6.25))


def test_histogram_bins_and_empty_bins(spark):
    df = cycles(spark, [{"unit": 1, "time": t} for t in range(1, 5)] + [{"unit": 2, "time": t} for t in range(1, 6)])
    rows = profile.rul_histogram(df, bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 3]
    assert rows[0].bin_start == 0.0 and rows[-1].bin_end == 4.0
    assert sum(r["count"] for r in profile.rul_histogram(df).collect()) == 9


def test_density_matches_brute_force(spark):
    lives = {u: 40 + 10 * u for u in range(1, 4)}
    df = cycles(spark, [{"unit": u, "time": t} for u, life in lives.items() for t in range(1, life + 1)])
    rows = profile.rul_density(df).orderBy("point").collect()
    ruls = [life - t for life in lives.values() for t in range(1, life + 1)]
    n, lo, hi = len(ruls), min(ruls), max(ruls)
    mean = sum(ruls) / n
    h = math.sqrt(sum((r - mean) ** 2 for r in ruls) / (n - 1)) * n ** -0.2
    assert len(rows) == 200
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        want = sum(math.exp(-(((x - r) / h) ** 2) / 2) for r in ruls) / (n * h * math.sqrt(2 * math.pi))
        assert rows[k].x == pytest.approx(x) and rows[k].density == pytest.approx(want, rel=1e-9)
        assert rows[k].count_scale == pytest.approx(want * n * (hi - lo) / 30, rel=1e-9)


def test_standardization_uses_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = standardization_stats(df, ["a", "b"])
    assert stats["a"] == (2.0, 1.0) and stats["b"] == (5.0, 1.0)


def test_cap_keeps_null_and_negative(spark):
    p = predictions(spark, [("r", 1, None, 0), ("r", 2, -3.0, 0), ("r", 3, 125.0, 0), ("r", 4, 200.0, 0)])
    got = {r.unit: r.capped for r in evaluation.cap_predictions(p).collect()}
    assert got == {1: None, 2: -3.0, 3: 125.0, 4: 125.0}


def test_metrics_uncapped_and_capped(spark):
    t = truth(spark, [(1, 10), (2, 20), (3, 140), (4, 60)])
    p = predictions(spark, [("r", 1, 12.0, 0), ("r", 2, 18.0, 0), ("r", 3, 130.0, 0), ("r", 4, 50.0, 0)])
    m = evaluation.regression_metrics(p, t).first()
    assert (m.rmse, m.mae, m.r2) == pytest.approx((7.211103, 6.0, 0.980143), abs=1e-6)
    c = evaluation.regression_metrics(p, t, cap=125).first()
    assert (c.rmse, c.mae, c.r2) == pytest.approx((5.196152, 3.5, 0.986779), abs=1e-6)
    cases = {r.case: r.unit for r in evaluation.best_worst_cases(p, t).collect()}
    assert cases == {"best": 1, "worst": 3}


def test_r2_with_constant_truth(spark):
    t = truth(spark, [(1, 10), (2, 10)])
    exact = predictions(spark, [("r", 1, 10.0, 0), ("r", 2, 10.0, 0)])
    off = predictions(spark, [("r", 1, 11.0, 0), ("r", 2, 10.0, 0)])
    assert evaluation.regression_metrics(exact, t).first().r2 == 1.0
    assert evaluation.regression_metrics(off, t).first().r2 == 0.0
    one = predictions(spark, [("r", 1, 10.0, 0)])
    assert evaluation.regression_metrics(one, t).first().r2 is None


def test_current_prediction_is_latest_non_null(spark):
    p = predictions(spark, [("r", 1, 50.0, 1), ("r", 1, 40.0, 5), ("r", 1, None, 9), ("r", 2, None, 3)])
    cur = {r.unit: r.prediction for r in evaluation.current_predictions(p).collect()}
    assert cur == {1: 40.0}
    merged = {r.unit: (r.prediction, r.n_versions) for r in evaluation.latest_predictions_merge(p).collect()}
    assert merged == {1: (40.0, 3), 2: (None, 1)}
    again = evaluation.latest_predictions_merge(p.unionByName(p)).collect()
    assert sorted(again) == sorted(evaluation.latest_predictions_merge(p).collect())


def test_truth_coverage(spark):
    test = cycles(spark, [{"unit": 1, "time": 1}, {"unit": 2, "time": 1}, {"unit": 3, "time": 1}])
    t = truth(spark, [(1, 5), (1, 5), (3, 7), (3, 8), (4, 2)])
    got = {r.unit: (r.status, r.n_truth_rows) for r in cleaning.truth_coverage_check(test, t).collect()}
    assert got == {2: ("no_truth", 0), 3: ("conflicting_truth", 2), 4: ("no_readings", 1)}


def test_ordinal_positions_follow_order_only(spark):
    # made-up lines numbered across many partitions and tiny blocks
    df = spark.range(0, 20000, numPartitions=13).select(
        F.lit("f").alias("file_name"), (F.col("id") * 3 + 1).alias("line_no")
    )
    got = windows.ordinal_positions(df.repartition(9), "file_name", "line_no", block=257)
    bad = got.filter(F.col("position") != (F.col("line_no") - 1) / 3 + 1).count()
    assert bad == 0 and got.count() == 20000


def test_cycle_quality_counts(spark):
    rows = [{"unit": 1, "time": t, "s2": v} for t, v in [(1, None), (2, float("nan")), (4, 1.0)]]
    df = cycles(spark, rows)
    df = df.unionByName(df.filter("time = 1"))
    r = cleaning.cycle_quality_report(df, df.limit(0)).first()
    assert (r.n_rows, r.n_cycles, r.n_repeated, r.n_missing_cycles) == (4, 3, 1, 1)
    assert (r.n_null_cells, r.n_nonfinite_cells, r.has_full_window) == (1, 1, False)


def test_decile_of_life(spark):
    df = cycles(spark, [{"unit": 1, "time": t, "s2": float(t)} for t in range(1, 11)])
    got = {r.decile: (r.n, r.mean) for r in profile.sensor_trend_by_life_fraction(df, ["s2"]).collect()}
    assert got[9] == (2, 9.5) and got[1] == (1, 1.0) and 0 not in got
    assert math.isclose(sum(n for n, _ in got.values()), 10)
