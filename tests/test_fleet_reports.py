"""Survival, alerts, age guesses, glitches and normalized features on hand-worked fleets."""

import math

import pytest

from cyclewise.operators import evaluation, profile, survival

from fixtures import cycles, predictions, truth


def ends(spark, lives):
    """A log with the first and the last cycle of each unit, the last one twice."""
    return cycles(spark, [{"unit": u, "time": t} for u, life in lives.items() for t in (1, life, life)])


def test_survival_counts_engines_that_still_run(spark):
    curve = survival.fleet_survival_curve(ends(spark, {1: 10, 2: 20, 3: 20, 4: 30}), ends(spark, {1: 10, 2: 25}))
    got = [tuple(r)[1:] for r in curve.orderBy("time").collect()]
    # At 10 all six are at risk, also the one that leaves there; at 30 only the last.
    assert got == [(10, 6, 1, pytest.approx(5 / 6)), (20, 4, 2, pytest.approx(5 / 12)), (30, 1, 1, 0.0)]


def test_survival_without_failures_is_empty(spark):
    assert survival.fleet_survival_curve(ends(spark, {}), ends(spark, {1: 9})).isEmpty()


def test_alerts_are_caught_missed_or_needless(spark):
    scored = predictions(spark, [("m", 1, 10.0, 0), ("m", 2, 95.5, 0), ("m", 3, -4.0, 0), ("m", 4, 200.0, 0), ("m", 5, None, 0)])
    real = truth(spark, [(1, 20), (2, 30), (3, 300), (4, 500), (5, 1), (1, 20)])
    got = {r.threshold: tuple(r)[2:] for r in evaluation.alert_accuracy(scored, real).collect()}
    assert sorted(got) == list(range(10, 121, 10))
    assert got[10] == (0, 2, 0, 0, 2, 0.0, None) and got[20] == (1, 2, 1, 0, 1, 0.5, 1.0)
    assert got[30] == (2, 2, 1, 1, 1, 0.5, 0.5) and got[100] == (2, 3, 2, 0, 1, pytest.approx(2 / 3), 1.0)
    counts = [got[t][:2] for t in sorted(got)]
    assert all(a <= c and b <= d for (a, b), (c, d) in zip(counts, counts[1:]))


def test_guesses_use_only_engines_that_outlived_the_age(spark):
    train = ends(spark, {1: 100, 2: 120, 3: 150, 4: 400})
    got = {r.unit: r.guess for r in survival.age_guesses(train, ends(spark, {7: 50, 8: 100, 9: 130, 10: 400})).collect()}
    assert got == {7: 85.0, 8: 50.0, 9: 145.0}  # the middle two of 50, 70, 100, 350; of 20, 50, 300; of 20 and 270


def test_density_of_none_or_one_row_is_empty(spark):
    one = cycles(spark, [{"unit": 1, "time": 5}])
    assert profile.rul_density(one).isEmpty() and profile.rul_density(one.limit(0)).isEmpty()
