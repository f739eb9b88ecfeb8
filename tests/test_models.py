"""Model invariants on small fits: one finite prediction per test unit, caps hold, attributions add up."""

import math

import numpy as np
import pytest

from cyclewise.operators import datasets
from cyclewise.sources import tables


def _units_with_truth(spark, data_dir):
    test_units = tables.test_cycles(spark, data_dir).select("unit").distinct()
    truth_units = tables.test_truth(spark, data_dir).select("unit").distinct()
    return {r.unit for r in test_units.join(truth_units, "unit").collect()}


def brute_tree(x, y, depth, penalty, rate):
    """The best splits of one tree by trying every value of every feature; returns a prediction per row."""
    if depth == 0:
        return [rate * sum(y) / (len(y) + penalty)] * len(y)

    def score(part):
        return sum(part) ** 2 / (len(part) + penalty) if part else 0.0

    best = max(
        ((score([b for a, b in zip(x, y) if a[f] <= cut]) + score([b for a, b in zip(x, y) if a[f] > cut]) - score(y), -f, -cut)
         for f in range(len(x[0])) for cut in {a[f] for a in x}), default=(0, 0, 0),
    )
    if best[0] <= 1e-9:
        return [rate * sum(y) / (len(y) + penalty)] * len(y)
    left = [a[-best[1]] <= -best[2] for a in x]
    sides = [brute_tree([a for a, l in zip(x, left) if l == side], [b for b, l in zip(y, left) if l == side], depth - 1, penalty, rate) for side in (True, False)]
    parts = [iter(sides[0]), iter(sides[1])]
    return [next(parts[0] if l else parts[1]) for l in left]


def test_folds_are_even_and_keep_units_whole(spark):
    rows = spark.range(1000).selectExpr("id % 100 as unit", "id as time")
    folds = datasets.unit_folds(rows, 3).collect()
    assert len({r.unit for r in folds}) == len(folds) == 100
    assert sorted(sum(r.fold == k for r in folds) for k in range(3)) == [33, 33, 34]
