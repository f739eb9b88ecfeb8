"""Small hand-built fleets for exact tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cyclewise.schema import CYCLES_SCHEMA, PREDICTIONS_SCHEMA, READINGS, TRUTH_SCHEMA


def cycles(spark: SparkSession, rows: list[dict]):
    """A trajectory table; unspecified readings are 100.0, ``subset`` defaults to SET1."""
    full = []
    for r in rows:
        vals = {c: 100.0 for c in READINGS}
        vals.update({k: (None if v is None else float(v)) for k, v in r.items() if k in READINGS})
        full.append((r.get("subset", "SET1"), r["unit"], r["time"], *[vals[c] for c in READINGS]))
    return spark.createDataFrame(full, CYCLES_SCHEMA)


def two_units(spark: SparkSession):
    """Unit 1 with five cycles and s2 doubling, unit 2 with two cycles; s1 constant."""
    s2 = {1: [1, 2, 4, 8, 16], 2: [10, 20]}
    rows = []
    for unit, values in s2.items():
        for t, v in enumerate(values, start=1):
            rows.append({"unit": unit, "time": t, "s1": 7.0, "s2": float(v)})
    return cycles(spark, rows)


def truth(spark: SparkSession, pairs: list[tuple[int, int]], subset: str = "SET1"):
    return spark.createDataFrame([(subset, u, r) for u, r in pairs], TRUTH_SCHEMA)


def predictions(spark: SparkSession, rows: list[tuple]):
    """Rows ``(run_id, unit, prediction, minute)``; ``minute`` orders the scorings."""
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(run, "SET1", unit, pred, base + dt.timedelta(minutes=m)) for run, unit, pred, m in rows]
    return spark.createDataFrame(data, PREDICTIONS_SCHEMA)
