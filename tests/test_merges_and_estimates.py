"""Tables kept current over several runs, and the error bounds of estimated statistics."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cyclewise.operators import evaluation, features, profile
from cyclewise.plans import jobs as plan_jobs
from cyclewise.sources import tables

from fixtures import predictions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# Scorings made up for the tests: unit 1 is scored again, once without a result.
SCORINGS = [("r", 1, 50.0, 1), ("r", 2, None, 3), ("r", 1, 40.0, 5), ("r", 1, None, 9), ("r", 2, 12.0, 2), ("r", 3, 7.0, 1)]


@pytest.mark.parametrize("order", [1, -1])
def test_merge_in_batches_equals_one_merge(spark, tmp_path, order):
    want = rows(evaluation.latest_predictions_merge(predictions(spark, SCORINGS)))
    batches = [SCORINGS[:2], SCORINGS[1:4], SCORINGS[3:]][::order]
    for batch in batches:
        got = evaluation.merge_scorings(predictions(spark, batch + batch[:1]), f"{tmp_path}/scorings")
    assert rows(got) == want
    for batch in batches:
        got = evaluation.merge_scorings(predictions(spark, batch), f"{tmp_path}/scorings")
    assert rows(got) == want
    assert spark.read.parquet(f"{tmp_path}/scorings").count() == len(SCORINGS)


def test_merge_completes_a_batch_that_was_written_in_part(spark, tmp_path):
    predictions(spark, SCORINGS[2:4]).write.parquet(f"{tmp_path}/scorings")
    got = evaluation.merge_scorings(predictions(spark, SCORINGS), f"{tmp_path}/scorings")
    assert rows(got) == rows(evaluation.latest_predictions_merge(predictions(spark, SCORINGS)))
    assert spark.read.parquet(f"{tmp_path}/scorings").count() == len(SCORINGS)


def test_estimates_keep_their_bounds(spark, sf001):
    train = tables.train_cycles(spark, sf001)
    one = train.select("unit", "time").distinct()
    rul = one.join(one.groupBy("unit").agg(F.max("time").alias("life")), "unit").select((F.col("life") - F.col("time")).alias("rul"))
    exact = sorted(r.rul for r in rul.collect())
    for r in profile.approx_rul_quantiles(train).collect():
        ranks = [i for i, v in enumerate(exact, start=1) if v == r.rul]
        target, slack = r.p * len(exact), 0.01 * len(exact) + 1
        assert ranks and ranks[0] - slack <= target <= ranks[-1] + slack
    units = {r.subset: r.n for r in train.groupBy("subset").agg(F.countDistinct("unit").alias("n")).collect()}
    got = {r.subset: r.n_units for r in profile.approx_unit_count(train).collect()}
    assert got.keys() == units.keys()
    assert all(abs(got[s] - n) <= max(1, 0.05 * n) for s, n in units.items())


def test_fleet_profile_tells_the_size(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    summary = plan_jobs.fleet_profile_job(spark, small, f"{tmp_path}/profile")
    size = {r.metric: r.value for r in summary.where("table = 'size'").collect()}
    train = tables.train_cycles(spark, small)
    assert size == {"n_rows": train.count(), "n_columns": len(train.columns), "n_units": train.select("unit").distinct().count()}
    assert (Path(tmp_path) / "profile" / "rul_density").is_dir()
