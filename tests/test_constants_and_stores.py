"""Constant columns over many partitions, tables stored as folders, and tables that queries write."""

import shutil

from pyspark.sql import functions as F

from cyclewise.functions.columns import error_metrics, safe_corr
from cyclewise.operators import datasets
from cyclewise.plans import jobs, queries
from cyclewise.sources import tables


def constant_rows(spark):
    return spark.range(0, 7001, numPartitions=7).select(
        F.lit(47.47).alias("level"), (F.col("id") % 13).cast("double").alias("x"), F.lit(7).alias("truth"), (F.col("id") % 5).alias("guess")
    )


def test_constants_have_no_spread_and_no_correlation(spark):
    rows = constant_rows(spark)
    assert datasets.standardization_stats(rows, ["level"])["level"][1] == 1.0
    assert rows.agg(safe_corr("level", "x")).first()[0] is None
    assert rows.agg(error_metrics("truth", "guess")["r2"]).first()[0] == 0.0
    assert rows.agg(error_metrics("truth", "truth")["r2"]).first()[0] == 1.0


def test_parsed_rows_and_quarantine_are_written(spark, data_root, tmp_path):
    out = f"{tmp_path}/parsed"
    rows = queries.read_trajectories(spark, f"{data_root}/sf0.001", out)
    assert rows.count() == spark.read.parquet(f"{out}/trajectories").count() > 0
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_changed_rows_get_a_new_fit(spark, data_root, tmp_path):
    for name in ("train_cycles", "test_cycles", "test_truth"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    before = jobs.content_key(spark, str(tmp_path))
    assert before == jobs.content_key(spark, f"{data_root}/sf0.001")
    tables.test_truth(spark, str(tmp_path)).limit(3).write.parquet(f"{tmp_path}/fewer")
    (tmp_path / "test_truth.parquet").unlink()
    (tmp_path / "fewer").rename(tmp_path / "test_truth.parquet")
    assert jobs.content_key(spark, str(tmp_path)) != before
