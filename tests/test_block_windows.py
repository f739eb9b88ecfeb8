"""Windows split into many small blocks give the same features as one window per unit."""

import pytest
from pyspark.sql import functions as F

from cyclewise.operators import features
from cyclewise.operators.cleaning import finite_readings
from cyclewise.operators.windows import trailing_window_stats
from cyclewise.schema import ACTIVE_SENSORS, SETTINGS, window_feature_names
from cyclewise.sources import tables

from helpers import duck, frames_differ


@pytest.mark.parametrize("block", [7, 64])
def test_small_blocks_match_reference_sql(spark, sf001, block):
    train = tables.train_cycles(spark, sf001)
    clean = finite_readings(train.select("subset", "unit", "time", *SETTINGS, *ACTIVE_SENSORS))
    stats = trailing_window_stats(
        clean, ACTIVE_SENSORS, 30, carry=["subset", *SETTINGS], block=block, last_name="lifetime"
    )
    got = stats.select(
        "subset", "unit", "time", *SETTINGS, *window_feature_names(), (F.col("lifetime") - F.col("time")).alias("rul")
    ).toPandas()
    want = duck(sf001).execute(features.ROLLING_FEATURES_SQL).fetchdf()
    assert frames_differ(got, want, tol=1e-9) is None, frames_differ(got, want, tol=1e-9)


def test_a_far_off_reading_harms_only_its_own_windows(spark):
    """The readings are made up: one of a billion, then small ones that alternate between 1 and 2."""
    rows = spark.range(100).select(
        F.lit(1).alias("unit"), F.col("id").alias("time"), F.when(F.col("id") == 0, 1e9).otherwise(1.0 + F.col("id") % 2).alias("s2")
    )
    stats = trailing_window_stats(rows, ["s2"], 30, block=64).where("time >= 30").collect()
    assert len(stats) == 70
    for row in stats:
        assert row.s2_mean == pytest.approx(1.5, rel=1e-12) and row.s2_std == pytest.approx((7.5 / 29) ** 0.5, rel=1e-12)
