"""Dropping copies uses more tasks for longer logs, so that no task holds more of a longer one."""

from pyspark.sql import functions as F

from cyclewise.operators import cleaning


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    cycles = spark.range(400).select((F.col("id") % 2).alias("unit"), (F.col("id") % 200).alias("time"), F.lit(1.5).alias("s1"))
    once = cleaning.distinct_cycles(cycles, ["unit", "time"])
    assert once.rdd.getNumPartitions() == 40
    assert once.count() == 200
