"""How long the engines of a fleet last: survival with engines that still run, and guesses from age alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions.columns import cap_above
from cyclewise.operators.evaluation import scored_units
from cyclewise.schema import RUL_CAP


def fleet_survival_curve(train: DataFrame, test: DataFrame) -> DataFrame:
    """Share of engines that survive each cycle at which one failed (the Kaplan-Meier estimate), per subset.

    A training unit fails at its highest time.  A test unit leaves the
    observation at its highest time and is still at risk there.  Units are
    first counted per subset and time, so a subset's running sums go over one
    row per time and not per unit.
    """
    ends = [
        df.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("time").alias("time")).select("subset", "time", F.lit(failed).alias("failed"))
        for df, failed in ((train, 1), (test, 0))
    ]
    times = ends[0].unionByName(ends[1]).groupBy("subset", "time").agg(F.count("*").alias("n"), F.sum("failed").alias("n_failed"))
    later = Window.partitionBy("subset").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("subset").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    times = times.withColumn("n_at_risk", F.sum("n").over(later)).where("n_failed > 0")
    return times.select(
        "subset", "time", "n_at_risk", "n_failed", F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(earlier).alias("survival")
    )


def age_guesses(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per test unit, the median life that training engines of its subset had left at its age, as ``guess``.

    Only training units that outlived that age count.  Units are counted per
    subset and time, and medians are looked up by rank in those counts, so no
    test unit is paired with training units.
    """
    lives = train.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("time").alias("time")).groupBy("subset", "time").agg(F.count("*").alias("n"))
    units = test.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("time").alias("age"))
    subset = Window.partitionBy("subset")
    ages = units.select("subset", F.col("age").alias("time")).distinct().withColumn("n", F.lit(0))
    counted = lives.withColumn("asked", F.lit(False)).unionByName(ages.withColumn("asked", F.lit(True))).withColumns(
        {"gone": F.sum("n").over(subset.orderBy("time").rangeBetween(Window.unboundedPreceding, 0)), "all": F.sum("n").over(subset)}
    )
    # The middle two ranks among the lives longer than an age; they are one for an odd number.
    middle = F.array(*[F.floor((F.col("gone") + 1 + F.col("all") + k) / 2) for k in (0, 1)])
    asked = counted.where("asked and gone < all").select("subset", F.col("time").alias("age"), F.explode(middle).alias("rank"), F.lit(None).cast("long").alias("life"))
    known = counted.where("not asked").select("subset", F.lit(None).cast("long").alias("age"), F.col("gone").alias("rank"), F.col("time").alias("life"))
    at_rank = F.min("life").over(subset.orderBy("rank").rangeBetween(0, Window.unboundedFollowing))
    found = asked.unionByName(known).withColumn("life", at_rank).where("age is not null").groupBy("subset", "age").agg(F.avg("life").alias("life"))
    return units.join(found, ["subset", "age"]).select("unit", (F.col("life") - F.col("age")).alias("guess"))


def _penalty(estimate: str) -> Column:
    """Mean penalty of errors; saying that an engine lasts longer than it does costs more."""
    d = F.col(estimate) - F.col("rul")
    return F.avg(F.when(d < 0, F.exp(-d / 13)).otherwise(F.exp(d / 10)) - 1)


def gain_over_age_guess(train: DataFrame, test: DataFrame, truth: DataFrame, predictions: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Per model run, its error and penalty beside those of guessing from age alone, for the same units."""
    units = scored_units(predictions, truth).join(age_guesses(train, test), "unit").withColumns(
        {c: cap_above(F.col(c).cast("double"), cap) for c in ("rul", "prediction", "guess")}
    )
    rmse = {c: F.sqrt(F.avg((F.col(c) - F.col("rul")) ** 2)) for c in ("prediction", "guess")}
    return units.groupBy("run_id").agg(
        F.count("*").alias("n_units"), rmse["prediction"].alias("rmse"), rmse["guess"].alias("guess_rmse"),
        F.when(rmse["guess"] > 0, 1 - rmse["prediction"] / rmse["guess"]).alias("gain"),
        _penalty("prediction").alias("penalty"), _penalty("guess").alias("guess_penalty"),
    )


# Reference SQL (DuckDB).
FLEET_SURVIVAL_CURVE_SQL = """
WITH ends AS (
  SELECT min(subset) AS subset, max(time) AS time, 1 AS failed FROM train_cycles GROUP BY unit
  UNION ALL
  SELECT min(subset), max(time), 0 FROM test_cycles GROUP BY unit
), failures AS (
  SELECT f.subset, f.time, sum(f.failed)::BIGINT AS n_failed,
         (SELECT count(*) FROM ends e WHERE e.subset = f.subset AND e.time >= f.time) AS n_at_risk
  FROM ends f GROUP BY f.subset, f.time HAVING sum(f.failed) > 0
)
SELECT subset, time, n_at_risk, n_failed,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY subset ORDER BY time) AS survival
FROM failures
"""

GAIN_OVER_AGE_GUESS_SQL = f"""
WITH lives AS (SELECT min(subset) AS subset, max(time) AS life FROM train_cycles GROUP BY unit),
ages AS (SELECT unit, min(subset) AS subset, max(time) AS age FROM test_cycles GROUP BY unit),
guesses AS (
  SELECT unit, least(median(life - age), {RUL_CAP}) AS guess FROM ages JOIN lives USING (subset) WHERE life > age GROUP BY unit
), cur AS (
  SELECT run_id, unit, least(arg_max(prediction, scored_at), {RUL_CAP}) AS prediction
  FROM unit_predictions WHERE prediction IS NOT NULL GROUP BY run_id, unit
), truth AS (SELECT unit, least(max(rul), {RUL_CAP}) AS rul FROM test_truth GROUP BY unit),
s AS (SELECT *, prediction - rul AS d, guess - rul AS g FROM cur JOIN truth USING (unit) JOIN guesses USING (unit))
SELECT run_id, count(*) AS n_units, sqrt(avg(d * d)) AS rmse, sqrt(avg(g * g)) AS guess_rmse,
       CASE WHEN avg(g * g) > 0 THEN 1 - sqrt(avg(d * d)) / sqrt(avg(g * g)) END AS gain,
       avg(CASE WHEN d < 0 THEN exp(-d / 13) - 1 ELSE exp(d / 10) - 1 END) AS penalty,
       avg(CASE WHEN g < 0 THEN exp(-g / 13) - 1 ELSE exp(g / 10) - 1 END) AS guess_penalty
FROM s GROUP BY run_id
"""
