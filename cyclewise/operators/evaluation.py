"""Accuracy and error analysis of scored test units.

Predictions arrive as rows ``(run_id, subset, unit, prediction, scored_at)``;
a unit can be scored several times and a scoring can fail (null).  The
*current* prediction of a unit in a run is its latest non-null one.  All
metrics are grouped aggregates per run; rankings are windows over one row
per run or per unit of a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions.columns import cap_above, error_metrics
from cyclewise.operators.cleaning import dedupe_truth
from cyclewise.operators.windows import ordinal_positions
from cyclewise.schema import RUL_CAP

RMSE_GOAL = 25.0
R2_GOAL = 0.60
PREVIOUS_RMSE = 27.87
BAND_WIDTH = 25
ALERT_THRESHOLD = 30.0
ALERT_THRESHOLDS = tuple(range(10, 121, 10))


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Per (run_id, unit): the non-null prediction with the latest ``scored_at``.

    ``max_by`` over a struct combines partially before the shuffle; units
    whose every scoring failed are left out.
    """
    scored = predictions.filter(F.col("prediction").isNotNull())
    latest = scored.groupBy("run_id", "unit").agg(
        F.max_by(F.struct("subset", "prediction", "scored_at"), F.col("scored_at")).alias("_c")
    )
    return latest.select("run_id", "unit", "_c.subset", "_c.prediction", "_c.scored_at")


def scored_units(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Current predictions joined with truth (repeats once): run_id, unit, subset, rul, prediction."""
    cur = current_predictions(predictions)
    return cur.join(dedupe_truth(truth).select("unit", "rul"), "unit").select(
        "run_id", "unit", "subset", "rul", "prediction"
    )


def cap_predictions(predictions: DataFrame, cap: float = RUL_CAP) -> DataFrame:
    """Every prediction row with ``capped = min(prediction, cap)``; null stays null."""
    return predictions.select(
        "run_id", "unit", "scored_at", "prediction", cap_above("prediction", cap).alias("capped")
    )


def unit_errors(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per (run_id, unit): truth, current prediction, signed and absolute error."""
    s = scored_units(predictions, truth)
    err = F.col("prediction") - F.col("rul")
    return s.select("run_id", "unit", "subset", "rul", "prediction", err.alias("error"), F.abs(err).alias("abs_error"))


def _capped(df: DataFrame, cap: float | None) -> DataFrame:
    if cap is None:
        return df
    return df.withColumn("rul", cap_above(F.col("rul").cast("double"), cap)).withColumn(
        "prediction", cap_above("prediction", cap)
    )


def metrics_of(scored: DataFrame, group: list[str]) -> DataFrame:
    """n_units, rmse, mae and r2 of prediction against rul per ``group``."""
    m = error_metrics("rul", "prediction")
    return scored.groupBy(*group).agg(
        m["n"].alias("n_units"), m["rmse"].alias("rmse"), m["mae"].alias("mae"), m["r2"].alias("r2")
    )


def regression_metrics(predictions: DataFrame, truth: DataFrame, cap: float | None = None) -> DataFrame:
    """RMSE, MAE and R² per run, optionally with truth and prediction both capped."""
    s = _capped(scored_units(predictions, truth), cap)
    return metrics_of(s, ["run_id"]).withColumn("cap", F.lit(cap).cast("double"))


def alert_accuracy(predictions: DataFrame, truth: DataFrame, thresholds: tuple[int, ...] = ALERT_THRESHOLDS) -> DataFrame:
    """Per run and threshold: engines due, alerts, and which of them meet.

    An engine is due, or alerted, from the first threshold on that is not below
    its remaining life, or its prediction.  So each engine is counted where it
    starts, and running sums over the thresholds of a run give the rest.
    """
    grid = F.array(*[F.lit(t).cast("long") for t in thresholds])

    def first(value: str) -> Column:
        return F.array_min(F.filter(grid, lambda t: F.col(value) <= t))

    starts = scored_units(predictions, truth).select("run_id", first("rul").alias("due"), first("prediction").alias("alert"))
    caught = F.when(F.col("due").isNotNull() & F.col("alert").isNotNull(), F.greatest("due", "alert"))
    counts = starts.withColumn("caught", caught).groupBy("run_id").agg(
        *[F.count_if(F.col(c) == t).alias(f"{c}_{t}") for c in ("due", "alert", "caught") for t in thresholds]
    )
    rows = [
        F.struct(F.lit(t).cast("long").alias("threshold"), *[
            reduce(Column.__add__, [F.col(f"{c}_{u}") for u in thresholds if u <= t]).alias(name)
            for c, name in (("due", "n_due"), ("alert", "n_alerts"), ("caught", "n_caught"))
        ])
        for t in thresholds
    ]
    return counts.select("run_id", F.explode(F.array(*rows)).alias("r")).select("run_id", "r.*").select(
        "run_id", "threshold", "n_due", "n_alerts", "n_caught",
        (F.col("n_due") - F.col("n_caught")).alias("n_missed"), (F.col("n_alerts") - F.col("n_caught")).alias("n_needless"),
        F.when(F.col("n_alerts") > 0, F.col("n_caught") / F.col("n_alerts")).alias("precision"),
        F.when(F.col("n_due") > 0, F.col("n_caught") / F.col("n_due")).alias("recall"),
    )


def metric_goals(
    predictions: DataFrame, truth: DataFrame, rmse_goal: float = RMSE_GOAL, r2_goal: float = R2_GOAL
) -> DataFrame:
    """Each run's RMSE and R² beside the goals, with pass flags."""
    m = regression_metrics(predictions, truth)
    return m.select(
        "run_id",
        "rmse",
        "r2",
        F.lit(rmse_goal).alias("rmse_goal"),
        F.lit(r2_goal).alias("r2_goal"),
        (F.col("rmse") < rmse_goal).alias("rmse_goal_met"),
        (F.col("r2") > r2_goal).alias("r2_goal_met"),
    )


def rmse_improvement(
    predictions: DataFrame, truth: DataFrame, previous_rmse: float = PREVIOUS_RMSE, cap: float = RUL_CAP
) -> DataFrame:
    """Capped RMSE per run against an earlier recorded RMSE (positive improvement is better).

    The earlier figure was measured on uncapped truth, so the comparison is
    indicative only; the cap is recorded on every row.
    """
    m = regression_metrics(predictions, truth, cap)
    return m.select(
        "run_id",
        "rmse",
        F.lit(previous_rmse).alias("previous_rmse"),
        (F.lit(previous_rmse) - F.col("rmse")).alias("improvement"),
        F.lit(float(cap)).alias("cap"),
    )


def prediction_series(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Truth and prediction per unit with its position in unit order within the run.

    Positions come from block prefix sums, so a run with many units is not
    numbered inside one task.
    """
    s = scored_units(predictions, truth)
    ranked = ordinal_positions(s, "run_id", "unit", position="position")
    return ranked.select("run_id", "unit", F.col("position").cast("bigint").alias("position"), "rul", "prediction")


def prediction_parity(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """(truth, prediction) points with the run's diagonal end, max of both maxima.

    The per-run maxima come from a grouped aggregate joined back on run_id,
    so no window holds a whole run in one task.
    """
    s = scored_units(predictions, truth)
    ends = s.groupBy("run_id").agg(
        F.greatest(F.max(F.col("rul").cast("double")), F.max("prediction")).alias("diagonal_end")
    )
    return s.join(ends, "run_id").select("run_id", "unit", "rul", "prediction", "diagonal_end")


def best_worst_cases(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run, the units with the smallest and largest absolute error (lowest unit on ties)."""
    s = scored_units(predictions, truth).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("rul"))
    )
    row = F.struct("unit", "rul", "prediction", "abs_error")
    picks = s.groupBy("run_id").agg(
        F.min_by(row, F.struct(F.col("abs_error"), F.col("unit"))).alias("best"),
        F.min_by(row, F.struct((-F.col("abs_error")).alias("neg"), F.col("unit"))).alias("worst"),
    )
    cases = picks.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("best").alias("case"), F.col("best").alias("r")),
                F.struct(F.lit("worst").alias("case"), F.col("worst").alias("r")),
            )
        ).alias("c"),
    )
    return cases.select("run_id", "c.case", "c.r.unit", "c.r.rul", "c.r.prediction", "c.r.abs_error")


def run_comparison(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Runs ranked by uncapped RMSE (ties by run_id), with MAE and R²."""
    m = metrics_of(scored_units(predictions, truth), ["run_id"])
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), "run_id")
    return m.select("run_id", "n_units", "rmse", "mae", "r2", F.row_number().over(w).cast("bigint").alias("rank"))


def error_by_truth_band(predictions: DataFrame, truth: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Error per run and band of true RUL ``width`` cycles wide."""
    s = scored_units(predictions, truth)
    e = F.col("prediction") - F.col("rul")
    band = (F.floor(F.col("rul") / F.lit(width)) * F.lit(width)).cast("bigint")
    return s.groupBy("run_id", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def units_near_failure(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the ``k`` units with the least current predicted RUL (a top-k report).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per run.
    """
    cur = current_predictions(predictions)
    w = Window.partitionBy("run_id").orderBy("prediction", "unit")
    ranked = cur.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "unit", "subset", "prediction", "scored_at")


def latest_predictions_merge(predictions: DataFrame) -> DataFrame:
    """The current row per (run_id, unit) and its number of distinct scorings.

    The current row is the latest non-null scoring, or the latest scoring if
    all failed.  Both choices are order-independent aggregates, so applying
    the same change rows again, or in other batches, gives the same table.
    """
    has = F.col("prediction").isNotNull()
    row = F.struct("subset", "prediction", "scored_at")
    merged = predictions.groupBy("run_id", "unit").agg(
        F.max_by(row, F.when(has, F.col("scored_at"))).alias("_ok"),
        F.max_by(row, F.col("scored_at")).alias("_any"),
        F.countDistinct("scored_at").alias("n_versions"),
    )
    chosen = F.coalesce(F.col("_ok"), F.col("_any"))
    return merged.select(
        "run_id",
        "unit",
        chosen["subset"].alias("subset"),
        chosen["prediction"].alias("prediction"),
        chosen["scored_at"].alias("scored_at"),
        "n_versions",
    )


def merge_scorings(changes: DataFrame, path: str) -> DataFrame:
    """Merge change rows into the scorings kept at ``path`` and return the current row per (run_id, unit).

    Only rows that are not stored yet are appended.  So applying a batch again
    writes nothing new, and a merge that stopped halfway is completed by
    applying its batch once more, whatever part of it had been written.
    One merge at a time may write to ``path``.
    """
    spark = changes.sparkSession
    changes = changes.select("run_id", "unit", "subset", "prediction", "scored_at")
    # Appending no rows creates the table, so that the first merge reads it like every other.
    changes.limit(0).write.mode("append").parquet(path)
    stored = spark.read.schema(changes.schema).parquet(path)
    changes.subtract(stored).write.mode("append").parquet(path)
    return latest_predictions_merge(spark.read.schema(changes.schema).parquet(path))


def unit_error_trend(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Every non-null scoring of a unit in scored_at order, with its error and the change from the one before.

    Shows whether re-scoring a unit converges.  Copies of a scoring count
    once; the window holds one unit's scorings of one run.
    """
    scored = (
        predictions.filter(F.col("prediction").isNotNull())
        .dropDuplicates(["run_id", "unit", "scored_at"])
        .join(dedupe_truth(truth).select("unit", "rul"), "unit")
    )
    w = Window.partitionBy("run_id", "unit").orderBy("scored_at")
    err = F.abs(F.col("prediction") - F.col("rul"))
    x = scored.select("run_id", "unit", "scored_at", "prediction", "rul", err.alias("abs_error"))
    return x.select(
        "run_id",
        "unit",
        F.row_number().over(w).cast("bigint").alias("version"),
        "scored_at",
        "prediction",
        "rul",
        "abs_error",
        (F.col("abs_error") - F.lag("abs_error").over(w)).alias("abs_error_change"),
    )


def prediction_drift_by_subset(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run and subset: spread of current predictions next to the mean truth and mean error."""
    s = scored_units(predictions, truth)
    return s.groupBy("run_id", "subset").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_samp("prediction").alias("std_prediction"),
        F.avg(F.col("rul").cast("double")).alias("mean_rul"),
        F.avg(F.col("prediction") - F.col("rul")).alias("mean_error"),
    )


_CURRENT = """cur AS (
  SELECT run_id, unit, arg_max(subset, scored_at) AS subset, arg_max(prediction, scored_at) AS prediction,
         max(scored_at) AS scored_at
  FROM unit_predictions WHERE prediction IS NOT NULL GROUP BY run_id, unit
), truth AS (SELECT unit, max(rul) AS rul FROM test_truth GROUP BY unit),
s AS (SELECT c.run_id, c.unit, c.subset, t.rul, c.prediction FROM cur c JOIN truth t ON c.unit = t.unit)"""


def _metrics_sql(src: str, extra: str = "") -> str:
    return f"""
  SELECT run_id, count(*)::BIGINT AS n_units, sqrt(avg((prediction - rul) * (prediction - rul))) AS rmse,
         avg(abs(prediction - rul)) AS mae,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN var_pop(rul) = 0 THEN CASE WHEN sum((prediction - rul) * (prediction - rul)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((prediction - rul) * (prediction - rul)) / (var_pop(rul) * count(*)) END AS r2{extra}
  FROM {src} GROUP BY run_id"""


_CAPPED = f"""sc AS (SELECT run_id, unit, CASE WHEN rul > {RUL_CAP} THEN {RUL_CAP}.0 ELSE rul END AS rul,
              CASE WHEN prediction > {RUL_CAP} THEN {RUL_CAP}.0 ELSE prediction END AS prediction FROM s)"""

# Reference SQL (DuckDB) for the evaluation queries above.
CAP_PREDICTIONS_SQL = f"""
SELECT run_id, unit, scored_at, prediction,
       CASE WHEN prediction > {RUL_CAP} THEN {RUL_CAP}.0 ELSE prediction END AS capped
FROM unit_predictions
"""

UNIT_ERRORS_SQL = f"""
WITH {_CURRENT}
SELECT run_id, unit, subset, rul, prediction, prediction - rul AS error, abs(prediction - rul) AS abs_error FROM s
"""

REGRESSION_METRICS_SQL = f"WITH {_CURRENT} SELECT *, NULL::DOUBLE AS cap FROM ({_metrics_sql('s')})"

ALERT_ACCURACY_SQL = f"""
WITH {_CURRENT}, c AS (
  SELECT run_id, threshold::BIGINT AS threshold, count(*) FILTER (rul <= threshold) AS n_due,
         count(*) FILTER (prediction <= threshold) AS n_alerts,
         count(*) FILTER (rul <= threshold AND prediction <= threshold) AS n_caught
  FROM s, unnest({list(ALERT_THRESHOLDS)}) AS t(threshold) GROUP BY run_id, threshold
)
SELECT *, n_due - n_caught AS n_missed, n_alerts - n_caught AS n_needless,
       CASE WHEN n_alerts > 0 THEN n_caught / n_alerts END AS precision, CASE WHEN n_due > 0 THEN n_caught / n_due END AS recall
FROM c
"""

METRIC_GOALS_SQL = f"""
WITH {_CURRENT}, m AS ({_metrics_sql('s')})
SELECT run_id, rmse, r2, {RMSE_GOAL} AS rmse_goal, {R2_GOAL} AS r2_goal, rmse < {RMSE_GOAL} AS rmse_goal_met,
       r2 > {R2_GOAL} AS r2_goal_met FROM m
"""

RMSE_IMPROVEMENT_SQL = f"""
WITH {_CURRENT}, {_CAPPED}, m AS ({_metrics_sql('sc')})
SELECT run_id, rmse, {PREVIOUS_RMSE} AS previous_rmse, {PREVIOUS_RMSE} - rmse AS improvement, {RUL_CAP}.0 AS cap FROM m
"""

PREDICTION_SERIES_SQL = f"""
WITH {_CURRENT}
SELECT run_id, unit, row_number() OVER (PARTITION BY run_id ORDER BY unit)::BIGINT AS position, rul, prediction FROM s
"""

PREDICTION_PARITY_SQL = f"""
WITH {_CURRENT}
SELECT run_id, unit, rul, prediction,
       greatest(max(rul) OVER (PARTITION BY run_id), max(prediction) OVER (PARTITION BY run_id)) AS diagonal_end
FROM s
"""

BEST_WORST_CASES_SQL = f"""
WITH {_CURRENT}, e AS (SELECT *, abs(prediction - rul) AS abs_error FROM s),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs_error, unit) AS rb,
             row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, unit) AS rw FROM e)
SELECT run_id, 'best' AS "case", unit, rul, prediction, abs_error FROM b WHERE rb = 1
UNION ALL
SELECT run_id, 'worst' AS "case", unit, rul, prediction, abs_error FROM b WHERE rw = 1
"""

RUN_COMPARISON_SQL = f"""
WITH {_CURRENT}, m AS ({_metrics_sql('s')})
SELECT run_id, n_units, rmse, mae, r2, row_number() OVER (ORDER BY rmse, run_id)::BIGINT AS rank FROM m
"""

ERROR_BY_TRUTH_BAND_SQL = f"""
WITH {_CURRENT}
SELECT run_id, (25 * floor(rul / 25))::BIGINT AS band_start, count(*)::BIGINT AS n_units,
       avg(prediction - rul) AS mean_error, avg(abs(prediction - rul)) AS mae,
       sqrt(avg((prediction - rul) * (prediction - rul))) AS rmse
FROM s GROUP BY run_id, band_start
"""

UNITS_NEAR_FAILURE_SQL = f"""
WITH {_CURRENT}, r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction, unit) AS rank FROM cur)
SELECT run_id, rank::BIGINT AS rank, unit, subset, prediction, scored_at FROM r WHERE rank <= 10
"""

LATEST_PREDICTIONS_MERGE_SQL = """
WITH k AS (
  SELECT run_id, unit,
         arg_max(subset, CASE WHEN prediction IS NOT NULL THEN scored_at END) AS s_ok,
         arg_max(prediction, CASE WHEN prediction IS NOT NULL THEN scored_at END) AS p_ok,
         max(CASE WHEN prediction IS NOT NULL THEN scored_at END) AS t_ok,
         arg_max(subset, scored_at) AS s_any, arg_max(prediction, scored_at) AS p_any, max(scored_at) AS t_any,
         count(DISTINCT scored_at)::BIGINT AS n_versions
  FROM unit_predictions GROUP BY run_id, unit
)
SELECT run_id, unit, CASE WHEN t_ok IS NOT NULL THEN s_ok ELSE s_any END AS subset,
       CASE WHEN t_ok IS NOT NULL THEN p_ok ELSE p_any END AS prediction,
       coalesce(t_ok, t_any) AS scored_at, n_versions
FROM k
"""

UNIT_ERROR_TREND_SQL = """
WITH p AS (
  SELECT DISTINCT run_id, unit, scored_at, prediction FROM unit_predictions WHERE prediction IS NOT NULL
), truth AS (SELECT unit, max(rul) AS rul FROM test_truth GROUP BY unit),
e AS (SELECT p.*, t.rul, abs(p.prediction - t.rul) AS abs_error FROM p JOIN truth t ON p.unit = t.unit)
SELECT run_id, unit, row_number() OVER w::BIGINT AS version, scored_at, prediction, rul, abs_error,
       abs_error - lag(abs_error) OVER w AS abs_error_change
FROM e WINDOW w AS (PARTITION BY run_id, unit ORDER BY scored_at)
"""

PREDICTION_DRIFT_BY_SUBSET_SQL = f"""
WITH {_CURRENT}
SELECT run_id, subset, count(*)::BIGINT AS n_units, avg(prediction) AS mean_prediction,
       stddev_samp(prediction) AS std_prediction, avg(rul::DOUBLE) AS mean_rul, avg(prediction - rul) AS mean_error
FROM s GROUP BY run_id, subset
"""
