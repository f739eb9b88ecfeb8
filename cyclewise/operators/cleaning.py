"""Cleaning and validation of trajectory logs.

Logs arrive with exact copies of rows, out of order, with gaps and with
non-finite readings.  Everything here is a narrow map followed by partial
(map-side combined) aggregation, so a unit with a huge history never lands
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions.columns import finite_or_null, is_nonfinite
from cyclewise.schema import READINGS, WINDOW


def finite_readings(df: DataFrame, readings: list[str] = READINGS) -> DataFrame:
    """NaN and ±infinity become null in every reading column; other values stay."""
    present = set(df.columns)
    return df.select(
        *[finite_or_null(c).alias(c) if c in readings else F.col(c) for c in df.columns if c in present]
    )


def with_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack train and test logs with a leading ``split`` column."""
    return train.select(F.lit("train").alias("split"), *train.columns).unionByName(
        test.select(F.lit("test").alias("split"), *test.columns)
    )


#: Rows that a task holds at most on average while copies are dropped, at every size of a log.
ROWS_PER_TASK = 500_000


def spread_cycles(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows dealt out by ``keys`` over enough tasks for their number.

    Copies are rare, so folding them before the shuffle would hold nearly every
    row of a file split in memory and save next to nothing.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-df.count() // ROWS_PER_TASK)), *keys)


def distinct_cycles(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``; rows sharing the keys are copies.

    ``subset`` is fixed per unit, so it joins the grouping keys and only
    numeric readings are carried by ``first``: that keeps the aggregation
    hash-based (no sort).
    """
    group = [*keys, *(["subset"] if "subset" in df.columns and "subset" not in keys else [])]
    rest = [c for c in df.columns if c not in group]
    return spread_cycles(df, keys).groupBy(*group).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)


def dedupe_cycles(train: DataFrame, test: DataFrame) -> DataFrame:
    """One clean row per (split, unit, time), non-finite readings as null.

    Rows sharing (split, unit, time) are copies, so keeping any one of them
    is exact.  The hash shuffle on all three keys spreads a long history over
    many tasks.
    """
    both = with_split(train, test)
    return finite_readings(distinct_cycles(both, ["split", "unit", "time"]))


def _bad_cells(df: DataFrame, readings: list[str]) -> DataFrame:
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(F.col(c).isNull(), F.lit("null"))
                    .when(F.isnan(c), F.lit("nan"))
                    .when(is_nonfinite(c), F.lit("infinite"))
                    .alias("issue"),
                )
                for c in readings
            ]
        )
    ).alias("cell")
    return df.select("split", "subset", "unit", "time", cells).select(
        "split", "subset", "unit", "time", "cell.column_name", "cell.issue"
    )


def quarantine_bad_readings(
    train: DataFrame, test: DataFrame, readings: list[str] = READINGS
) -> DataFrame:
    """One row per (split, unit, time, column) whose reading is null, NaN or infinite.

    Rows without a bad cell are filtered out before anything is shuffled;
    copies are folded on the narrow (key, column) rows that remain.
    """
    both = with_split(train, test)
    any_bad = None
    for c in readings:
        bad = F.col(c).isNull() | is_nonfinite(c)
        any_bad = bad if any_bad is None else any_bad | bad
    cells = _bad_cells(both.filter(any_bad), readings).filter(F.col("issue").isNotNull())
    return cells.dropDuplicates(["split", "unit", "time", "column_name"])


def _cell_counts(readings: list[str]) -> tuple:
    nulls = sum(F.col(c).isNull().cast("int") for c in readings)
    nonfinite = sum(F.coalesce(is_nonfinite(c), F.lit(False)).cast("int") for c in readings)
    return nulls, nonfinite


def cycle_quality_report(
    train: DataFrame, test: DataFrame, window: int = WINDOW, readings: list[str] = READINGS
) -> DataFrame:
    """Per (split, unit): repeats, gaps, null and non-finite cells, window coverage.

    Two partial aggregations: first per cycle (folding copies, so each cycle's
    cells count once), then per unit.
    """
    nulls, nonfinite = _cell_counts(readings)
    per_cycle = (
        with_split(train, test)
        .select("split", "subset", "unit", "time", nulls.alias("_nulls"), nonfinite.alias("_nonfinite"))
        .groupBy("split", "unit", "time")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min("subset").alias("subset"),
            F.max("_nulls").alias("_nulls"),
            F.max("_nonfinite").alias("_nonfinite"),
        )
    )
    per_unit = per_cycle.groupBy("split", "unit").agg(
        F.min("subset").alias("subset"),
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cycles"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("_nulls").cast("bigint").alias("n_null_cells"),
        F.sum("_nonfinite").cast("bigint").alias("n_nonfinite_cells"),
    )
    return per_unit.select(
        "split",
        "unit",
        "subset",
        "n_rows",
        "n_cycles",
        (F.col("n_rows") - F.col("n_cycles")).alias("n_repeated"),
        "first_time",
        "last_time",
        (F.col("last_time") - F.col("first_time") + 1 - F.col("n_cycles")).alias("n_missing_cycles"),
        "n_null_cells",
        "n_nonfinite_cells",
        (F.col("n_cycles") >= window).alias("has_full_window"),
    )


def dedupe_truth(truth: DataFrame) -> DataFrame:
    """One truth row per unit; repeated truth rows are copies."""
    return truth.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("rul").alias("rul"))


def truth_coverage_check(test: DataFrame, truth: DataFrame) -> DataFrame:
    """Units in only one of readings and truth, or whose truth rows disagree."""
    readings = test.groupBy("unit").agg(F.min("subset").alias("r_subset"))
    truths = truth.groupBy("unit").agg(
        F.min("subset").alias("t_subset"),
        F.count(F.lit(1)).alias("n_truth_rows"),
        F.countDistinct("rul").alias("_n_rul"),
    )
    both = readings.join(truths, "unit", "full_outer")
    in_readings = F.col("r_subset").isNotNull()
    in_truth = F.col("t_subset").isNotNull()
    status = (
        F.when(~in_truth, F.lit("no_truth"))
        .when(~in_readings, F.lit("no_readings"))
        .when(F.col("_n_rul") > 1, F.lit("conflicting_truth"))
    )
    return (
        both.select(
            "unit",
            F.coalesce("r_subset", "t_subset").alias("subset"),
            in_readings.alias("in_readings"),
            in_truth.alias("in_truth"),
            F.coalesce("n_truth_rows", F.lit(0)).cast("bigint").alias("n_truth_rows"),
            status.alias("status"),
        )
        .filter(F.col("status").isNotNull())
    )


def dataset_overview(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per split: rows with and without repeats, column count and distinct units."""
    n_columns = len(train.columns)
    per_cycle = with_split(train, test).groupBy("split", "unit", "time").agg(F.count(F.lit(1)).alias("_n"))
    return per_cycle.groupBy("split").agg(
        F.sum("_n").alias("n_raw_rows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_columns).cast("bigint").alias("n_columns"),
        F.countDistinct("unit").alias("n_units"),
    )


_READING_LIST = ", ".join(READINGS)
_CLEAN_READINGS = ", ".join(
    f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in READINGS
)
_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in READINGS)
_NONFINITE_CELLS = " + ".join(f"CAST(coalesce(isnan({c}) OR isinf({c}), false) AS INTEGER)" for c in READINGS)

# Reference SQL (DuckDB) for the cleaning and validation queries above.
DEDUPE_CYCLES_SQL = f"""
WITH both_splits AS (
  SELECT 'train' AS split, * FROM train_cycles UNION ALL SELECT 'test' AS split, * FROM test_cycles
), one AS (
  SELECT * FROM both_splits QUALIFY row_number() OVER (PARTITION BY split, unit, time) = 1
)
SELECT split, subset, unit, time, {_CLEAN_READINGS} FROM one
"""

QUARANTINE_BAD_READINGS_SQL = f"""
WITH both_splits AS (
  SELECT 'train' AS split, * FROM train_cycles UNION ALL SELECT 'test' AS split, * FROM test_cycles
), one AS (
  SELECT * FROM both_splits QUALIFY row_number() OVER (PARTITION BY split, unit, time) = 1
), cells AS (
  SELECT * FROM one UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_READING_LIST}))
)
SELECT split, subset, unit, time, column_name,
       CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' ELSE 'infinite' END AS issue
FROM cells WHERE v IS NULL OR isnan(v) OR isinf(v)
"""

CYCLE_QUALITY_REPORT_SQL = f"""
WITH both_splits AS (
  SELECT 'train' AS split, * FROM train_cycles UNION ALL SELECT 'test' AS split, * FROM test_cycles
), per_cycle AS (
  SELECT split, unit, time, min(subset) AS subset, count(*) AS copies,
         max({_NULL_CELLS}) AS nulls, max({_NONFINITE_CELLS}) AS nonfinite
  FROM both_splits GROUP BY split, unit, time
)
SELECT split, unit, min(subset) AS subset, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_cycles,
       (sum(copies) - count(*))::BIGINT AS n_repeated, min(time) AS first_time, max(time) AS last_time,
       (max(time) - min(time) + 1 - count(*))::BIGINT AS n_missing_cycles,
       sum(nulls)::BIGINT AS n_null_cells, sum(nonfinite)::BIGINT AS n_nonfinite_cells,
       count(*) >= {WINDOW} AS has_full_window
FROM per_cycle GROUP BY split, unit
"""

TRUTH_COVERAGE_CHECK_SQL = """
WITH r AS (SELECT unit, min(subset) AS r_subset FROM test_cycles GROUP BY unit),
t AS (SELECT unit, min(subset) AS t_subset, count(*) AS n_truth_rows, count(DISTINCT rul) AS n_rul
      FROM test_truth GROUP BY unit),
j AS (SELECT coalesce(r.unit, t.unit) AS unit, r_subset, t_subset, n_truth_rows, n_rul
      FROM r FULL OUTER JOIN t ON r.unit = t.unit)
SELECT unit, coalesce(r_subset, t_subset) AS subset, r_subset IS NOT NULL AS in_readings,
       t_subset IS NOT NULL AS in_truth, coalesce(n_truth_rows, 0)::BIGINT AS n_truth_rows,
       CASE WHEN t_subset IS NULL THEN 'no_truth' WHEN r_subset IS NULL THEN 'no_readings'
            ELSE 'conflicting_truth' END AS status
FROM j WHERE t_subset IS NULL OR r_subset IS NULL OR n_rul > 1
"""

DATASET_OVERVIEW_SQL = """
WITH both_splits AS (
  SELECT 'train' AS split, * FROM train_cycles UNION ALL SELECT 'test' AS split, * FROM test_cycles
)
SELECT split, count(*)::BIGINT AS n_raw_rows, count(DISTINCT (unit, time))::BIGINT AS n_rows,
       27::BIGINT AS n_columns, count(DISTINCT unit)::BIGINT AS n_units
FROM both_splits GROUP BY split
"""
