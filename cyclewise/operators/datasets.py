"""Training and test sets of the three models.

* raw: single-cycle readings, 17 features (the forest baseline);
* windowed: 31 trailing-window features with linear labels;
* capped: windowed features with labels and truth capped from above.

Test units keep their keys on the row, and matching with truth is a join on
``unit``, never a positional alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions.columns import cap_above_long, varies
from cyclewise.operators.cleaning import dedupe_truth, finite_readings
from cyclewise.operators.features import last_cycle_rows, latest_snapshot, rolling_features
from cyclewise.operators.labels import with_lifetime
from cyclewise.schema import RAW_FEATURES, RUL_CAP, WINDOW, WINDOW_FEATURES


def align_truth(test: DataFrame, truth: DataFrame) -> DataFrame:
    """Each test unit with truth: subset, its highest logged time and its true RUL."""
    last = test.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("time").alias("last_time"))
    return last.join(dedupe_truth(truth).select("unit", "rul"), "unit").select(
        "subset", "unit", "last_time", "rul"
    )


def raw_train_rows(train: DataFrame, features: list[str] = RAW_FEATURES) -> DataFrame:
    """Every distinct training cycle with raw features and ``rul``."""
    x = with_lifetime(finite_readings(train.select("subset", "unit", "time", *features)))
    return x.select("subset", "unit", "time", *features, (F.col("lifetime") - F.col("time")).alias("rul"))


def raw_test_rows(test: DataFrame, truth: DataFrame, features: list[str] = RAW_FEATURES) -> DataFrame:
    """Each test unit's highest-time row with its truth; units without truth are left out."""
    return last_cycle_rows(test).join(dedupe_truth(truth).select("unit", "rul"), "unit").select(
        "subset", "unit", "time", *features, "rul"
    )


def prepare_raw_sets(train: DataFrame, test: DataFrame, truth: DataFrame) -> DataFrame:
    """Stacked ``split`` = train / test rows of the baseline model, unscaled."""
    tr = raw_train_rows(train).select(F.lit("train").alias("split"), "unit", "time", *RAW_FEATURES, "rul")
    te = raw_test_rows(test, truth).select(F.lit("test").alias("split"), "unit", "time", *RAW_FEATURES, "rul")
    return tr.unionByName(te)


def standardization_stats(train_rows: DataFrame, features: list[str] = RAW_FEATURES) -> dict[str, tuple[float, float]]:
    """Training mean and population std per feature; the std of a constant is taken as 1.

    One aggregate row of two numbers per feature is fetched, like a fitted
    scaler; nothing row-sized reaches the driver.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.when(varies(f), F.stddev_pop(f)).alias(f"{f}__sd")]
    row = train_rows.agg(*aggs).first()
    stats = {}
    for f in features:
        mean, sd = row[f"{f}__mean"], row[f"{f}__sd"]
        stats[f] = (mean, 1.0 if (sd is None or sd == 0) else sd)
    return stats


def apply_standardization(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``z = (x - mean) / sd`` per feature; nulls stay null."""
    return rows.select(
        *[
            ((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c)
            for c in rows.columns
        ]
    )


def standardize(train: DataFrame, test: DataFrame, truth: DataFrame) -> DataFrame:
    """The raw sets z-scored with training statistics only."""
    sets = prepare_raw_sets(train, test, truth)
    stats = standardization_stats(sets.filter(F.col("split") == "train"))
    return apply_standardization(sets, stats)


def unit_folds(rows: DataFrame, folds: int) -> DataFrame:
    """``unit`` and ``fold``: the units dealt out evenly, in an order that their ids alone decide.

    Units are numbered within 4,096 hash ranges, on top of the counts of the ranges before.
    """
    units = rows.select("unit").distinct().withColumn("h", F.xxhash64("unit")).withColumn("part", F.shiftrightunsigned("h", 52))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = units.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("h", "unit"))
    return units.withColumn("number", number).join(starts, "part").select("unit", ((F.col("start") + F.col("number")) % folds).alias("fold"))


def prepare_windowed_train(train: DataFrame, window: int = WINDOW) -> DataFrame:
    """Training rows whose 31 windowed features are all non-null, with linear ``rul``."""
    rows = rolling_features(train, window)
    complete = None
    for f in WINDOW_FEATURES:
        complete = F.col(f).isNotNull() if complete is None else complete & F.col(f).isNotNull()
    return rows.filter(complete).select("subset", "unit", "time", *WINDOW_FEATURES, "rul")


def prepare_windowed_test(test: DataFrame, truth: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per test unit with truth: latest windowed features, truth and ``has_full_window``."""
    snap = latest_snapshot(test, window, with_cycle_count=True)
    return snap.join(dedupe_truth(truth).select("unit", "rul"), "unit").select(
        "subset",
        "unit",
        *WINDOW_FEATURES,
        "rul",
        (F.col("n_cycles") >= window).alias("has_full_window"),
    )


def prepare_capped_sets(
    train: DataFrame, test: DataFrame, truth: DataFrame, cap: int = RUL_CAP, window: int = WINDOW
) -> DataFrame:
    """Windowed train and test sets with label and truth capped at ``cap``."""
    tr = prepare_windowed_train(train, window).select(
        F.lit("train").alias("split"), "unit", "time", *WINDOW_FEATURES, cap_above_long("rul", cap).alias("rul")
    )
    snap = latest_snapshot(test, window)
    te = snap.join(dedupe_truth(truth).select("unit", "rul"), "unit").select(
        F.lit("test").alias("split"), "unit", "time", *WINDOW_FEATURES, cap_above_long("rul", cap).alias("rul")
    )
    return tr.unionByName(te)


_RAW = ", ".join(RAW_FEATURES)
_WIN = ", ".join(WINDOW_FEATURES)
_CLEAN_RAW = ", ".join(f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in RAW_FEATURES)
_TRUTH = "truth AS (SELECT unit, max(rul) AS rul FROM test_truth GROUP BY unit)"
_RAW_SETS = f"""
one_train AS (SELECT * FROM train_cycles QUALIFY row_number() OVER (PARTITION BY unit, time) = 1),
tr AS (SELECT 'train' AS split, unit, time, {_CLEAN_RAW}, max(time) OVER (PARTITION BY unit) - time AS rul
       FROM one_train),
last_test AS (SELECT * FROM test_cycles QUALIFY row_number() OVER (PARTITION BY unit ORDER BY time DESC) = 1),
{_TRUTH},
te AS (SELECT 'test' AS split, l.unit, l.time, {", ".join(f"CASE WHEN isnan(l.{c}) OR isinf(l.{c}) THEN NULL ELSE l.{c} END AS {c}" for c in RAW_FEATURES)}, t.rul
       FROM last_test l JOIN truth t ON l.unit = t.unit),
sets AS (SELECT * FROM tr UNION ALL SELECT * FROM te)"""

# Reference SQL (DuckDB) for the dataset queries above.
ALIGN_TRUTH_SQL = f"""
WITH {_TRUTH}, last AS (SELECT unit, min(subset) AS subset, max(time) AS last_time FROM test_cycles GROUP BY unit)
SELECT l.subset, l.unit, l.last_time, t.rul FROM last l JOIN truth t ON l.unit = t.unit
"""

PREPARE_RAW_SETS_SQL = f"""
WITH {_RAW_SETS}
SELECT split, unit, time, {_RAW}, rul FROM sets
"""

STANDARDIZE_SQL = f"""
WITH {_RAW_SETS},
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS d_{c}" for c in RAW_FEATURES)}
          FROM sets WHERE split = 'train')
SELECT split, unit, time, {", ".join(f"({c} - m_{c}) / d_{c} AS {c}" for c in RAW_FEATURES)}, rul
FROM sets, stats
"""


def _windowed_train_sql() -> str:
    from cyclewise.operators.features import windowed_sql

    cond = " AND ".join(f"{f} IS NOT NULL" for f in WINDOW_FEATURES)
    return f"""
WITH {windowed_sql('train_cycles')}
SELECT subset, unit, time, {_WIN}, lifetime - time AS rul FROM win_train_cycles WHERE {cond}
"""


def _windowed_test_sql() -> str:
    from cyclewise.operators.features import latest_sql, windowed_sql

    return f"""
WITH {windowed_sql('test_cycles')}, {latest_sql('test_cycles')}, {_TRUTH}
SELECT l.subset, l.unit, {", ".join(f"l.{f}" for f in WINDOW_FEATURES)}, t.rul, l.n_cycles >= {WINDOW} AS has_full_window
FROM latest_test_cycles l JOIN truth t ON l.unit = t.unit
"""


def _capped_sets_sql() -> str:
    from cyclewise.operators.features import latest_sql, windowed_sql

    cond = " AND ".join(f"{f} IS NOT NULL" for f in WINDOW_FEATURES)
    return f"""
WITH {windowed_sql('train_cycles')}, {windowed_sql('test_cycles')}, {latest_sql('test_cycles')}, {_TRUTH}
SELECT 'train' AS split, unit, time, {_WIN},
       CASE WHEN lifetime - time > {RUL_CAP} THEN {RUL_CAP} ELSE lifetime - time END AS rul
FROM win_train_cycles WHERE {cond}
UNION ALL
SELECT 'test' AS split, l.unit, l.time, {", ".join(f"l.{f}" for f in WINDOW_FEATURES)},
       CASE WHEN t.rul > {RUL_CAP} THEN {RUL_CAP} ELSE t.rul END AS rul
FROM latest_test_cycles l JOIN truth t ON l.unit = t.unit
"""


PREPARE_WINDOWED_TRAIN_SQL = _windowed_train_sql()
PREPARE_WINDOWED_TEST_SQL = _windowed_test_sql()
PREPARE_CAPPED_SETS_SQL = _capped_sets_sql()
