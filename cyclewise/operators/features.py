"""Windowed sensor features, per-unit snapshots and catalog-driven column pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.cleaning import distinct_cycles, finite_readings
from cyclewise.operators.windows import trailing_window_stats
from cyclewise.schema import ACTIVE_SENSORS, READINGS, SETTINGS, WINDOW, window_feature_names


def windowed_rows(
    df: DataFrame,
    window: int = WINDOW,
    sensors: list[str] = ACTIVE_SENSORS,
    last_name: str = "lifetime",
) -> DataFrame:
    """Every distinct (unit, time) with settings, ``<s>_mean``/``<s>_std`` and the unit's highest time.

    Non-finite readings count as missing.  A feature is null unless the
    unit's ``window`` rows ending at this row all exist and are non-null.
    """
    clean = finite_readings(df.select("subset", "unit", "time", *SETTINGS, *sensors))
    return trailing_window_stats(
        clean,
        sensors,
        window,
        key="unit",
        order="time",
        carry=["subset", *SETTINGS],
        last_name=last_name,
    )


def rolling_features(
    train: DataFrame, window: int = WINDOW, sensors: list[str] = ACTIVE_SENSORS
) -> DataFrame:
    """Trailing mean and sample std per active sensor, with the linear label ``rul``."""
    x = windowed_rows(train, window, sensors)
    return x.select(
        "subset",
        "unit",
        "time",
        *SETTINGS,
        *window_feature_names(sensors),
        (F.col("lifetime") - F.col("time")).alias("rul"),
    )


def latest_values(
    rows: DataFrame, features: list[str], window: int = WINDOW
) -> DataFrame:
    """Per unit, each feature's value at the highest time where it is non-null.

    ``max_by`` with a null ordering key for missing values skips them, and it
    combines partially before the shuffle, so a long history never sits in
    one task.  ``n_cycles`` counts the distinct cycles seen.
    """
    aggs = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("time"))).alias(f) for f in features
    ]
    return rows.groupBy("unit").agg(
        F.min("subset").alias("subset"),
        F.max("time").alias("time"),
        F.count(F.lit(1)).alias("n_cycles"),
        *aggs,
    )


def latest_snapshot(
    test: DataFrame,
    window: int = WINDOW,
    sensors: list[str] = ACTIVE_SENSORS,
    with_cycle_count: bool = False,
) -> DataFrame:
    """One row per test unit: its highest time and the latest non-null value of each windowed feature.

    Units shorter than the window are kept, with null window features.
    ``with_cycle_count`` adds ``n_cycles``, the unit's distinct cycles.
    """
    features = SETTINGS + window_feature_names(sensors)
    snap = latest_values(windowed_rows(test, window, sensors, last_name=None), features, window)
    return snap.select("subset", "unit", "time", *features, *(["n_cycles"] if with_cycle_count else []))


def last_cycle_rows(test: DataFrame) -> DataFrame:
    """Each unit's whole reading row at its highest time; nulls are not back-filled."""
    clean = finite_readings(test)
    row = F.max_by(F.struct("subset", *READINGS), F.col("time")).alias("_row")
    last = clean.groupBy("unit").agg(F.max("time").alias("time"), row)
    return last.select("_row.subset", "unit", "time", *[F.col(f"_row.{c}").alias(c) for c in READINGS])


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in (unit, time) order, for a quick look at a log.

    A sort with a limit is planned as a per-partition top-``n`` merged once,
    so no full sort of the table happens.
    """
    return df.orderBy("unit", "time").limit(n)


def model_input_columns(catalog: DataFrame) -> list[str]:
    """Reading columns the catalog marks as model inputs, in field order.

    The catalog is fixed reference metadata (one row per reading column), so
    reading it on the driver to choose columns is bounded.
    """
    rows = catalog.filter(F.col("model_input")).select("column_name", "position").collect()
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])]


def drop_constant_sensors(train: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct training cycles with only the catalog's model-input readings kept."""
    keep = model_input_columns(catalog)
    clean = finite_readings(train.select("subset", "unit", "time", *keep))
    return distinct_cycles(clean, ["unit", "time"]).select("subset", "unit", "time", *keep)


_FEATURES = window_feature_names()
_CLEAN = ", ".join(
    f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in READINGS
)
_WINDOW_EXPRS = ",\n       ".join(
    f"CASE WHEN count({s}) OVER w = {WINDOW} THEN avg({s}) OVER w END AS {s}_mean, "
    f"CASE WHEN count({s}) OVER w = {WINDOW} THEN stddev_samp({s}) OVER w END AS {s}_std"
    for s in ACTIVE_SENSORS
)
_SETTING_LIST = ", ".join(SETTINGS)
_FEATURE_LIST = ", ".join(_FEATURES)


def windowed_sql(table: str) -> str:
    """DuckDB SQL of the windowed rows of ``table`` (clean, one row per cycle)."""
    return f"""
one_{table} AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY unit, time) = 1),
clean_{table} AS (SELECT subset, unit, time, {_CLEAN} FROM one_{table}),
win_{table} AS (
  SELECT subset, unit, time, {_SETTING_LIST},
       {_WINDOW_EXPRS},
       max(time) OVER (PARTITION BY unit) AS lifetime
  FROM clean_{table}
  WINDOW w AS (PARTITION BY unit ORDER BY time ROWS BETWEEN {WINDOW - 1} PRECEDING AND CURRENT ROW)
)"""


def latest_sql(table: str) -> str:
    """DuckDB SQL of the per-unit latest non-null features over ``win_<table>``."""
    cols = ", ".join(f"arg_max({f}, CASE WHEN {f} IS NOT NULL THEN time END) AS {f}" for f in SETTINGS + _FEATURES)
    return f"""
latest_{table} AS (
  SELECT unit, min(subset) AS subset, max(time) AS time, count(*) AS n_cycles, {cols}
  FROM win_{table} GROUP BY unit
)"""


# Reference SQL (DuckDB) for the feature queries above.
ROLLING_FEATURES_SQL = f"""
WITH {windowed_sql('train_cycles')}
SELECT subset, unit, time, {_SETTING_LIST}, {_FEATURE_LIST}, lifetime - time AS rul FROM win_train_cycles
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {windowed_sql('test_cycles')}, {latest_sql('test_cycles')}
SELECT subset, unit, time, {_SETTING_LIST}, {_FEATURE_LIST} FROM latest_test_cycles
"""

LAST_CYCLE_ROWS_SQL = f"""
WITH one AS (SELECT * FROM test_cycles QUALIFY row_number() OVER (PARTITION BY unit ORDER BY time DESC) = 1)
SELECT subset, unit, time, {_CLEAN} FROM one
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM train_cycles ORDER BY unit, time LIMIT 5
"""

DROP_CONSTANT_SENSORS_SQL = f"""
WITH one AS (SELECT * FROM train_cycles QUALIFY row_number() OVER (PARTITION BY unit, time) = 1),
clean AS (SELECT subset, unit, time, {_CLEAN} FROM one)
SELECT subset, unit, time, os1, os2, os3, {', '.join(ACTIVE_SENSORS)} FROM clean
"""
