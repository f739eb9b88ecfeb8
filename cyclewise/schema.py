"""Column names, roles and table schemas of a run-to-failure fleet.

A trajectory table has one row per machine (``unit``) and operating cycle
(``time``): three operating settings and 21 sensors.  Roles are fixed by
name, and every operator takes them as parameters with these defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["unit", "time"]
SETTINGS = ["os1", "os2", "os3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
READINGS = SETTINGS + SENSORS

# Sensors held at a constant level per operating condition; they carry no
# wear signal and are excluded from every model.
EXCLUDED_SENSORS = ["s1", "s5", "s6", "s10", "s16", "s18", "s19"]
ACTIVE_SENSORS = [s for s in SENSORS if s not in EXCLUDED_SENSORS]

# Single-cycle model inputs: the settings and the 14 active sensors.
RAW_FEATURES = SETTINGS + ACTIVE_SENSORS

WINDOW = 30
RUL_CAP = 125
SEED = 42
HISTOGRAM_BINS = 30


def window_feature_names(sensors: list[str] | None = None) -> list[str]:
    """``<s>_mean, <s>_std`` per sensor, in sensor order."""
    out = []
    for s in sensors or ACTIVE_SENSORS:
        out += [f"{s}_mean", f"{s}_std"]
    return out


# The 31 windowed model inputs: settings, then mean and spread per sensor.
WINDOW_FEATURES = SETTINGS + window_feature_names()

CYCLES_SCHEMA = T.StructType(
    [
        T.StructField("subset", T.StringType(), False),
        T.StructField("unit", T.LongType(), False),
        T.StructField("time", T.LongType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in READINGS]
)

TRUTH_SCHEMA = T.StructType(
    [
        T.StructField("subset", T.StringType(), False),
        T.StructField("unit", T.LongType(), False),
        T.StructField("rul", T.LongType(), False),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("subset", T.StringType(), False),
        T.StructField("unit", T.LongType(), False),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("measure_unit", T.StringType(), True),
        T.StructField("model_input", T.BooleanType(), False),
    ]
)

TREE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), False),
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("missing_left", T.BooleanType(), True),
        T.StructField("left_child", T.IntegerType(), True),
        T.StructField("right_child", T.IntegerType(), True),
        T.StructField("leaf_value", T.DoubleType(), True),
        T.StructField("cover", T.DoubleType(), False),
        T.StructField("tree_weight", T.DoubleType(), False),
        T.StructField("init_score", T.DoubleType(), False),
    ]
)

TABLE_SCHEMAS = {
    "train_cycles": CYCLES_SCHEMA,
    "test_cycles": CYCLES_SCHEMA,
    "test_truth": TRUTH_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "unit_predictions": PREDICTIONS_SCHEMA,
    "sensor_catalog": CATALOG_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
}
