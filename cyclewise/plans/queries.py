"""Named queries over a folder of fleet tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``<table>.parquet`` for the tables ``train_cycles``,
``test_cycles``, ``test_truth``, ``raw_lines``, ``unit_predictions``,
``sensor_catalog`` and ``tree_nodes``.  Every function reads the whole
tables it needs.  Most return a lazy DataFrame.  Those that build a table, with
``out_dir`` among their arguments, write it there as Parquet, by default in a new
folder under ``spark.checkpoint.dir``, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import (
    cleaning,
    datasets,
    evaluation,
    features,
    profile,
    survival,
)
from cyclewise.schema import READINGS
from cyclewise.session import run_folder
from cyclewise.sources import raw_text, tables

DEFAULT_FOLDER = "b000"
DEFAULT_SUBSET = "SET1"


def _fleet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.train_cycles(spark, data_dir),
        tables.test_cycles(spark, data_dir),
        tables.test_truth(spark, data_dir),
    )


def _stored(spark: SparkSession, out_dir: str | None, **named: DataFrame) -> DataFrame:
    """Write each table below ``out_dir`` under its name and return the first as written."""
    out_dir = out_dir or run_folder(spark, next(iter(named)))
    for name, df in named.items():
        df.write.parquet(f"{out_dir}/{name}")
    name, df = next(iter(named.items()))
    return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")


# ------------------------------------------------------------------ sources


def read_trajectories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings; lines that are none go to the table ``quarantine``."""
    parsed = raw_text.parse_trajectory_lines(tables.raw_lines(spark, data_dir))
    return _stored(spark, out_dir, trajectories=parsed.rows, quarantine=parsed.quarantine)


def read_rul_truth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remaining life per test unit; lines that are no whole number go to the table ``quarantine``."""
    parsed = raw_text.parse_truth_lines(tables.raw_lines(spark, data_dir))
    return _stored(spark, out_dir, truth=parsed.rows, quarantine=parsed.quarantine)


def load_dataset(
    spark: SparkSession, data_dir: str, folder: str = DEFAULT_FOLDER, subset: str = DEFAULT_SUBSET, out_dir: str | None = None
) -> DataFrame:
    """The three files of one folder and subset; bad lines go to the table ``quarantine``."""
    parsed = raw_text.load_dataset(tables.raw_lines(spark, data_dir), folder, subset)
    return _stored(spark, out_dir, dataset=parsed.rows, quarantine=parsed.quarantine)


# ------------------------------------------------------------------ cleaning


def dedupe_cycles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    train, test, _ = _fleet(spark, data_dir)
    return _stored(spark, out_dir, dedupe_cycles=cleaning.dedupe_cycles(train, test))


def quarantine_bad_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    train, test, _ = _fleet(spark, data_dir)
    return _stored(spark, out_dir, quarantine_bad_readings=cleaning.quarantine_bad_readings(train, test))


def cycle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, _ = _fleet(spark, data_dir)
    return cleaning.cycle_quality_report(train, test)


def truth_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, truth = _fleet(spark, data_dir)
    return cleaning.truth_coverage_check(test, truth)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, _ = _fleet(spark, data_dir)
    return cleaning.dataset_overview(train, test)


# ------------------------------------------------------------------ labels and features


def drop_constant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_constant_sensors(
        tables.train_cycles(spark, data_dir), tables.sensor_catalog(spark, data_dir)
    )


def rolling_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, out_dir, rolling_features=features.rolling_features(tables.train_cycles(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.preview_rows(tables.train_cycles(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_snapshot(tables.test_cycles(spark, data_dir))


def last_cycle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.last_cycle_rows(tables.test_cycles(spark, data_dir)).select(
        "subset", "unit", "time", *READINGS
    )


# ------------------------------------------------------------------ datasets


def align_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, truth = _fleet(spark, data_dir)
    return datasets.align_truth(test, truth)


def prepare_raw_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.prepare_raw_sets(*_fleet(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.standardize(*_fleet(spark, data_dir))


def prepare_windowed_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.prepare_windowed_train(tables.train_cycles(spark, data_dir))


def prepare_windowed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, truth = _fleet(spark, data_dir)
    return datasets.prepare_windowed_test(test, truth)


def prepare_capped_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.prepare_capped_sets(*_fleet(spark, data_dir))


# ------------------------------------------------------------------ profile


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.lifetime_summary(tables.train_cycles(spark, data_dir))


def lifetime_summary_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.lifetime_summary_by_subset(tables.train_cycles(spark, data_dir))


def sensor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_variance(tables.train_cycles(spark, data_dir))


def sensor_rul_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_rul_correlation(tables.train_cycles(spark, data_dir))


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_correlation_matrix(tables.train_cycles(spark, data_dir))


def rul_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rul_histogram(tables.train_cycles(spark, data_dir))


def rul_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rul_density(tables.train_cycles(spark, data_dir))


def sensor_trend_by_life_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sensor_trend_by_life_fraction(tables.train_cycles(spark, data_dir))


def approx_rul_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_rul_quantiles(tables.train_cycles(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_sensor_quantiles(tables.train_cycles(spark, data_dir))


def approx_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_unit_count(tables.train_cycles(spark, data_dir))


# ------------------------------------------------------------------ evaluation


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.unit_predictions(spark, data_dir), tables.test_truth(spark, data_dir)


def cap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cap_predictions(tables.unit_predictions(spark, data_dir))


def unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unit_errors(*_scored(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(*_scored(spark, data_dir))


def metric_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metric_goals(*_scored(spark, data_dir))


def rmse_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rmse_improvement(*_scored(spark, data_dir))


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_series(*_scored(spark, data_dir))


def prediction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_parity(*_scored(spark, data_dir))


def best_worst_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_worst_cases(*_scored(spark, data_dir))


def alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.alert_accuracy(*_scored(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.run_comparison(*_scored(spark, data_dir))


def error_by_truth_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_by_truth_band(*_scored(spark, data_dir))


def units_near_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.units_near_failure(tables.unit_predictions(spark, data_dir))


def unit_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unit_error_trend(*_scored(spark, data_dir))


def prediction_drift_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_drift_by_subset(*_scored(spark, data_dir))


def latest_predictions_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current prediction per run and unit; with an earlier ``out_dir``, the scorings merge into those kept there."""
    out_dir = out_dir or run_folder(spark, "latest_predictions_merge")
    return evaluation.merge_scorings(tables.unit_predictions(spark, data_dir), f"{out_dir}/scorings")


# ------------------------------------------------------------------ stored ensembles

WINDOW_MODEL = "gbt_window_v1"
CAPPED_MODEL = "gbt_capped_v1"


# ------------------------------------------------------------------ whole fleets


def fleet_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, _ = _fleet(spark, data_dir)
    return survival.fleet_survival_curve(train, test)


def gain_over_age_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.gain_over_age_guess(*_fleet(spark, data_dir), tables.unit_predictions(spark, data_dir))
