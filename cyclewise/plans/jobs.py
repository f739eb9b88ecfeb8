"""End-to-end jobs: fit, score, evaluate, explain and write the results.

Each job reads the fleet tables of ``data_dir``, returns its headline table
and writes its detail tables as Parquet below ``out_dir`` (by default a
fresh folder under the cluster's ``spark.checkpoint.dir``).

Fits are the expensive step and are shared: a fitted model is kept for the
Spark application, keyed by the content of the fleet tables, the model kind and
its parameters.  Jobs and fit queries over the same rows train each model
once, and changed rows in the same folder train a new one.
"""

from __future__ import annotations

import threading
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.functions.columns import cap_above, cap_above_long, error_metrics
from cyclewise.operators import boosting, datasets, ensemble, evaluation, features, model_store, models, profile
from cyclewise.operators.attribution import importance
from cyclewise.operators.cleaning import dedupe_truth
from cyclewise.operators.windows import trailing_window_stats
from cyclewise.schema import ACTIVE_SENSORS, RAW_FEATURES, RUL_CAP, SETTINGS, WINDOW, WINDOW_FEATURES
from cyclewise.session import run_folder
from cyclewise.sources import raw_text, tables

_FITS: dict[tuple, object] = {}
_FIT_LOCK = threading.Lock()
_KEY_LOCKS: dict[tuple, threading.Lock] = {}


def _shared_fit(key: tuple, fit):
    with _FIT_LOCK:
        if key in _FITS:
            return _FITS[key]
        lock = _KEY_LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key not in _FITS:
            _FITS[key] = fit()
        return _FITS[key]


def _fleet(spark: SparkSession, data_dir: str):
    return (
        tables.train_cycles(spark, data_dir),
        tables.test_cycles(spark, data_dir),
        tables.test_truth(spark, data_dir),
    )


def content_key(spark: SparkSession, data_dir: str) -> tuple:
    """The application and a digest of every row of the fleet tables, whatever their order or files."""
    digests = [
        t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in _fleet(spark, data_dir)
    ]
    return (spark.sparkContext.applicationId, *map(tuple, digests))


def _metrics(scored: DataFrame, group: list[str], truth: str = "rul") -> DataFrame:
    m = error_metrics(truth, "prediction", least=1)
    return scored.groupBy(*group).agg(
        m["n"].alias("n"), m["rmse"].alias("rmse"), m["mae"].alias("mae"), m["r2"].alias("r2")
    )


def _write(df: DataFrame, out_dir: str, name: str) -> None:
    df.write.parquet(f"{out_dir}/{name}")


# ------------------------------------------------------------------ baseline forest


def _baseline_sets(spark: SparkSession, data_dir: str):
    sets = datasets.prepare_raw_sets(*_fleet(spark, data_dir))
    train_rows = sets.filter(F.col("split") == "train")
    stats = datasets.standardization_stats(train_rows)
    scaled = datasets.apply_standardization(sets, stats)
    return scaled


def fitted_forest(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams()):
    def fit():
        scaled = _baseline_sets(spark, data_dir)
        train = models.complete_rows(scaled.filter(F.col("split") == "train"), RAW_FEATURES)
        return scaled, models.fit_forest(train, RAW_FEATURES, params=params)

    return _shared_fit((content_key(spark, data_dir), data_dir, "forest", params), fit)


def fit_random_forest(
    spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams()
) -> DataFrame:
    """Baseline forest predictions for each test unit's last cycle, with truth."""
    scaled, forest = fitted_forest(spark, data_dir, params)
    test = scaled.filter(F.col("split") == "test")
    subsets = tables.test_cycles(spark, data_dir).groupBy("unit").agg(F.min("subset").alias("subset"))
    scored = models.predict_forest(forest, test, RAW_FEATURES)
    return scored.join(subsets, "unit").select("unit", "subset", "rul", "prediction")


def baseline_rul_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: models.ForestParams = models.ForestParams(),
) -> DataFrame:
    """Forest on z-scored single-cycle readings: accuracy on fitted training rows and on test units."""
    scaled, forest = fitted_forest(spark, data_dir, params)
    fitted_rows = models.complete_rows(scaled.filter(F.col("split") == "train"), RAW_FEATURES)
    rows = fitted_rows.unionByName(scaled.filter(F.col("split") == "test"))
    scored = models.predict_forest(forest, rows, RAW_FEATURES)
    out = _metrics(scored, ["split"]).select("split", "n", "rmse", "mae", "r2")
    if out_dir:
        _write(scored.select("split", "unit", "time", "rul", "prediction"), out_dir, "baseline_predictions")
    return out


# ------------------------------------------------------------------ boosted trees


def _windowed_sets(spark: SparkSession, data_dir: str, cap: int | None):
    train, test, truth = _fleet(spark, data_dir)
    tr = datasets.prepare_windowed_train(train)
    te = datasets.prepare_windowed_test(test, truth)
    if cap is not None:
        tr = tr.withColumn("rul", F.when(F.col("rul") > cap, F.lit(cap)).otherwise(F.col("rul")))
        te = te.withColumn("rul", F.when(F.col("rul") > cap, F.lit(cap)).otherwise(F.col("rul")))
    return tr, te


def fitted_booster(
    spark: SparkSession,
    data_dir: str,
    cap: int | None,
    params: boosting.BoostingParams = boosting.BoostingParams(),
):
    def fit():
        tr, te = _windowed_sets(spark, data_dir, cap)
        return tr, te, boosting.fit_boosters(tr, WINDOW_FEATURES, [(params, -1)])[0]

    return _shared_fit((content_key(spark, data_dir), data_dir, "booster", cap, params), fit)


def _boosted_predictions(
    spark: SparkSession, data_dir: str, cap: int | None, params=boosting.BoostingParams()
):
    tr, te, model = fitted_booster(spark, data_dir, cap, params)
    scored = ensemble.score(te, model, WINDOW_FEATURES)
    if cap is not None:
        scored = scored.withColumn("prediction", cap_above("prediction", cap))
    return tr, model, scored


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, params: boosting.BoostingParams = boosting.BoostingParams()
) -> DataFrame:
    """Booster on complete windowed rows; one prediction per test unit with truth."""
    _, _, scored = _boosted_predictions(spark, data_dir, None, params)
    return scored.select("unit", "subset", "rul", "prediction", "has_full_window")


def windowed_rul_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Booster on windowed features: test accuracy, goals, best and worst units.

    Writes per-unit truth and prediction, per-feature attributions, the top
    20 features by mean absolute attribution and the best and worst units.
    """
    _, model, scored = _boosted_predictions(spark, data_dir, None, params)
    scored = scored.select("subset", "unit", "rul", "prediction", *WINDOW_FEATURES).persist()
    m = error_metrics("rul", "prediction", least=1)
    err = F.abs(F.col("prediction") - F.col("rul"))
    key = F.struct(err.alias("e"), F.col("unit"))
    neg = F.struct((-err).alias("e"), F.col("unit"))
    out = scored.agg(
        m["n"].alias("n_units"),
        m["rmse"].alias("rmse"),
        m["mae"].alias("mae"),
        m["r2"].alias("r2"),
        F.min_by("unit", key).alias("best_unit"),
        F.min_by("unit", neg).alias("worst_unit"),
    ).select(
        "n_units",
        "rmse",
        "mae",
        "r2",
        (F.col("rmse") < evaluation.RMSE_GOAL).alias("rmse_goal_met"),
        (F.col("r2") > evaluation.R2_GOAL).alias("r2_goal_met"),
        "best_unit",
        "worst_unit",
    )
    out_dir = out_dir or run_folder(spark, "windowed_rul_job")
    _write(scored.select("unit", "subset", "rul", "prediction"), out_dir, "predictions")
    model_store.save_booster(spark, model, f"{out_dir}/model")
    attributions = ensemble.shap_values(scored, model, WINDOW_FEATURES)
    _write(attributions, out_dir, "attributions")
    _write(importance(spark.read.parquet(f"{out_dir}/attributions")), out_dir, "importance")
    cases = scored.withColumn("run_id", F.lit("windowed")).withColumn("abs_error", err)
    picks = cases.groupBy("run_id").agg(
        F.min_by(F.struct("unit", "rul", "prediction", "abs_error"), key).alias("best"),
        F.min_by(F.struct("unit", "rul", "prediction", "abs_error"), neg).alias("worst"),
    )
    _write(
        picks.select(F.explode(F.array(
            F.struct(F.lit("best").alias("case"), F.col("best.*")),
            F.struct(F.lit("worst").alias("case"), F.col("worst.*")),
        )).alias("c")).select("c.*"),
        out_dir,
        "best_worst",
    )
    return out


def capped_rul_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: int = RUL_CAP,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Booster on capped labels; capped predictions against capped truth, with the parity data."""
    _, _, scored = _boosted_predictions(spark, data_dir, cap, params)
    m = error_metrics("rul", "prediction", least=1)
    prev = evaluation.PREVIOUS_RMSE
    out = scored.agg(
        m["n"].alias("n_units"), m["rmse"].alias("rmse"), m["mae"].alias("mae"), m["r2"].alias("r2")
    ).select(
        "n_units",
        "rmse",
        "mae",
        "r2",
        F.lit(prev).alias("previous_rmse"),
        (F.lit(prev) - F.col("rmse")).alias("improvement"),
        F.lit(cap).cast("bigint").alias("cap"),
    )
    out_dir = out_dir or run_folder(spark, "capped_rul_job")
    end = scored.agg(F.greatest(F.max(F.col("rul").cast("double")), F.max("prediction"))).first()[0]
    parity = scored.select("unit", "rul", "prediction", F.lit(end).alias("diagonal_end"))
    _write(parity, out_dir, "parity")
    return out


DEPTHS = (3, 4, 5, 6, 7, 8)


def boosted_depth_sweep(
    spark: SparkSession,
    data_dir: str,
    depths=DEPTHS,
    cap: int = RUL_CAP,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Capped boosters of each depth, grown in the same passes, by test RMSE against capped truth."""
    variants = [(replace(params, max_depth=depth), -1) for depth in depths]

    def fit():
        tr, te = _windowed_sets(spark, data_dir, cap)
        return te, boosting.fit_boosters(tr, WINDOW_FEATURES, variants)

    te, fitted = _shared_fit((content_key(spark, data_dir), data_dir, "sweep", cap, tuple(variants)), fit)
    scored = [
        ensemble.score(te, model, WINDOW_FEATURES).select(
            F.lit(depth).cast("bigint").alias("max_depth"), "rul", cap_above("prediction", cap).alias("prediction")
        )
        for depth, model in zip(depths, fitted)
    ]
    m = error_metrics("rul", "prediction")
    return reduce(DataFrame.unionByName, scored).groupBy("max_depth").agg(m["n"].alias("n_units"), m["rmse"].alias("rmse"))


CROSS_VALIDATED_DEPTHS = (4, 6, 8)
FOLDS = 3


def cross_validated_rul_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths=CROSS_VALIDATED_DEPTHS,
    folds: int = FOLDS,
    cap: int = RUL_CAP,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Chooses the tree depth on held-out training units, refits it on all of them and tests it once.

    Each training row is predicted by a booster that saw none of its unit.
    Truth of the test units is read only after the choice.  Writes the
    held-out predictions and the refitted model.
    """
    out_dir = out_dir or run_folder(spark, "cross_validated_rul_job")
    train, test, truth = _fleet(spark, data_dir)
    rows = datasets.prepare_windowed_train(train).withColumn("rul", cap_above_long("rul", cap))
    _write(rows.join(datasets.unit_folds(rows, folds), "unit"), out_dir, "training_rows")
    rows = spark.read.parquet(f"{out_dir}/training_rows")
    variants = [(replace(params, max_depth=depth), fold) for depth in depths for fold in range(folds)]
    fitted = boosting.fit_boosters(rows, WINDOW_FEATURES, variants, fold="fold")
    held_out = [
        ensemble.score(rows.where(F.col("fold") == fold), model, WINDOW_FEATURES).select(
            F.lit(p.max_depth).cast("bigint").alias("max_depth"), "fold", "unit", "time", "rul", cap_above("prediction", cap).alias("prediction")
        )
        for (p, fold), model in zip(variants, fitted)
    ]
    _write(reduce(DataFrame.unionByName, held_out), out_dir, "held_out_predictions")
    m = error_metrics("rul", "prediction")
    found = spark.read.parquet(f"{out_dir}/held_out_predictions").groupBy("max_depth").agg(m["n"].alias("n"), m["rmse"].alias("rmse"))
    by_depth = {r.max_depth: (r.n, r.rmse) for r in found.collect()}
    best = min(by_depth, key=lambda depth: (by_depth[depth][1], depth), default=None)
    test_rmse = None
    if best is not None:
        model = boosting.fit_boosters(rows, WINDOW_FEATURES, [(replace(params, max_depth=best), -1)])[0]
        model_store.save_booster(spark, model, f"{out_dir}/model")
        te = datasets.prepare_windowed_test(test, truth).withColumn("rul", cap_above_long("rul", cap))
        scored = ensemble.score(te, model, WINDOW_FEATURES).withColumn("prediction", cap_above("prediction", cap))
        test_rmse = scored.agg(m["rmse"]).first()[0]
    return spark.createDataFrame(
        [
            (depth, *by_depth.get(depth, (0, None)), None if best is None else depth == best, test_rmse if depth == best else None)
            for depth in depths
        ],
        "max_depth long, n_rows long, cv_rmse double, selected boolean, test_rmse double",
    )


# ------------------------------------------------------------------ profile and stored models


def fleet_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every profile table of the training fleet; return one long summary table.

    Summary rows: ``(table, item, metric, value)`` — size, lifetime summary,
    sensor variances and correlations with RUL.
    """
    train = tables.train_cycles(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "fleet_profile_job")
    tables_ = profile.fleet_profile(train)
    for name, df in tables_.items():
        _write(df, out_dir, name)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    def one_row(name: str) -> DataFrame:
        row = read(name)
        return row.unpivot([], row.columns, "metric", "value").select(
            F.lit(name).alias("table"), F.lit("all").alias("item"), "metric", F.col("value").cast("double").alias("value")
        )

    var = read("sensor_variance").select(
        F.lit("sensor_variance").alias("table"), F.col("sensor").alias("item"),
        F.lit("variance").alias("metric"), F.col("variance").alias("value"),
    )
    corr = read("sensor_rul_correlation").select(
        F.lit("sensor_rul_correlation").alias("table"), F.col("sensor").alias("item"),
        F.lit("corr").alias("metric"), F.col("corr").alias("value"),
    )
    return one_row("size").unionByName(one_row("lifetime_summary")).unionByName(var).unionByName(corr)


def score_test_fleet(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "gbt_capped_v1",
    cap: int = RUL_CAP,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each test unit's latest windowed features with a stored ensemble, capped, beside capped truth.

    Writes the scored table tagged with ``model_id``.
    """
    test = tables.test_cycles(spark, data_dir)
    truth = dedupe_truth(tables.test_truth(spark, data_dir)).select("unit", "rul")
    model = ensemble.load_ensemble(tables.tree_nodes(spark, data_dir), model_id)
    snap = features.latest_snapshot(test, with_cycle_count=True)
    scored = ensemble.score(snap.join(truth, "unit"), model, WINDOW_FEATURES)
    pred = cap_above("prediction", cap)
    rul = F.when(F.col("rul") > cap, F.lit(cap)).otherwise(F.col("rul"))
    out = scored.select(
        "unit",
        "subset",
        rul.alias("rul"),
        pred.alias("prediction"),
        F.abs(pred - rul).alias("abs_error"),
        (F.col("n_cycles") >= WINDOW).alias("has_full_window"),
    )
    out_dir = out_dir or run_folder(spark, "score_test_fleet")
    _write(out.withColumn("model_id", F.lit(model_id)), out_dir, "scored")
    return spark.read.parquet(f"{out_dir}/scored").drop("model_id")


def raw_delivery_scoring_job(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "gbt_capped_v1",
    cap: int = RUL_CAP,
    out_dir: str | None = None,
) -> DataFrame:
    """Every delivered folder and subset of raw text files, from its lines to its accuracy.

    All deliveries go through the same joins, keyed by folder and subset, so
    a broken one changes no other.  Writes unit predictions beside truth, the
    rejected lines, and the deliveries that lack a test or truth file.
    """
    out_dir = out_dir or run_folder(spark, "raw_delivery_scoring_job")
    delivery = ["folder", "subset"]
    raw = tables.raw_lines(spark, data_dir)
    files = raw_text.delivered_files(raw)
    _write(files.where("not (test and truth)").select(
        *delivery, F.when(F.col("test"), "truth").when(F.col("truth"), "test").otherwise("test, truth").alias("missing")
    ), out_dir, "missing_files")
    parsed = raw_text.parse_trajectory_lines(raw)
    truth_lines = raw_text.parse_truth_lines(raw)
    _write(parsed.quarantine.unionByName(truth_lines.quarantine), out_dir, "quarantine")
    rejected = raw_text.with_delivery(spark.read.parquet(f"{out_dir}/quarantine")).where("role = 'test'").groupBy(*delivery).agg(F.count("*").alias("n_rejected"))

    first = F.min_by(F.struct(*SETTINGS, *ACTIVE_SENSORS), "line_no").alias("r")
    cycles = parsed.rows.where("split = 'test'").groupBy(*delivery, "unit", "time").agg(first).select(*delivery, "unit", "time", "r.*")
    windows = trailing_window_stats(cycles, ACTIVE_SENSORS, WINDOW, key=[*delivery, "unit"], carry=SETTINGS, dedupe=False)
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.col("time"))).alias(f) for f in WINDOW_FEATURES]
    units = windows.groupBy(*delivery, "unit").agg(F.count("*").alias("n_readings"), *latest)
    model = ensemble.load_ensemble(tables.tree_nodes(spark, data_dir), model_id)
    scored = ensemble.score(units, model, WINDOW_FEATURES).select(
        *delivery, "unit", "n_readings", cap_above("prediction", cap).alias("prediction")
    )
    truth = truth_lines.rows.select(*delivery, "unit", cap_above_long("rul", cap).alias("rul"))
    _write(scored.join(truth, [*delivery, "unit"], "left"), out_dir, "unit_predictions")

    scored = spark.read.parquet(f"{out_dir}/unit_predictions")
    error = F.col("prediction") - F.col("rul")
    accuracy = scored.groupBy(*delivery).agg(
        F.sum("n_readings").alias("n_readings"), F.count(error).alias("n_units"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
    )
    none = {"n_readings": 0, "n_rejected": 0, "n_units": 0}
    return files.where("test").select(*delivery).join(accuracy, delivery, "left").join(rejected, delivery, "left").fillna(none).select(
        *delivery, "n_readings", "n_rejected", "n_units", "rmse", "mae"
    )


def retrain_and_promote_job(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "gbt_capped_v1",
    cap: int = RUL_CAP,
    params: boosting.BoostingParams = boosting.BoostingParams(),
    out_dir: str | None = None,
) -> DataFrame:
    """Refits the capped booster on the current fleet and stores whichever of it and the stored one does better.

    Both score the same test units.  The better one is written to ``model``
    with the columns of ``tree_nodes``, and its predictions beside it; the
    stored model stays on a tie or when there is nothing to compare.
    """
    out_dir = out_dir or run_folder(spark, "retrain_and_promote_job")
    nodes = tables.tree_nodes(spark, data_dir)
    tr, te, new = fitted_booster(spark, data_dir, cap, params)
    models_by_name = {"stored": ensemble.load_ensemble(nodes, model_id), "new": replace(new, model_id="new")}
    for name, model in models_by_name.items():
        te = ensemble.score(te, model, WINDOW_FEATURES, name).withColumn(name, cap_above(name, cap))
    _write(te.where("stored is not null").select("unit", "subset", "rul", "stored", "new"), out_dir, "predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    found = {}
    for name in models_by_name:
        m = error_metrics("rul", name)
        found[name] = scored.agg(m["n"], m["rmse"], m["mae"]).first()
    if not new.trees:
        found["new"] = (found["stored"][0], None, None)
    better = found["new"][1] is not None and found["new"][1] < found["stored"][1]
    promoted = "new" if better else "stored"
    table = model_store.node_table(spark, models_by_name["new"]) if better else nodes.where(F.col("model_id") == model_id)
    _write(table, out_dir, "model")
    return spark.createDataFrame(
        [(name, *row, name == promoted) for name, row in found.items()],
        "model string, n_units long, rmse double, mae double, promoted boolean",
    )
