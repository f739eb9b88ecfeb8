"""Fleet profiling: lifetimes, sensor spread, correlations and RUL distribution.

Every statistic is one aggregation pass with partial (map-side) combining;
results are long tables ``(sensor, value)`` rather than wide rows.  Scalars
that a later step needs (the RUL range, the bandwidth) are scalar subqueries,
which Spark evaluates once and inlines as literals.
"""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions.columns import safe_corr, varies
from cyclewise.operators.cleaning import distinct_cycles, finite_readings
from cyclewise.operators.labels import with_lifetime
from cyclewise.schema import ACTIVE_SENSORS, HISTOGRAM_BINS, SENSORS

# The per-partition pair sums run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUARTILES = [0.25, 0.5, 0.75]
RUL_PROBABILITIES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
# percentile_approx accuracy: rank error at most n / accuracy (0.01 % here).
APPROX_ACCURACY = 10000


def _sensor_number(name: Column) -> Column:
    return F.regexp_extract(name, r"(\d+)$", 1).cast("int")


def _long_form(wide: DataFrame, names: list[str], value: str, name: str = "sensor") -> DataFrame:
    """Unpivot a one-row aggregate into ``(name, value)`` rows."""
    return wide.unpivot([], names, name, value)


def train_labels(train: DataFrame, readings: list[str] = ()) -> DataFrame:
    """Distinct training cycles with ``lifetime``, ``rul`` and clean ``readings``."""
    x = with_lifetime(finite_readings(train.select("subset", "unit", "time", *readings)))
    return x.withColumn("rul", F.col("lifetime") - F.col("time"))


def _distinct_readings(train: DataFrame, sensors: list[str]) -> DataFrame:
    """Each training cycle once, with clean ``sensors``."""
    return distinct_cycles(finite_readings(train.select("unit", "time", *sensors)), ["unit", "time"])


def _lifetime_stats(group: list[str]) -> list[Column]:
    pct = F.percentile(F.col("lifetime"), F.array(*[F.lit(p) for p in QUARTILES]))
    return [
        F.count(F.lit(1)).alias("count"),
        F.avg("lifetime").alias("mean"),
        F.stddev_samp("lifetime").alias("std"),
        F.min("lifetime").alias("min"),
        pct.alias("_q"),
        F.max("lifetime").alias("max"),
    ]


def _lifetimes(train: DataFrame) -> DataFrame:
    return train.groupBy("unit").agg(F.min("subset").alias("subset"), F.max("time").alias("lifetime"))


def _summary_columns(prefix: list[str]) -> list[Column]:
    return [
        *[F.col(c) for c in prefix],
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    ]


def lifetime_summary(train: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max of unit lifetimes.

    ``percentile`` keeps a value-to-count map, so its state is bounded by the
    number of distinct lifetimes, not by the number of units.
    """
    return _lifetimes(train).agg(*_lifetime_stats([])).select(*_summary_columns([]))


def lifetime_summary_by_subset(train: DataFrame) -> DataFrame:
    """:func:`lifetime_summary` per fleet subset."""
    return (
        _lifetimes(train).groupBy("subset").agg(*_lifetime_stats(["subset"])).select(*_summary_columns(["subset"]))
    )


def _rank_by(df: DataFrame, value: str, ascending: bool = True) -> DataFrame:
    """Rank sensors by ``value`` (nulls last), ties by sensor number.

    The input has one row per sensor, so the unpartitioned window is bounded.
    """
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.orderBy(order, _sensor_number(F.col("sensor")))
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))


def sensor_variance(train: DataFrame, sensors: list[str] = SENSORS) -> DataFrame:
    """Sample variance of each sensor over distinct training cycles, ranked ascending."""
    clean = _distinct_readings(train, sensors)
    wide = clean.agg(*[F.when(varies(s) | (F.count(s) < 2), F.var_samp(s)).otherwise(0.0).alias(s) for s in sensors])
    return _rank_by(_long_form(wide, sensors, "variance"), "variance").select("sensor", "variance", "rank")


def sensor_rul_correlation(train: DataFrame, sensors: list[str] = SENSORS) -> DataFrame:
    """Pearson r of each sensor with uncapped RUL, pooled over units; null for constant sensors."""
    rows = train_labels(train, sensors)
    wide = rows.agg(*[safe_corr(s, "rul").alias(s) for s in sensors])
    return _rank_by(_long_form(wide, sensors, "corr"), "corr").select("sensor", "corr", "rank")


def _pair_moments(sensors: list[str], shifts: list[float]):
    """Per-partition sums over pairwise-complete rows, as one long row per sensor pair.

    For sensors a, b and the rows where both are present: n, Σa, Σb, Σa², Σb²
    and Σab of the values minus a per-sensor shift (one observed reading, so
    a constant sensor gives exactly zero spread).  Masked matrix products
    compute all pairs of a batch at once.
    """
    import numpy as np
    import pandas as pd

    k = len(sensors)
    shift = np.asarray(shifts, dtype=float)

    def partial(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[sensors].astype("float64").to_numpy(na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m  # [a, b] = Σ over rows with both present of a
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
        if not seen:
            return
        ia, ib = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "a": ia.ravel().astype("int32"),
                "b": ib.ravel().astype("int32"),
                "n": n.ravel(),
                "sa": sa.ravel(),
                "sb": sa.T.ravel(),
                "saa": saa.ravel(),
                "sbb": saa.T.ravel(),
                "sab": sab.ravel(),
            }
        )

    return partial


_PAIR_SCHEMA = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"


def sensor_correlation_matrix(train: DataFrame, sensors: list[str] = SENSORS) -> DataFrame:
    """Pearson matrix on pairwise-complete rows: 441 rows, symmetric, null for constant sensors.

    Each partition reduces its rows to sums per sensor pair (vectorized in
    ``mapInPandas``); one small aggregation adds them up.  The correlation
    is null with fewer than two rows or no spread on either side.
    """
    clean = _distinct_readings(train, sensors)
    first = clean.agg(*[F.first(s, ignorenulls=True).alias(s) for s in sensors]).first()
    shifts = [0.0 if first[s] is None else float(first[s]) for s in sensors]
    sums = (
        clean.select(*sensors)
        .mapInPandas(_pair_moments(sensors, shifts), _PAIR_SCHEMA)
        .groupBy("a", "b")
        .agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    )
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # spread below rounding noise of the sums counts as none
    tiny_x = F.lit(1e-12) * F.col("saa")
    tiny_y = F.lit(1e-12) * F.col("sbb")
    ok = (n >= 2) & (sxx > tiny_x) & (syy > tiny_y)
    corr = F.when(F.col("a") == F.col("b"), F.when(ok, F.lit(1.0))).otherwise(
        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    )
    names = F.array(*[F.lit(s) for s in sensors])
    return sums.select(
        F.element_at(names, F.col("a") + 1).alias("sensor_a"),
        F.element_at(names, F.col("b") + 1).alias("sensor_b"),
        corr.alias("corr"),
    )


def rul_histogram(train: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of training cycles in ``bins`` equal-width RUL bins from min to max, empty bins kept.

    Cycles are first counted per distinct RUL value (a partial aggregation);
    binning then runs over that small table.
    """
    spark = train.sparkSession
    per_value = train_labels(train).groupBy("rul").agg(F.count(F.lit(1)).alias("n"))
    lo0 = per_value.select(F.min("rul").cast("double")).scalar()
    hi0 = per_value.select(F.max("rul").cast("double")).scalar()
    same = lo0 == hi0
    lo = F.when(same, lo0 - F.lit(0.5)).otherwise(lo0)
    hi = F.when(same, hi0 + F.lit(0.5)).otherwise(hi0)
    width = hi - lo
    b = F.least(F.lit(bins), F.floor((F.col("rul") - lo) * F.lit(bins) / width) + F.lit(1))
    counts = per_value.groupBy(b.cast("bigint").alias("bin")).agg(F.sum("n").alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width / F.lit(bins)).alias("bin_start"),
        (lo + F.col("bin") * width / F.lit(bins)).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def rul_density(train: DataFrame, points: int = 200, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of RUL on a grid of ``points``, with bandwidth ``sd · n^(-1/5)``.

    Rows are counted per distinct RUL value first (a partial aggregation
    whose size is bounded by the longest life).  Count, range and spread are
    one fetched aggregate row; the density at every grid point is then one
    weighted sum in a single aggregation pass, so no pairs of rows and grid
    points are ever materialized.  Labels that are all equal, or none, have no
    density and give no rows.
    """
    per_value = train_labels(train).groupBy("rul").agg(F.count(F.lit(1)).alias("n")).cache()
    r = F.col("rul").cast("double")
    n_col = F.col("n").cast("double")
    # Moments of the full RUL column from the per-value counts: one row.
    s1 = per_value.agg(
        F.sum(n_col).alias("n"), F.min(r).alias("lo"), F.max(r).alias("hi"), F.sum(n_col * r).alias("sr")
    ).first()
    n, lo, hi = s1["n"], s1["lo"], s1["hi"]
    if not n or lo == hi:
        return train.sparkSession.createDataFrame([], "point long, x double, density double, count_scale double")
    mean = s1["sr"] / n
    var = per_value.agg(F.sum(n_col * (r - F.lit(mean)) * (r - F.lit(mean))).alias("ss")).first()["ss"] / (n - 1)
    h = math.sqrt(var) * n ** -0.2
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    sums = []
    for k in range(points):
        z = (F.lit(lo + k * step) - r) / F.lit(h)
        sums.append(F.sum(n_col * F.exp(-(z * z) / F.lit(2.0))).alias(f"p{k + 1}"))
    wide = per_value.agg(*sums)
    long = wide.unpivot([], [f"p{k + 1}" for k in range(points)], "_p", "_sum")
    point = F.regexp_extract("_p", r"(\d+)", 1).cast("bigint")
    density = F.col("_sum") / F.lit(norm)
    return long.select(
        point.alias("point"),
        (F.lit(lo) + (point - 1) * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / bins)).alias("count_scale"),
    )


def sensor_trend_by_life_fraction(train: DataFrame, sensors: list[str] = ACTIVE_SENSORS) -> DataFrame:
    """Mean reading per subset, sensor and tenth of unit lifetime (decile 0..9)."""
    rows = train_labels(train, sensors)
    decile = F.least(F.lit(9), F.floor(F.lit(10) * F.col("time") / F.col("lifetime"))).cast("bigint")
    aggs = []
    for s in sensors:
        aggs += [F.count(s).alias(f"{s}__n"), F.avg(s).alias(f"{s}__mean")]
    wide = rows.groupBy("subset", decile.alias("decile")).agg(*aggs)
    long = wide.select(
        "subset",
        "decile",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("sensor"), F.col(f"{s}__n").alias("n"), F.col(f"{s}__mean").alias("mean"))
                    for s in sensors
                ]
            )
        ).alias("v"),
    )
    return long.select("subset", "v.sensor", "decile", "v.n", "v.mean").filter(F.col("n") > 0)


def approx_rul_quantiles(train: DataFrame, probabilities: list[float] = RUL_PROBABILITIES) -> DataFrame:
    """Quantiles of uncapped RUL from a mergeable sketch (rank error well under 1 %)."""
    q = train_labels(train).agg(
        F.percentile_approx("rul", [float(p) for p in probabilities], APPROX_ACCURACY).alias("q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("rul")))
        .alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.rul").cast("bigint").alias("rul"))


def approx_sensor_quantiles(train: DataFrame, sensors: list[str] = ACTIVE_SENSORS) -> DataFrame:
    """Quartiles of each active sensor over distinct training cycles, from sketches."""
    clean = _distinct_readings(train, sensors)
    wide = clean.agg(*[F.percentile_approx(s, QUARTILES, APPROX_ACCURACY).alias(s) for s in sensors])
    long = _long_form(wide, sensors, "q")
    return long.select(
        "sensor", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_unit_count(train: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct units per subset (relative std ``rsd``)."""
    return train.groupBy("subset").agg(F.approx_count_distinct("unit", rsd).cast("bigint").alias("n_units"))


def fleet_size(train: DataFrame) -> DataFrame:
    """One row with the numbers of rows as stored, of columns, and of distinct units."""
    return train.agg(
        F.count("*").alias("n_rows"), F.lit(len(train.columns)).cast("bigint").alias("n_columns"),
        F.countDistinct("unit").alias("n_units"),
    )


def fleet_profile(train: DataFrame) -> dict[str, DataFrame]:
    """Every profile table of the training fleet, by name."""
    return {
        "size": fleet_size(train),
        "lifetime_summary": lifetime_summary(train),
        "lifetime_summary_by_subset": lifetime_summary_by_subset(train),
        "sensor_variance": sensor_variance(train),
        "sensor_rul_correlation": sensor_rul_correlation(train),
        "sensor_correlation_matrix": sensor_correlation_matrix(train),
        "rul_histogram": rul_histogram(train),
        "rul_density": rul_density(train),
    }


_CLEAN_SENSORS = ", ".join(f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in SENSORS)
_ONE = f"""one AS (SELECT * FROM train_cycles QUALIFY row_number() OVER (PARTITION BY unit, time) = 1),
clean AS (SELECT subset, unit, time, {_CLEAN_SENSORS}, max(time) OVER (PARTITION BY unit) - time AS rul,
          max(time) OVER (PARTITION BY unit) AS lifetime FROM one)"""
_LIFE = "life AS (SELECT unit, min(subset) AS subset, max(time) AS lifetime FROM train_cycles GROUP BY unit)"
_SUMMARY = """count(*)::BIGINT AS count, avg(lifetime) AS mean, stddev_samp(lifetime) AS std, min(lifetime) AS min,
       quantile_cont(lifetime, 0.25) AS q25, quantile_cont(lifetime, 0.5) AS q50,
       quantile_cont(lifetime, 0.75) AS q75, max(lifetime) AS max"""


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
    )


# Reference SQL (DuckDB) for the profile queries above.
LIFETIME_SUMMARY_SQL = f"WITH {_LIFE} SELECT {_SUMMARY} FROM life"

LIFETIME_SUMMARY_BY_SUBSET_SQL = f"WITH {_LIFE} SELECT subset, {_SUMMARY} FROM life GROUP BY subset"

SENSOR_VARIANCE_SQL = f"""
WITH {_ONE}, v AS (SELECT * FROM (SELECT {", ".join(f"var_samp({s}) AS {s}" for s in SENSORS)} FROM clean)
                   UNPIVOT INCLUDE NULLS (variance FOR sensor IN ({", ".join(SENSORS)})))
SELECT sensor, variance, row_number() OVER (ORDER BY variance ASC NULLS LAST,
       CAST(substr(sensor, 2) AS INTEGER))::BIGINT AS rank FROM v
"""

SENSOR_RUL_CORRELATION_SQL = f"""
WITH {_ONE}, v AS (SELECT * FROM (SELECT {", ".join(f"{_corr_sql(s, 'rul')} AS {s}" for s in SENSORS)} FROM clean)
                   UNPIVOT INCLUDE NULLS (corr FOR sensor IN ({", ".join(SENSORS)})))
SELECT sensor, corr, row_number() OVER (ORDER BY corr ASC NULLS LAST,
       CAST(substr(sensor, 2) AS INTEGER))::BIGINT AS rank FROM v
"""

SENSOR_CORRELATION_MATRIX_SQL = f"""
WITH {_ONE}, pairs AS (
  SELECT a.sensor AS sensor_a, b.sensor AS sensor_b FROM
    (SELECT unnest({SENSORS!r}) AS sensor) a, (SELECT unnest({SENSORS!r}) AS sensor) b
), cells AS (
  SELECT * FROM (SELECT {", ".join(f"{_corr_sql(a, b)} AS {a}__{b}" for a in SENSORS for b in SENSORS)} FROM clean)
  UNPIVOT INCLUDE NULLS (corr FOR pair IN ({", ".join(f"{a}__{b}" for a in SENSORS for b in SENSORS)}))
)
SELECT split_part(pair, '__', 1) AS sensor_a, split_part(pair, '__', 2) AS sensor_b,
       CASE WHEN split_part(pair, '__', 1) = split_part(pair, '__', 2) AND corr IS NOT NULL THEN 1.0 ELSE corr END AS corr
FROM cells
"""

RUL_HISTOGRAM_SQL = f"""
WITH {_ONE}, r AS (SELECT min(rul)::DOUBLE AS lo0, max(rul)::DOUBLE AS hi0 FROM clean),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
c AS (SELECT least({HISTOGRAM_BINS}, floor((rul - lo) * {HISTOGRAM_BINS} / (hi - lo)) + 1)::BIGINT AS bin, count(*) AS n
      FROM clean, b GROUP BY 1),
g AS (SELECT range AS bin FROM range(1, {HISTOGRAM_BINS + 1}))
SELECT g.bin::BIGINT AS bin, lo + (g.bin - 1) * (hi - lo) / {HISTOGRAM_BINS} AS bin_start,
       lo + g.bin * (hi - lo) / {HISTOGRAM_BINS} AS bin_end, coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""

RUL_DENSITY_SQL = f"""
WITH {_ONE}, s AS (SELECT count(*)::DOUBLE AS n, min(rul)::DOUBLE AS lo, max(rul)::DOUBLE AS hi,
                          stddev_samp(rul) * pow(count(*), -0.2) AS h FROM clean),
g AS (SELECT range AS k FROM range(0, 200)),
d AS (SELECT g.k, lo + g.k * (hi - lo) / 199 AS x, n, h, lo, hi FROM g, s)
SELECT (d.k + 1)::BIGINT AS point, d.x,
       sum(exp(-((d.x - c.rul) / d.h) * ((d.x - c.rul) / d.h) / 2)) / (d.n * d.h * sqrt(2 * pi())) AS density,
       sum(exp(-((d.x - c.rul) / d.h) * ((d.x - c.rul) / d.h) / 2)) / (d.n * d.h * sqrt(2 * pi())) * d.n * (d.hi - d.lo) / {HISTOGRAM_BINS} AS count_scale
FROM d, clean c GROUP BY d.k, d.x, d.n, d.h, d.lo, d.hi
"""

SENSOR_TREND_BY_LIFE_FRACTION_SQL = f"""
WITH {_ONE}, v AS (
  UNPIVOT (SELECT subset, least(9, floor(10 * time / lifetime))::BIGINT AS decile, {", ".join(ACTIVE_SENSORS)} FROM clean)
  ON {", ".join(ACTIVE_SENSORS)} INTO NAME sensor VALUE value
)
SELECT subset, sensor, decile, count(value)::BIGINT AS n, avg(value) AS mean FROM v GROUP BY subset, sensor, decile
"""
