"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "train_cycles",
    "test_cycles",
    "test_truth",
    "raw_lines",
    "unit_predictions",
    "sensor_catalog",
    "tree_nodes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def frames_differ(a: pd.DataFrame, b: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when equal as multisets of rows (floats within ``tol``), else a description."""
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)}"
    a, b = _norm(a), _norm(b)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])]
    order = keys + [c for c in a.columns if c not in keys]
    a = a.sort_values(order).reset_index(drop=True)
    b = b.sort_values(order).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=tol, atol=tol, equal_nan=True)
            if not ok.all():
                i = np.where(~ok)[0][:3]
                return f"{c}: {(~ok).sum()} values differ, e.g. {xv[i]} vs {yv[i]}"
        else:
            xs = [str(v) for v in x.astype(object).where(x.notna(), None)]
            ys = [str(v) for v in y.astype(object).where(y.notna(), None)]
            if xs != ys:
                bad = [(p, q) for p, q in zip(xs, ys) if p != q][:3]
                return f"{c}: differs, e.g. {bad}"
    return None
