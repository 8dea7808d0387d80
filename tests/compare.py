"""Comparing a Spark result with a SQL statement of it, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalize(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        return col.astype("datetime64[us]").astype("int64").where(col.notna(), None).astype("Int64")
    if pd.api.types.is_bool_dtype(col):
        return col.astype("object")
    if pd.api.types.is_integer_dtype(col):
        return col.astype("Int64")
    if pd.api.types.is_float_dtype(col):
        return col.astype("float64")
    return col.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_frames_match(
    got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    for c in got.columns:
        if _is_dates(got[c]) and pd.api.types.is_datetime64_any_dtype(want[c]):
            want[c] = want[c].dt.date
        elif _is_dates(want[c]) and pd.api.types.is_datetime64_any_dtype(got[c]):
            got[c] = got[c].dt.date
    got = pd.DataFrame({c: _normalize(got[c]) for c in got.columns})
    want = pd.DataFrame({c: _normalize(want[c]) for c in want.columns})
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])]
    order = keys or [c for c in got.columns if c not in floats] + floats
    got = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if c in floats:
            a, b = a.astype("float64").to_numpy(), b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=abs_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, e.g. {a[bad[0]]} vs {b[bad[0]]}"
        else:
            mism = [(i, x, y) for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())) if not _same(x, y)]
            assert not mism, f"column {c} differs at {len(mism)} rows, e.g. {mism[:3]}"


def _is_dates(col: pd.Series) -> bool:
    import datetime

    sample = col.dropna()
    return col.dtype == object and len(sample) > 0 and isinstance(sample.iloc[0], datetime.date)


def _same(x, y) -> bool:
    if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA:
        return y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NA
    if y is None or y is pd.NA:
        return False
    return x == y
