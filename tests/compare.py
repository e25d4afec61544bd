"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(v))
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(type).eq(bool).all() and s.notna().any()):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out.sort_values(list(out.columns), kind="mergesort", na_position="last").reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-12) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normal(got), _normal(want)
    for c in g.columns:
        if pd.api.types.is_float_dtype(g[c]) and pd.api.types.is_float_dtype(w[c]):
            a, b = g[c].to_numpy(), w[c].to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=0.0) | both_nan
            assert close.all(), (c, g[~close].head(), w[~close].head())
        else:
            eq = (g[c].astype(object).where(g[c].notna(), None) == w[c].astype(object).where(w[c].notna(), None)) | (
                g[c].isna() & w[c].isna()
            )
            assert eq.all(), (c, g[~eq].head(), w[~eq].head())
