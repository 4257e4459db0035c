"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon_column(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None).astype(object)
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object)
    if pd.api.types.is_numeric_dtype(s):
        return s.astype(float)
    sample = s.dropna()
    if len(sample) and all(hasattr(v, "year") for v in sample.head(20)):
        conv = pd.to_datetime(s)
        return conv.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(conv.notna(), None).astype(object)
    if len(sample) and isinstance(sample.iloc[0], dict):
        return s.map(lambda d: None if d is None else tuple(sorted(d.items())))
    return s.astype(object)


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: _canon_column(df[c]) for c in df.columns})
    keys = []
    for c in out.columns:
        if out[c].dtype == float:
            keys.append(out[c].round(6).fillna(-math.inf))
        else:
            keys.append(out[c].map(lambda v: "\x00" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)))
    order = pd.DataFrame({i: k for i, k in enumerate(keys)}).sort_values(list(range(len(keys)))).index
    return out.loc[order].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats within tolerance, NaN equals NaN."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _canon(actual), _canon(expected)
    for c in a.columns:
        if a[c].dtype == float or e[c].dtype == float:
            av, ev = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
            same = np.isclose(av, ev, rtol=rtol, atol=atol, equal_nan=True) | ((av == ev))
            assert same.all(), f"column {c}: first difference at row {int(np.argmin(same))}: {av[~same][:3]} vs {ev[~same][:3]}"
        else:
            bad = [(x, y) for x, y in zip(a[c], e[c]) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: {bad[:3]}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
