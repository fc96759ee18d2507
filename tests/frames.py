"""Comparing query results with expected results."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from cadenza.sources.tables import table_path

TABLES = ["ratings", "movies", "tracks", "track_features"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.execute(sql).df()


def _cell_key(v):
    if v is None:
        return "null"
    f = float(v)
    if np.isnan(f):
        return "nan"
    return round(f, 9)


def _array_key(v):
    if v is None:
        return None
    return tuple(_cell_key(x) for x in list(v))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            out[c] = s.map(_array_key)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]
    sort_a, sort_e = a.copy(), e.copy()
    for c in floats:
        sort_a[c] = a[c].astype(float).round(6)
        sort_e[c] = e[c].astype(float).round(6)
    order = keys + floats
    ia = sort_a.sort_values(order, na_position="first", kind="mergesort").index
    ie = sort_e.sort_values(order, na_position="first", kind="mergesort").index
    a, e = a.loc[ia].reset_index(drop=True), e.loc[ie].reset_index(drop=True)
    for c in keys:
        left, right = a[c].tolist(), e[c].tolist()
        bad = [i for i, (x, y) in enumerate(zip(left, right)) if not (x == y or (pd.isna(x) and pd.isna(y)) if not isinstance(x, tuple) else x == y)]
        assert not bad, f"column {c} differs at rows {bad[:5]}: {[left[i] for i in bad[:5]]} vs {[right[i] for i in bad[:5]]}"
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
