"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_readings", "home_profiles", "usage_history", "weather_responses", "stored_forecasts",
          "coach_requests", "coach_replies", "device_entries", "appliance_lookups", "upload_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, tol: float = 1e-9) -> None:
    """Same rows by key; floats within tol, everything else equal."""
    assert set(got.columns) == set(want.columns), (set(got.columns) ^ set(want.columns))
    got = got[list(want.columns)].sort_values(list(keys)).reset_index(drop=True)
    want = want.sort_values(list(keys)).reset_index(drop=True)
    assert len(got) == len(want), (len(got), len(want))
    for c in want.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w) or pd.api.types.is_float_dtype(g):
            gv, wv = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            both_nan = np.isnan(gv) & np.isnan(wv)
            close = np.isclose(gv, wv, rtol=0, atol=tol) | both_nan
            assert close.all(), (c, got[~close].head(), want[~close].head())
        else:
            gs = g.astype(object).where(g.notna(), None)
            ws = w.astype(object).where(w.notna(), None)
            if pd.api.types.is_datetime64_any_dtype(w) or pd.api.types.is_datetime64_any_dtype(g):
                gs = pd.to_datetime(g).astype(object).where(g.notna(), None)
                ws = pd.to_datetime(w).astype(object).where(w.notna(), None)
            bad = [i for i, (a, b) in enumerate(zip(gs, ws)) if not (a == b or (a is None and b is None))]
            assert not bad, (c, got.iloc[bad[:5]], want.iloc[bad[:5]])
