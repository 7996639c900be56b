"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_behavior", "access_log", "ad_clicks", "login_events", "order_events",
          "app_marketing", "feed_lines"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _micros(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return np.nan
    ts = pd.Timestamp(v)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return float(ts.value // 1000)


def canonical(pdf: pd.DataFrame) -> pd.DataFrame:
    """Timestamps and dates as epoch microseconds, numbers as rounded floats,
    text as text with a null marker; rows sorted."""
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(_micros).astype("float64")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64").round(9)
        else:
            sample = s.dropna()
            first = sample.iloc[0] if len(sample) else None
            if isinstance(first, (dt.date, dt.datetime, pd.Timestamp)):
                out[c] = s.map(_micros).astype("float64")
            else:
                out[c] = s.map(lambda v: "\x00null" if v is None or (isinstance(v, float) and np.isnan(v))
                               else str(v))
    frame = pd.DataFrame(out, columns=list(pdf.columns))
    return frame.sort_values(list(frame.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = canonical(got), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=1e-9)
