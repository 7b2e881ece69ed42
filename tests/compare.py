"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

EPOCH = dt.datetime(1970, 1, 1)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", int((ts - pd.Timestamp(EPOCH)) // pd.Timedelta(microseconds=1)))
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in data)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same(df, base_dir: str, sql: str, con=None) -> int:
    con = con or duck(base_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
    return sum(got.values())
