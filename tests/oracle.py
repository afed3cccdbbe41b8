"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import datetime

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
                out.append(tuple(v))
            elif v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                out.append(None)
            elif isinstance(v, pd.Timestamp):
                out.append(v.tz_localize(None) if v.tzinfo else v)
            elif isinstance(v, datetime.date):
                out.append(pd.Timestamp(v))
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                out.append(v.item())
            elif isinstance(v, float):
                out.append(round(v, 6))
            else:
                out.append(v)
        rows.append(tuple(pd.Timestamp(x) if hasattr(x, "year") and hasattr(x, "hour") else x for x in out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normalise(got), _normalise(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
