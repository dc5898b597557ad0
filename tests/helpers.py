"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    recs = [r.asDict(recursive=True) for r in df.select(*cols).collect()]
    return rows_of(recs, cols)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    pdf = con.execute(sql).fetchdf()
    recs = pdf.to_dict("records")
    return rows_of(recs, cols)


def assert_same(df, con, sql: str, cols=None, tol: float = 1e-6):
    cols = cols or df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x == y, (c, ra, rb)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol, (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
