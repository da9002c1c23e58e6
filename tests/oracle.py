"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def normalize(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return str([normalize(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((str(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(folder, f)}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    rows = df.collect()
    assert df.columns == cols
    got = sorted((tuple(normalize(x) for x in r) for r in rows), key=repr)
    want = sorted((tuple(normalize(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want)
    assert got == want
