"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_result(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, places - 1 - mag)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", "" if x is None else str(x)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, places: int = 9):
    """Same column names, and the same rows as a multiset (floats to ``places`` digits)."""
    cols, expected = duckdb_result(root, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = sorted((tuple(_norm(x, places) for x in r) for r in spark_rows(df)), key=_key)
    want = sorted((tuple(_norm(x, places) for x in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs: spark={g} duckdb={w}"
