"""Compare a Spark job's result with a plain SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from fermata.sources.tables import SCHEMAS


def duck_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [norm(x) for x in v]
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list[dict], expected: list[dict], key: list[str], rel=1e-9, abs_=1e-9):
    a = {tuple(norm(r[k]) for k in key): {c: norm(v) for c, v in r.items()} for r in actual}
    e = {tuple(norm(r[k]) for k in key): {c: norm(v) for c, v in r.items()} for r in expected}
    assert len(a) == len(actual), "duplicate keys in the Spark result"
    assert len(e) == len(expected), "duplicate keys in the SQL result"
    missing = sorted(set(e) - set(a), key=str)[:5]
    extra = sorted(set(a) - set(e), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = []
    for k in e:
        for c in e[k]:
            if not close(a[k].get(c), e[k][c], rel, abs_):
                bad.append((k, c, a[k].get(c), e[k][c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
