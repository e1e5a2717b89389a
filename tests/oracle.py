"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["watchlist", "poll_log", "market_facts", "staged_quotes", "daily_snapshots", "object_listing"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_rows, want_rows, rel: float = 1e-9, digits: int = 6):
    got = normalise(got_rows, digits)
    want = normalise(want_rows, digits)
    exact_got = normalise(got_rows, 15)
    exact_want = normalise(want_rows, 15)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    order_g = sorted(range(len(got)), key=lambda i: _key(got[i]))
    order_w = sorted(range(len(want)), key=lambda i: _key(want[i]))
    for i, (gi, wi) in enumerate(zip(order_g, order_w)):
        g, w = exact_got[gi], exact_want[wi]
        assert _close(g, w, rel), f"row {i} differs:\n spark {g}\n duck  {w}"


def assert_same(df, con, sql: str, rel: float = 1e-9):
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(con, sql, columns), rel)
